"""A copy of the clinical history for research, without what identifies patients."""

from __future__ import annotations

import hmac
import secrets

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebase.functions.text import canon_enum
from carebase.plans.care_gaps import measured_values, prescribed_drugs
from carebase.plans.store import Store, with_doc
from carebase.session import scratch_path
from carebase.sources.sinks import new_run_id, write_version

TRAITS = ["birth_decade", "gender", "blood_type"]


def pseudonym(ids: Column, secret: bytes) -> Column:
    """A keyed hash of each id. The secret travels inside the function, so that no plan or event log shows it."""
    def keyed_hash(values: pa.Array) -> pa.Array:
        return pa.array([hmac.digest(secret, str(v).encode(), "sha256").hex()[:32] for v in values.to_pylist()], pa.string())

    return F.arrow_udf(keyed_hash, T.StringType())(ids)


def common_subjects(st: Store, visits: DataFrame, k: int) -> DataFrame:
    """Patients with a visit who share decade of birth, gender and blood type with ``k - 1`` others or more, and their first day."""
    first_days = visits.groupBy("patient_id").agg(F.min("appointment_date").alias("first_day"))
    traits = F.struct((F.floor(F.year("date_of_birth") / 10) * 10).cast("int").alias("birth_decade"),
                      canon_enum("gender", ["Male", "Female"]).alias("gender"), "blood_type")
    people = (st.patients(["date_of_birth", "gender", "blood_type"]).filter("patient_id is not null")
              .select("patient_id", traits.alias("traits")).join(first_days, "patient_id"))
    # NULL traits are values like others: structs that hold them are equal, so no row is lost in this join.
    large = people.groupBy("traits").agg(F.count("*").alias("n")).filter(F.col("n") >= k).select("traits")
    return people.join(large, "traits").select("patient_id", "first_day", "traits.*")


def _shared(rows: DataFrame, name: str, k: int) -> DataFrame:
    """The rows whose ``name`` occurs for ``k`` subjects or more, which leaves out rare findings and text typed by hand."""
    common = rows.groupBy(name).agg(F.count_distinct("subject_id").alias("n")).filter(F.col("n") >= k)
    return rows.join(common, name, "left_semi")


def research_extract(spark: SparkSession, base_dir: str, k: int = 5, secret: bytes | None = None,
                     output_dir: str | None = None) -> DataFrame:
    """Write visits, lab values and medications of patients who can't be told from ``k - 1`` others; return the visits.

    Patients appear under a keyed hash of their id, and dates as days since their
    first visit. Without a ``secret`` each run draws one and forgets it, so that
    two extracts can't be linked; give one to continue an earlier extract. Analytes
    and drugs are left out if fewer than ``k`` subjects have them. Rows are
    ordered by the hash, so that their order tells nothing either.
    """
    st = Store(spark, base_dir)
    visits = st.appointments(["appointment_id", "patient_id", "doctor_id", "appointment_date", "status"])
    subjects = common_subjects(st, visits, k).withColumn("subject_id", pseudonym(F.col("patient_id"), secret or secrets.token_bytes(32)))
    linked = subjects.select("patient_id", "subject_id", "first_day")
    departments = st.doctors().select("doctor_id", "department_id").join(
        st.departments().select("department_id", "department_name"), "department_id").drop("department_id")
    day = F.datediff("appointment_date", "first_day").alias("day")
    status = canon_enum("status", ["Completed", "Scheduled", "Cancelled", "No-show"]).alias("status")
    labs = measured_values(st.current_labs(["patient_id"])).join(linked, "patient_id").select(
        "subject_id", F.datediff("test_date", "first_day").alias("day"), F.col("result_key").alias("analyte"), "value")
    treatments = st.treatments(["treatment_id", "patient_id", "appointment_id", "document"])
    drugs = (prescribed_drugs(with_doc(treatments)).join(linked, "patient_id")
             .join(visits.select("appointment_id", "appointment_date"), "appointment_id", "left")
             .select("subject_id", day, "drug").distinct())
    tables = {"visits": visits.join(subjects, "patient_id").join(departments, "doctor_id", "left")
                              .select("subject_id", *TRAITS, day, "department_name", status),
              "lab_values": _shared(labs, "analyte", k), "medications": _shared(drugs, "drug", k)}
    root, run_id = output_dir or scratch_path(spark, "research"), new_run_id()
    folders = {name: write_version(df.repartitionByRange("subject_id", "day"), root, name, run_id, sort_within=["subject_id", "day"])
               for name, df in tables.items()}
    return spark.read.schema(tables["visits"].schema).parquet(folders["visits"])
