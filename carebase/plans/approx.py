"""Approximate dashboards for very large histories.

Distinct counts use theta sketches (``theta_sketch_agg``): one compact binary
buffer per group that merges map-side, never holds more than 2^16 hashed
values, and can be stored and unioned later to roll daily sketches up into any
period. Up to that many distinct values the count is exact; beyond it the
relative standard error is about 0.4%. Percentiles use the Greenwald-Khanna
summary behind ``percentile_approx``, which returns values that occur in the
data with a bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.functions import documents as J
from carebase.plans.store import Store, bill_revenue, with_doc
from carebase.schema import TOTAL

LG_K = 16


def distinct_estimates(df: DataFrame, group: list[str], columns: dict[str, str], lg_k: int = LG_K) -> DataFrame:
    """Per group and for each ``out -> column``, the approximate count of distinct non-NULL values."""
    return df.groupBy(*group).agg(*[F.theta_sketch_estimate(F.theta_sketch_agg(c, lg_k)).cast("bigint").alias(o)
                                    for o, c in columns.items()])


def approx_department_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per department: approximate distinct doctors, appointments and patients,
    and exact billed revenue."""
    st = Store(spark, base_dir)
    doctors = st.doctors().select("doctor_id", "department_id")
    appts = (st.raw("appointments").select("appointment_id", "patient_id", "doctor_id")
             .join(doctors, "doctor_id"))
    revenue = (bill_revenue(st.bills(["bill_id", "appointment_id", "amount_eur"]))
               .join(appts.select("appointment_id", "department_id").dropDuplicates(["appointment_id"]),
                     "appointment_id")
               .groupBy("department_id").agg(F.sum("billed").alias("revenue")))
    depts = st.departments().select("department_id").distinct()
    out = (depts.join(distinct_estimates(doctors, ["department_id"], {"doctors": "doctor_id"}), "department_id", "left")
           .join(distinct_estimates(appts, ["department_id"], {"appointments": "appointment_id",
                                                               "patients": "patient_id"}), "department_id", "left"))
    return (out.join(revenue, "department_id", "left")
            .select("department_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("doctors", "appointments", "patients")],
                    F.coalesce(F.col("revenue").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("revenue_eur")))


def approx_patients_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: exact distinct appointments and approximate distinct patients."""
    appts = (Store(spark, base_dir).appointments(["appointment_id", "patient_id", "appointment_date"])
             .withColumn("month", F.date_format("appointment_date", "yyyy-MM")))
    counts = appts.groupBy("month").agg(F.count(F.lit(1)).alias("appointments"))
    patients = distinct_estimates(appts, ["month"], {"patients": "patient_id"})
    return (counts.join(patients, "month", "left")
            .select("month", "appointments", F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients")))


def approx_heart_rate_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per month of visit: the number of usable heart-rate readings in current notes
    and their approximate 50th, 90th and 99th percentiles."""
    notes = with_doc(Store(spark, base_dir).current_notes())
    readings = (notes.select(F.date_format("visit_date", "yyyy-MM").alias("month"),
                             J.integer_at("doc", "$.vitals.heart_rate_bpm", allow_negative=False, to="bigint").alias("hr"))
                .filter(F.col("hr").isNotNull()))
    pct = F.percentile_approx("hr", [0.5, 0.9, 0.99], accuracy)
    return (readings.groupBy("month").agg(F.count(F.lit(1)).alias("readings"), pct.alias("_p"))
            .select("month", "readings", F.col("_p")[0].cast("bigint").alias("p50"),
                    F.col("_p")[1].cast("bigint").alias("p90"), F.col("_p")[2].cast("bigint").alias("p99")))
