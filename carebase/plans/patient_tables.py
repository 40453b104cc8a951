"""Patient records kept by patient: look one up without reading everybody's.

Every table about patients is written once in Spark buckets of ``patient_id``,
with repeated rows and old document versions already gone. A filter on the
patient then reads one bucket of each table, and within it only the row groups
that can hold the patient, because files are sorted by patient.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.plans.reports import profiles, visit_timeline
from carebase.plans.store import Store
from carebase.session import apply_defaults, scratch_path
from carebase.sources.sinks import latest_folder, new_run_id, record_version

BUCKETS = 64
KEPT_BY_PATIENT = ["patients", "appointments", "billing", "visit_bills", "clinical_notes", "treatment_records", "lab_results"]


def _table_name(folder: str) -> str:
    """A name for the session's catalog that belongs to this folder alone."""
    table, run = folder.rstrip("/").rsplit("/", 2)[-2:]
    return f"{table}_{run.removeprefix('run=').replace('-', '_')}"


class PatientTables(Store):
    """The latest recorded tables under ``folder``, as a store whose views need no de-duplication.

    Departments and doctors, which belong to no patient, come from ``base_dir``.
    """

    def __init__(self, spark: SparkSession, base_dir: str, folder: str, buckets: int = BUCKETS,
                 tables: dict[str, DataFrame] | None = None):
        apply_defaults(spark)
        super().__init__(spark, base_dir, tables=tables or {t: _open(spark, folder, t, buckets) for t in KEPT_BY_PATIENT})
        self.folder, self.buckets = folder, buckets

    def of_patients(self, patient_ids: list[int]) -> PatientTables:
        named = F.col("patient_id").isin(patient_ids)
        return PatientTables(self.spark, self.base_dir, self.folder, self.buckets,
                             {name: table.filter(named) for name, table in self._tables.items()})

    def _columns(self, table: str, columns: list[str] | None, *always: str) -> DataFrame:
        rows = self.raw(table)
        return rows.select(*dict.fromkeys([*always, *columns])) if columns else rows

    def appointments(self, columns: list[str] | None = None) -> DataFrame:
        return self._columns("appointments", columns)

    def bills(self, columns: list[str] | None = None) -> DataFrame:
        return self._columns("billing", columns)

    def visit_bills(self, columns: list[str]) -> DataFrame:
        return self._columns("visit_bills", columns)

    def treatments(self, columns: list[str] | None = None) -> DataFrame:
        return self._columns("treatment_records", columns)

    def current_notes(self, columns: list[str] | None = None) -> DataFrame:
        return self._columns("clinical_notes", columns, "note_id", "visit_date", "document")

    def current_labs(self, columns: list[str] | None = None) -> DataFrame:
        return self._columns("lab_results", columns, "lab_id", "test_date", "document")

    def patients(self, columns: list[str] | None = None) -> DataFrame:
        return self._columns("patients", columns, "patient_id")


def _open(spark: SparkSession, folder: str, table: str, buckets: int) -> DataFrame:
    """The latest version of a table with its buckets, which files alone don't tell Spark about."""
    path = latest_folder(spark, folder, table)
    if path is None:
        raise FileNotFoundError(f"no recorded version of {table} under {folder}")
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (patient_id) SORTED BY (patient_id) "
                  f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)


def write_patient_tables(spark: SparkSession, base_dir: str, output_dir: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Write all tables about patients as new versions in buckets of ``patient_id``; return rows and patients of each."""
    out = (output_dir or scratch_path(spark, "patient-tables")).rstrip("/")
    st, run_id = Store(spark, base_dir), new_run_id()
    bills = st.bills()
    # Bills of a visit are also kept with the visit's patient, as a bill may name somebody else.
    visits = st.appointments(["appointment_id", "patient_id"])
    tables = {"patients": st.patients(), "appointments": st.appointments(), "billing": bills,
              "visit_bills": bills.drop("patient_id").join(visits, "appointment_id"),
              "clinical_notes": st.current_notes(), "treatment_records": st.treatments(), "lab_results": st.current_labs()}
    for table, rows in tables.items():
        folder = f"{out}/{table}/run={run_id}"
        (rows.repartition(buckets, "patient_id").write.option("path", folder)
         .bucketBy(buckets, "patient_id").sortBy("patient_id").saveAsTable(_table_name(folder), format="parquet"))
        record_version(spark, out, table, run_id, folder)
    written = PatientTables(spark, base_dir, out, buckets)
    # The buckets are the groups' partitions, so counting patients moves no rows.
    counts = [written.raw(t).groupBy("patient_id").agg(F.count("*").alias("n"))
              .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count("patient_id").alias("patients"))
              .select(F.lit(t).alias("table_name"), "rows", "patients") for t in KEPT_BY_PATIENT]
    return reduce(DataFrame.unionByName, counts)


def patient_file(spark: SparkSession, base_dir: str, folder: str, patient_id: int,
                 buckets: int = BUCKETS) -> tuple[DataFrame, DataFrame]:
    """One patient's profile and visit timeline, from the tables that ``write_patient_tables`` left in ``folder``."""
    tables = PatientTables(spark, base_dir, folder, buckets)
    return profiles(tables, [patient_id]), visit_timeline(tables, patient_id)
