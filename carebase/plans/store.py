"""Lazy access to the raw tables and the standard views every job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.functions import documents as J
from carebase.functions.text import full_name
from carebase.operators.dedupe import latest_per_key, one_per_key, smallest_per_key
from carebase.sources.tables import read_calls, read_table


class Store:
    """The tables of one extract, read on demand with their declared schemas.

    Views collapse repeated rows the way the data is known to repeat:
    appointments, bills and treatments repeat as exact copies of one key;
    notes and labs are re-saved under one id with a later date (the latest
    wins, ties to the greatest document text); a patient may be extracted
    twice with differing columns (each column takes its smallest value).
    """

    def __init__(self, spark: SparkSession, base_dir: str, calls: DataFrame | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._calls = calls
        self._tables = tables or {}

    def raw(self, name: str) -> DataFrame:
        """A table as stored, or as given to the constructor (a later state of it)."""
        if name in self._tables:
            return self._tables[name]
        return read_table(self.spark, self.base_dir, name)

    def calls(self, kind: str | None = None, standalone: bool | None = None) -> DataFrame:
        """The call log, one row per request_seq; a log given to the constructor
        (for example the calls recorded by a stream) replaces the stored one."""
        if self._calls is None:
            return read_calls(self.spark, self.base_dir, kind, standalone)
        calls = self._calls
        if kind is not None:
            calls = calls.filter(F.col("call") == kind)
        if standalone is True:
            calls = calls.filter(F.col("txn_id").isNull())
        elif standalone is False:
            calls = calls.filter(F.col("txn_id").isNotNull())
        return calls.dropDuplicates(["request_seq"])

    def of_patients(self, patient_ids: list[int]) -> Store:
        """The same tables with only the rows that concern these patients, filtered as they are read.

        A note or lab may have been saved again for another patient, so all
        versions of the patients' documents stay, and bills of their visits stay
        with bills in their own name; views may therefore still hold other
        patients' rows. Of these tables only ids are broadcast: those of the
        visits and documents of the named patients.
        """
        named = F.col("patient_id").isin(patient_ids)
        tables = {name: self.raw(name).filter(named) for name in ("patients", "appointments", "treatment_records")}
        visits = F.broadcast(tables["appointments"].select("appointment_id", F.lit(True).alias("_visit")).distinct())
        bills = self.raw("billing")
        tables["billing"] = (bills.join(visits, "appointment_id", "left").filter(named | F.col("_visit"))
                             .select(*bills.columns))
        for name, key in (("clinical_notes", "note_id"), ("lab_results", "lab_id")):
            documents = self.raw(name)
            tables[name] = documents.join(F.broadcast(documents.filter(named).select(key)), key, "left_semi")
        return Store(self.spark, self.base_dir, self._calls, {**self._tables, **tables})

    def departments(self) -> DataFrame:
        return self.raw("departments")

    def doctors(self) -> DataFrame:
        return self.raw("doctors")

    def appointments(self, columns: list[str] | None = None) -> DataFrame:
        df = self.raw("appointments")
        if columns:
            df = df.select(*columns)
        return one_per_key(df, "appointment_id")

    def bills(self, columns: list[str] | None = None) -> DataFrame:
        df = self.raw("billing")
        if columns:
            df = df.select(*columns)
        return one_per_key(df, "bill_id")

    def visit_bills(self, columns: list[str]) -> DataFrame:
        """Bills with the appointments that they are for, whichever patient they name."""
        return self.bills(columns)

    def treatments(self, columns: list[str] | None = None) -> DataFrame:
        df = self.raw("treatment_records")
        if columns:
            df = df.select(*columns)
        return one_per_key(df, "treatment_id")

    def current_notes(self, columns: list[str] | None = None) -> DataFrame:
        df = self.raw("clinical_notes")
        if columns:
            df = df.select(*dict.fromkeys(["note_id", "visit_date", "document"] + columns))
        return latest_per_key(df, "note_id", ["visit_date", "document"])

    def current_labs(self, columns: list[str] | None = None) -> DataFrame:
        df = self.raw("lab_results")
        if columns:
            df = df.select(*dict.fromkeys(["lab_id", "test_date", "document"] + columns))
        return latest_per_key(df, "lab_id", ["test_date", "document"])

    def patients(self, columns: list[str] | None = None) -> DataFrame:
        df = self.raw("patients")
        if columns:
            df = df.select(*dict.fromkeys(["patient_id"] + columns))
        return smallest_per_key(df, "patient_id")

    def patient_names(self) -> DataFrame:
        """patient_id and patient_name (first, space, last) of every known patient."""
        return (self.patients(["first_name", "last_name"])
                .select("patient_id", full_name("first_name", "last_name").alias("patient_name")))


def with_doc(df: DataFrame, text_col: str = "document", out: str = "doc") -> DataFrame:
    """Add the parsed document as VARIANT column ``out``."""
    return df.withColumn(out, J.parse(text_col))


def bill_revenue(bills: DataFrame) -> DataFrame:
    """Billed amount per appointment over distinct bills (NULL amounts add nothing)."""
    return bills.groupBy("appointment_id").agg(F.sum("amount_eur").alias("billed"))
