"""How care and its documents develop: episodes of visits, versions of documents, and the fields documents hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebase.functions.json_values import json_changes, json_paths
from carebase.functions.text import status_is
from carebase.plans.store import Store, bill_revenue
from carebase.session import scratch_path
from carebase.sources.sizing import sized_by
from carebase.sources.sinks import new_run_id, write_version


def care_episodes(spark: SparkSession, base_dir: str, gap_days: int = 30) -> DataFrame:
    """Completed visits of a patient that follow each other within ``gap_days``, as one row with what they involved and cost.

    Labs and bills are totalled by visit first. Visits of one day and doctor are
    one row from then on, so all later steps share one distribution by patient.
    """
    st = Store(spark, base_dir)
    labs = st.current_labs(["appointment_id"]).groupBy("appointment_id").agg(F.count("*").alias("labs"))
    visits = (st.appointments(["appointment_id", "patient_id", "doctor_id", "appointment_date", "status"])
              .filter(status_is("status", "Completed"))
              .join(labs, "appointment_id", "left").join(bill_revenue(st.bills()), "appointment_id", "left"))
    days = visits.groupBy("patient_id", "appointment_date", "doctor_id").agg(
        F.count("*").alias("visits"), F.sum("labs").alias("labs"), F.sum("billed").alias("billed"))
    in_order = Window.partitionBy("patient_id").orderBy("appointment_date", "doctor_id")
    gap = F.datediff("appointment_date", F.lag("appointment_date").over(in_order))
    episodes = (days.withColumn("_starts", F.when(gap > gap_days, 1).otherwise(0))
                .withColumn("_episode", F.sum("_starts").over(in_order))
                .groupBy("patient_id", "_episode").agg(
                    F.min("appointment_date").alias("first_visit"), F.max("appointment_date").alias("last_visit"),
                    F.sum("visits").alias("visits"), F.size(F.collect_set("doctor_id")).cast("bigint").alias("doctors"),
                    F.coalesce(F.sum("labs"), F.lit(0)).alias("labs"),
                    F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(18,2)").alias("billed_eur")))
    previous = F.lag("last_visit").over(Window.partitionBy("patient_id").orderBy("first_visit"))
    return episodes.withColumn("days_since_previous", F.datediff("first_visit", previous)).drop("_episode")


VERSIONED = {"note": ("clinical_notes", "note_id", "visit_date"), "lab": ("lab_results", "lab_id", "test_date")}


@sized_by("clinical_notes", "lab_results")
def document_history(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write every saved version of notes and labs with its period of validity and the top-level keys that it changed.

    Returns the written table. ``changed_fields`` is empty for a first version and
    NULL where this document or the one before is no JSON object. Documents are
    compared in Python, but only those that were saved again.
    """
    st = Store(spark, base_dir)
    saved = reduce(DataFrame.unionByName, [
        st.raw(table).select(F.lit(kind).alias("doc_kind"), F.col(key).alias("doc_id"), F.col(day).alias("valid_from"), "document")
        for kind, (table, key, day) in VERSIONED.items()])
    versions = saved.repartition("doc_kind", "doc_id").distinct()
    in_order = Window.partitionBy("doc_kind", "doc_id").orderBy("valid_from", "document")
    history = versions.withColumns({
        "version": F.row_number().over(in_order), "valid_to": F.lead("valid_from").over(in_order),
        "_before": F.lag("document").over(in_order)})
    changes = json_changes("_before", F.when(F.col("version") > 1, F.col("document")))
    history = history.withColumn("_changes", changes).select(
        "doc_kind", "doc_id", "version", "valid_from", "valid_to",
        F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.col("_changes")).alias("changed_fields"),
        "document")
    root = output_dir or scratch_path(spark, "document-history")
    return spark.read.schema(history.schema).parquet(write_version(history, root, "document_history", new_run_id()))


def documents_as_of(history: DataFrame, day: str) -> DataFrame:
    """The version of each document that was current at the end of ``day``."""
    day = F.lit(day).cast("date")
    return history.filter((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))


def document_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each path and JSON type found in the current documents of a collection, how many of them have it.

    Paths reach every depth, so documents are walked in Python; each yields a path and type once.
    """
    st = Store(spark, base_dir)
    current = {"clinical_notes": st.current_notes([]), "lab_results": st.current_labs([]),
               "treatment_records": st.treatments(["treatment_id", "document"])}
    documents = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("collection_name"), "document")
                                               for name, df in current.items()])
    return (documents.select("collection_name", F.inline(json_paths("document")))
            .groupBy("collection_name", "path", "json_type").agg(F.count("*").alias("documents")))
