"""Physical layouts that serve the usual filters, and the combined patient view.

A table has one sort order, so the layout follows the main access path of each
table: appointments by year, then doctor and date; lab results by test type,
then patient and date; notes by follow-up flag, then patient and date.
Partition folders let filters on the partition column skip whole folders;
sorted files give tight Parquet min/max statistics so filters on the sort
columns skip row groups. ``write_interleaved_visits`` instead orders appointments
by several columns at once, for filters on any of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.functions import documents as J
from carebase.plans.reports import patient_profile
from carebase.plans.store import Store, with_doc
from carebase.operators.ranking import top_k_per_group
from carebase.session import scratch_path
from carebase.sources.sinks import new_run_id, write_version

# Table -> (partition column and how to derive it, sort columns inside files).
LAYOUTS = {
    "appointments": ("appointment_year", lambda df: F.year("appointment_date"), ["doctor_id", "appointment_date"]),
    "lab_results": ("test_type", lambda df: F.col("test_type"), ["patient_id", "test_date"]),
    "clinical_notes": ("follow_up_required",
                       lambda df: J.flag_at(J.parse("document"), "$.follow_up_required"),
                       ["patient_id", "visit_date"]),
}


def write_clustered(df: DataFrame, root: str, table: str, run_id: str, partition_col: str,
                    sort_cols: list[str]) -> str:
    """Range-partition on (partition column, sort columns) so every task writes a
    contiguous, balanced slice into few folders, then sort inside each file.
    Writes a new version of ``table`` under ``root`` and returns its folder."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, partition_col, *sort_cols)
    return write_version(ordered, root, table, run_id, partition_by=[partition_col],
                         sort_within=[partition_col, *sort_cols])


def write_clustered_tables(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rewrite appointments, lab results and notes in their clustered layouts as
    a new version under ``output_dir`` (which readers then see instead of the
    previous run) and report the rows written per partition."""
    out = (output_dir or scratch_path(spark, "clustered")).rstrip("/")
    st = Store(spark, base_dir)
    run_id = new_run_id()
    reports = []
    for table, (part_col, derive, sort_cols) in LAYOUTS.items():
        df = st.raw(table)
        df = df.withColumn(part_col, derive(df))
        folder = write_clustered(df, out, table, run_id, part_col, sort_cols)
        written = spark.read.option("basePath", folder).parquet(folder)
        reports.append(written.groupBy(F.col(part_col).cast("string").alias("partition_value"))
                       .agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(table).alias("table_name"), "partition_value", "rows"))
    return reduce(lambda a, b: a.unionByName(b), reports)


VISIT_FILTERS = ["patient_id", "doctor_id", "appointment_date"]


def interleaved_order(df: DataFrame, columns: list[str], bits: int = 16) -> F.Column:
    """A number that keeps rows together that are alike in all of ``columns``, ids or dates.

    Each column's range is cut into equal steps, and the bits of the step numbers
    take turns (a Z-order curve), so that any stretch of the order covers a narrow
    range of every column. NULLs come first. Needs one pass for the ranges.
    """
    number = {c: F.unix_date(c) if df.schema[c].dataType.typeName() == "date" else F.col(c) for c in columns}
    ends = df.agg(*[f(n).alias(f"{f.__name__}_{c}") for c, n in number.items() for f in (F.min, F.max)]).first()
    key = F.lit(0).cast("bigint")
    for place, (c, n) in enumerate(number.items()):
        low, high = ends[f"min_{c}"] or 0, ends[f"max_{c}"] or 0
        step = F.coalesce(F.floor((n - low) / F.lit(float(high - low + 1)) * (1 << bits)).cast("bigint"), F.lit(0))
        for bit in range(bits):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(columns) + place))
    return key


def write_interleaved_visits(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                             files: int | None = None) -> DataFrame:
    """Write appointments so that a filter on patient, doctor or date alone reads few files.

    Returns for each of these columns the number of files and the share of them
    that an average equality filter on it cannot skip by its smallest and
    largest values.
    """
    out = (output_dir or scratch_path(spark, "interleaved")).rstrip("/")
    visits = Store(spark, base_dir).raw("appointments")
    ordered = visits.withColumn("_order", interleaved_order(visits, VISIT_FILTERS))
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(n, "_order").sortWithinPartitions("_order").drop("_order")
    written = spark.read.parquet(write_version(ordered, out, "appointments", new_run_id()))
    number = {c: F.unix_date(c) if written.schema[c].dataType.typeName() == "date" else F.col(c) for c in VISIT_FILTERS}
    ranges = written.groupBy(F.col("_metadata.file_path")).agg(
        *[f(v).alias(f"{f.__name__}_{c}") for c, v in number.items() for f in (F.min, F.max)])
    shares = [F.struct(F.lit(c).alias("column_name"), F.count("*").alias("files"),
                       (F.sum(F.col(f"max_{c}") - F.col(f"min_{c}") + 1) / F.count("*")
                        / (F.max(f"max_{c}") - F.min(f"min_{c}") + 1)).alias("files_read")) for c in VISIT_FILTERS]
    return ranges.agg(F.array(*shares).alias("shares")).select(F.inline("shares"))


def patient_360_profiles(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """For every patient at once: the profile row with its ``k`` latest notes and
    ``k`` latest labs as arrays, newest first."""
    st = Store(spark, base_dir)
    notes = with_doc(st.current_notes(["patient_id"]))
    recent_notes = (top_k_per_group(notes, ["patient_id"], [F.col("visit_date").desc(), F.col("note_id").desc()], k,
                                    rank_col="_rank")
                    .groupBy("patient_id")
                    .agg(F.sort_array(F.collect_list(F.struct(
                        F.col("_rank").alias("rank"), "note_id", "visit_date",
                        J.text_at("doc", "$.subjective").alias("subjective_note"),
                        J.text_at("doc", "$.vitals.blood_pressure").alias("blood_pressure"),
                        J.text_at("doc", "$.vitals.heart_rate_bpm").alias("heart_rate_bpm"),
                        J.text_at("doc", "$.doctor_comment").alias("doctor_comment")))).alias("recent_notes")))
    labs = with_doc(st.current_labs(["patient_id", "test_type"]))
    recent_labs = (top_k_per_group(labs, ["patient_id"], [F.col("test_date").desc(), F.col("lab_id").desc()], k,
                                   rank_col="_rank")
                   .groupBy("patient_id")
                   .agg(F.sort_array(F.collect_list(F.struct(
                       F.col("_rank").alias("rank"), "lab_id", "test_type", "test_date",
                       J.text_at("doc", "$.status").alias("lab_status"),
                       J.text_at("doc", "$.findings").alias("findings")))).alias("recent_labs")))
    empty_notes = F.array().cast(recent_notes.schema["recent_notes"].dataType)
    empty_labs = F.array().cast(recent_labs.schema["recent_labs"].dataType)
    return (patient_profile(spark, base_dir)
            .join(recent_notes, "patient_id", "left").join(recent_labs, "patient_id", "left")
            .withColumn("recent_notes", F.coalesce("recent_notes", empty_notes))
            .withColumn("recent_labs", F.coalesce("recent_labs", empty_labs)))
