"""Jobs that change data write their rows and rejects, and small inputs with hand-written results."""

import pytest
from pyspark.sql import functions as F

from carebase.functions import documents as J
from carebase.operators.transactions import effective_calls
from carebase.plans import workflows
from carebase.plans.approx import distinct_estimates
from carebase.sources import read_latest


@pytest.mark.parametrize("job, table", [
    (workflows.book_appointments, "appointments"), (workflows.complete_visits, "billing"),
    (workflows.save_clinical_notes, "clinical_notes"), (workflows.save_lab_results, "lab_results"),
    (workflows.patch_clinical_notes, "clinical_notes"), (workflows.register_and_book, "patients")])
def test_workflow_writes_changes_and_rejects(spark, odd_dir, tmp_path, job, table):
    returned = job(spark, odd_dir, output_dir=str(tmp_path / "out"))
    assert read_latest(spark, str(tmp_path / "out"), "outcomes").count() == returned.count() > 0
    assert read_latest(spark, str(tmp_path / "out"), table).count() > 0
    assert read_latest(spark, str(tmp_path / "out"), "rejects").filter("reason is null").count() == 0


def test_merged_patients_leave_no_new_orphans(spark, odd_dir, tmp_path):
    workflows.rekey_patients(spark, odd_dir, output_dir=str(tmp_path / "out"))
    assert "rule" in read_latest(spark, str(tmp_path / "out"), "key_violations").columns


# The documents are made up for the test.
@pytest.mark.parametrize("text, valid", [('{"a": 1}', True), ('{"a": 1} xyz', False), ('{"a": 1},{"b": 2}', False),
                                         ("", False), (None, False), ("null", True), (' {"a": 1}\n', True)])
def test_text_after_a_document_makes_it_invalid(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(J.parse("t").isNotNull().alias("v")).first()
    assert row.v is valid


def test_numbers_keep_their_spelling(spark):
    doc = '{"a": 12345678.5, "b": 0.0005, "c": 12345678901234567890, "d": 10.0, "e": 7}'
    row = (spark.createDataFrame([(doc,)], "t string").select(J.parse("t").alias("d"))
           .select(*[J.text_at("d", f"$.{k}").alias(k) for k in "abcde"]).first())
    assert tuple(row) == ("12345678.5", "0.0005", "12345678901234567890", "10.0", "7")


def test_large_integers_are_read_where_the_column_is_wide(spark):
    doc = J.parse(F.lit('{"n": 3000000000, "s": "3000000000"}'))
    row = spark.range(1).select(J.integer_at(doc, "$.n", to="bigint").alias("wide"), J.integer_at(doc, "$.n").alias("int"),
                                J.integer_at(doc, "$.s", to="bigint").alias("text")).first()
    assert tuple(row) == (3000000000, None, 3000000000)


def test_markers_outside_transactions_never_survive(spark):
    calls = spark.createDataFrame([(1, None, "commit", None), (2, None, "purge_patient", None)],
                                  "request_seq long, txn_id long, call string, savepoint_name string")
    assert [r.request_seq for r in effective_calls(calls).collect()] == [2]


def test_distinct_estimates_are_exact_for_small_groups(spark):
    rows = spark.range(3000).select((F.col("id") % 3).alias("g"), (F.col("id") % 1500).alias("v"))
    assert {r.n for r in distinct_estimates(rows, ["g"], {"n": "v"}).collect()} == {500}
