"""Generic change operators on small tables built here, including odd rows."""

from datetime import date

from pyspark.sql import functions as F

from carebase.operators import changes as C
from carebase.operators.ranking import consecutive_numbers
from carebase.operators.transactions import effective_calls
from carebase.schema import RELATIONSHIPS


def test_upsert_matches_one_at_a_time(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", None)], "k long, owner string, amount int")
    rows = spark.createDataFrame([(2, "x", 5, 1), (3, "y", 7, 2), (3, "z", None, 3), (2, "w", None, 4)],
                                 "k long, owner string, amount int, seq long")
    got = {tuple(r) for r in C.upsert(target, rows, "k", ["amount"], "seq").collect()}
    # key 2 keeps its owner and takes the last amount (NULL); key 3 is inserted by its first
    # request and updated by the second
    assert got == {(1, "a", 10), (2, "b", None), (3, "y", None)}


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", 10)], "k long, owner string, amount int")
    rows = spark.createDataFrame([(1, "x", 5, 1), (4, "n", 1, 2)], "k long, owner string, amount int, seq long")
    once = C.upsert(target, rows, "k", ["amount"], "seq")
    twice = C.upsert(once, rows, "k", ["amount"], "seq")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_update_and_delete_keep_rows_with_null_conditions(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id long, v int")
    upd = {r.id: r.v for r in C.update_where(df, F.col("v") < 0, {"v": F.lit(0)}).collect()}
    assert upd == {1: 5, 2: None, 3: 0}
    kept = {r.id for r in C.delete_where(df, F.col("v") > 1).collect()}
    assert kept == {2, 3}
    assert {r.id for r in C.delete_matching(df, spark.createDataFrame([(3,)], "id long"), "id").collect()} == {1, 2}


def test_ids_are_consecutive_across_ranges(spark):
    rows = spark.createDataFrame([(s,) for s in [5, 1, 900, 2_000_001, 44, 3_000_000]], "seq long")
    numbered = consecutive_numbers(rows, "seq", "n", start=100, bucket_width=1000)
    assert [r.n for r in numbered.orderBy("seq").collect()] == [100, 101, 102, 103, 104, 105]
    target = spark.createDataFrame([], "id long")
    assert sorted(r.id for r in C.assign_ids(target, rows, "id", "seq").collect()) == [1, 2, 3, 4, 5, 6]


def test_defaults_fill_only_absent_columns(spark):
    rows = spark.createDataFrame([(1, None)], "id long, years int")
    out = C.apply_defaults(rows, {"years": F.lit(0), "note": F.lit("n/a")}).first()
    assert out.years is None and out.note == "n/a"
    target = spark.createDataFrame([(7, 3, "x")], "id long, years int, note string")
    assert C.insert_rows(target, rows, {"note": F.lit("new")}).count() == 2


def test_cascade_delete_follows_relationships_and_reports_restrictions(spark):
    tables = {
        "departments": spark.createDataFrame([(1, "Cardio")], "department_id long, department_name string"),
        "doctors": spark.createDataFrame([(10, 1)], "doctor_id long, department_id long"),
        "patients": spark.createDataFrame([(100,), (101,)], "patient_id long"),
        "appointments": spark.createDataFrame([(1000, 100, 10), (1001, 101, 10)],
                                              "appointment_id long, patient_id long, doctor_id long"),
        "billing": spark.createDataFrame([(5, 101, 1000)], "bill_id long, patient_id long, appointment_id long"),
    }
    for t in ("clinical_notes", "treatment_records", "lab_results"):
        tables[t] = spark.createDataFrame([(f"{t}-1", 100, 10, 1001)],
                                          f"{t}_id string, patient_id long, doctor_id long, appointment_id long")
    nxt, refusals = C.cascade_delete(tables, RELATIONSHIPS, "patients", spark.createDataFrame([(100,)], "id long"))
    assert {r.patient_id for r in nxt["patients"].collect()} == {101}
    assert {r.appointment_id for r in nxt["appointments"].collect()} == {1001}
    # the bill belongs to patient 101 but to appointment 1000, which went with patient 100
    assert nxt["billing"].count() == 0
    assert all(nxt[t].count() == 0 for t in ("clinical_notes", "treatment_records", "lab_results"))
    assert refusals.count() == 0
    _, refused = C.cascade_delete(tables, RELATIONSHIPS, "doctors", spark.createDataFrame([(10,)], "id long"))
    assert {r.table_name for r in refused.collect()} == {"appointments", "clinical_notes", "treatment_records",
                                                         "lab_results"}


def test_cascade_rekey_moves_children(spark):
    tables = {"patients": spark.createDataFrame([(1,), (2,)], "patient_id long"),
              "appointments": spark.createDataFrame([(10, 2, 5)], "appointment_id long, patient_id long, doctor_id long"),
              "billing": spark.createDataFrame([(7, 2, 10)], "bill_id long, patient_id long, appointment_id long")}
    for t in ("clinical_notes", "treatment_records", "lab_results"):
        tables[t] = spark.createDataFrame([], "id string, patient_id long, doctor_id long, appointment_id long")
    nxt = C.cascade_rekey(tables, RELATIONSHIPS, "patients", spark.createDataFrame([(2, 1)], "old long, new long"))
    assert nxt["appointments"].first().patient_id == 1 and nxt["billing"].first().patient_id == 1


def test_atomic_groups_and_savepoints(spark):
    # a made-up call log: transaction 1 rolls back to its savepoint, 2 never commits, 3 rolls back
    calls = spark.createDataFrame([
        (1, 1, "register_patient", None), (2, 1, "savepoint", "s"), (3, 1, "book_appointment", None),
        (4, 1, "rollback_to", "s"), (5, 1, "book_appointment", None), (6, 1, "commit", None),
        (7, 2, "register_patient", None), (8, None, "complete_visit", None),
        (9, 3, "register_patient", None), (10, 3, "rollback", None), (11, 3, "commit", None)],
        "request_seq long, txn_id long, call string, savepoint_name string")
    kept = {r.request_seq for r in effective_calls(calls).collect()}
    assert kept == {1, 5, 8}
    changes = spark.createDataFrame([(1, True), (1, True), (2, True), (4, False)], "txn_id long, ok boolean")
    committed = spark.createDataFrame([(1,), (4,)], "txn_id long")
    assert {r.txn_id for r in C.filter_atomic_groups(changes, "txn_id", "ok", committed).collect()} == {1}


def test_named_view_and_reload(spark, tmp_path):
    df = spark.createDataFrame([(1, date(2026, 7, 1))], "id long, d date")
    C.query_view(df, "carebase_view_test")
    assert spark.sql("SELECT count(*) AS n FROM carebase_view_test").first().n == 1
    from carebase.sources.sinks import read_latest
    root = str(tmp_path / "store")
    first = C.reload_table(df, root, "t")
    second = C.reload_table(df.union(df), root, "t")
    assert first != second and spark.read.parquet(first).count() == 1
    assert read_latest(spark, root, "t").count() == 2


def test_running_total_carries_across_ranges(spark):
    rows = [(1, s, v) for s, v in [(1, 1), (5, -1), (2_000, 1), (2_500, 1), (9_999, -2)]] + [(2, 3, 4)]
    df = spark.createDataFrame(rows, "g long, seq long, v long")
    from carebase.operators.ranking import running_total
    got = {(r.g, r.seq): r.total for r in running_total(df, ["g"], ["seq"], "v", "total", bucket_width=1000).collect()}
    assert got == {(1, 1): 1, (1, 5): 0, (1, 2000): 1, (1, 2500): 2, (1, 9999): 0, (2, 3): 4}


def test_numbering_handles_sparse_keys(spark):
    seqs = [7, 10 ** 12, 3 * 10 ** 15, 2 ** 40 + 5, 12, 999_999_999_999_999]
    rows = spark.createDataFrame([(s,) for s in seqs], "seq long")
    got = [r.n for r in consecutive_numbers(rows, "seq", "n", start=1, bucket_width=8).orderBy("seq").collect()]
    assert got == [1, 2, 3, 4, 5, 6]
