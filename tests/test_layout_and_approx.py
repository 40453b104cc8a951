"""Clustered rewrites keep every row; approximate dashboards stay within their bounds."""

import math
import tempfile

import duckdb

from carebase.plans import approx as A
from carebase.plans import layout as Lt
from carebase.sources.sinks import read_latest
from tests.oracle import duck


def test_clustered_rewrite_keeps_every_row(spark, sf001):
    out = tempfile.mkdtemp(prefix="carebase-layout-")
    report = {(r.table_name, r.partition_value): r.rows for r in Lt.write_clustered_tables(spark, sf001, out).collect()}
    con = duck(sf001)
    want = {("appointments", str(y)): n for y, n in con.execute(
        "SELECT year(appointment_date), count(*) FROM appointments GROUP BY 1").fetchall()}
    want.update({("lab_results", t): n for t, n in con.execute(
        "SELECT test_type, count(*) FROM lab_results GROUP BY 1").fetchall()})
    assert {k: v for k, v in report.items() if k[0] != "clinical_notes"} == want
    assert sum(v for k, v in report.items() if k[0] == "clinical_notes") == con.execute(
        "SELECT count(*) FROM clinical_notes").fetchone()[0]
    rerun = {(r.table_name, r.partition_value): r.rows for r in Lt.write_clustered_tables(spark, sf001, out).collect()}
    assert rerun == report


def test_360_profile_has_at_most_three_of_each(spark, sf001):
    df = Lt.patient_360_profiles(spark, sf001)
    assert df.filter("size(recent_notes) > 3 or size(recent_labs) > 3").count() == 0
    assert df.count() == df.select("patient_id").distinct().count()


def _within(est, exact, rel):
    return est == exact if exact <= 100 else abs(est - exact) <= rel * exact


def test_approx_department_counts_within_bounds(spark, sf001):
    con = duck(sf001)
    exact = {r[0]: r[1:] for r in con.execute("""
        WITH d AS (SELECT doctor_id, department_id FROM doctors),
        a AS (SELECT a.appointment_id, a.patient_id, d.department_id FROM appointments a JOIN d USING (doctor_id))
        SELECT dp.department_id, (SELECT count(DISTINCT doctor_id) FROM d WHERE d.department_id = dp.department_id),
               (SELECT count(DISTINCT appointment_id) FROM a WHERE a.department_id = dp.department_id),
               (SELECT count(DISTINCT patient_id) FROM a WHERE a.department_id = dp.department_id)
        FROM (SELECT DISTINCT department_id FROM departments) dp""").fetchall()}
    got = {r.department_id: (r.doctors, r.appointments, r.patients)
           for r in A.approx_department_performance(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, row in got.items():
        assert all(_within(e, x, 0.03) for e, x in zip(row, exact[k])), (k, row, exact[k])


def test_approx_patients_by_month_within_bounds(spark, sf001):
    exact = dict(duck(sf001).execute("""
        SELECT strftime(appointment_date, '%Y-%m'), count(DISTINCT patient_id) FROM appointments GROUP BY 1""").fetchall())
    got = {r.month: r.patients for r in A.approx_patients_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[m], exact[m], 0.02) for m in exact)


def test_heart_rate_percentiles_rank_bound(spark, sf001):
    got = {r.month: r for r in A.approx_heart_rate_percentiles(spark, sf001).collect()}
    con = duckdb.connect()
    from tests.brute import current, rows
    import json
    by_month = {}
    for n in current(rows(sf001, "clinical_notes"), "note_id", "visit_date").values():
        try:
            doc = json.loads(n["document"])
        except ValueError:
            continue
        hr = doc.get("vitals", {}).get("heart_rate_bpm") if isinstance(doc, dict) and isinstance(doc.get("vitals"), dict) else None
        if isinstance(hr, bool):
            hr = None
        if isinstance(hr, str):
            hr = int(hr) if hr.isdigit() and hr.isascii() else None
        if isinstance(hr, int) and hr >= 0:
            by_month.setdefault(n["visit_date"].strftime("%Y-%m"), []).append(hr)
    assert set(got) == set(by_month)
    for m, vals in by_month.items():
        vals.sort()
        n = len(vals)
        assert got[m].readings == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (m, q, v)


def test_filters_on_each_interleaved_column_skip_files(spark, sf0001, tmp_path):
    shares = {r.column_name: r for r in Lt.write_interleaved_visits(spark, sf0001, str(tmp_path), files=27).collect()}
    assert set(shares) == {"patient_id", "doctor_id", "appointment_date"}
    assert all(r.files == 27 and r.files_read < 0.7 for r in shares.values())
    written = read_latest(spark, str(tmp_path), "appointments")
    stored = spark.read.parquet(f"{sf0001}/appointments.parquet")
    assert written.exceptAll(stored.select(*written.columns)).isEmpty() and written.count() == stored.count()


def test_interleaved_order_takes_turns_and_allows_nulls(spark):
    grid = spark.createDataFrame([(a, b) for a in range(4) for b in range(4)] + [(None, None)], "a long, b long")
    order = {(r.a, r.b): r.k for r in grid.select("a", "b", Lt.interleaved_order(grid, ["a", "b"], 2).alias("k")).collect()}
    assert order.pop((None, None)) == 0 and sorted(order.values()) == list(range(16))
    assert {p for p, k in order.items() if k < 4} == {(0, 0), (0, 1), (1, 0), (1, 1)}
    assert grid.limit(0).select(Lt.interleaved_order(grid.limit(0), ["a"])).count() == 0
