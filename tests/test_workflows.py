"""Batch workflows equal a one-request-at-a-time replay of the call log."""

import json
from datetime import date

import pytest

from carebase.operators.transactions import effective_calls, outcomes
from carebase.plans import workflows as W
from carebase.plans.store import Store
from tests import brute

AS_OF = date(2026, 7, 1)
BASES = ["sf001", "odd_dir"]


@pytest.mark.parametrize("which", BASES)
def test_bookings_match_sequential_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.request_seq: (r.outcome, r.reason, r.appointment_id) for r in W.book_appointments(spark, base).collect()}
    assert got == brute.book(base)


@pytest.mark.parametrize("which", BASES)
def test_completions_match_sequential_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.request_seq: (r.outcome, r.reason, r.appointment_id, r.bill_id)
           for r in W.complete_visits(spark, base).collect()}
    assert got == brute.complete(base)


@pytest.mark.parametrize("which", BASES)
def test_note_saves_match_sequential_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.note_id: (r.patient_id, r.doctor_id, r.appointment_id, r.visit_date, r.subjective, r.blood_pressure,
                       r.heart_rate_bpm, r.follow_up_required, r.follow_up_weeks, r.doctor_comment)
           for r in W.save_clinical_notes(spark, base).collect()}
    assert got == brute.save_notes(base, AS_OF)


@pytest.mark.parametrize("which", BASES)
def test_lab_saves_match_sequential_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.lab_id: (r.patient_id, r.doctor_id, r.appointment_id, r.test_type, r.test_date, r.lab_status,
                      r.findings, None if r.results is None else json.loads(r.results))
           for r in W.save_lab_results(spark, base).collect()}
    assert got == brute.save_labs(base, AS_OF)


@pytest.mark.parametrize("which", BASES)
def test_transaction_outcomes_match_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.txn_id: (r.outcome, r.effective_calls, r.last_seq)
           for r in outcomes(Store(spark, base).calls()).collect()}
    assert got == brute.transactions(base)


def test_replay_keeps_standalone_and_committed_calls(spark, sf001):
    calls = Store(spark, sf001).calls()
    kept = {r.request_seq for r in effective_calls(calls).collect()}
    want = set()
    by_txn = {}
    for c in brute.calls(sf001):
        if c["txn_id"] is None:
            want.add(c["request_seq"])
        else:
            by_txn.setdefault(c["txn_id"], []).append(c)
    states = brute.transactions(sf001)
    for t, cs in by_txn.items():
        gone = brute.undone(cs)
        if states[t][0] == "committed":
            want |= {c["request_seq"] for c in cs if c["call"] not in brute.MARKERS and c["request_seq"] not in gone}
    assert kept == want


@pytest.mark.parametrize("which", BASES)
def test_register_and_book_matches_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.txn_id: (r.outcome, r.reason, r.patient_id, r.booked)
           for r in W.register_and_book(spark, base).collect()}
    assert got == brute.register_and_book(base, AS_OF)


@pytest.mark.parametrize("which", BASES)
def test_patches_match_sequential_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.note_id: (r.subjective, r.doctor_comment, r.follow_up_weeks, r.patches)
           for r in W.patch_clinical_notes(spark, base).collect()}
    assert got == brute.patch(base)


@pytest.mark.parametrize("which", BASES)
def test_purge_removes_dependants_transitively(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r.table_name, r.row_key) for r in W.purge_patients(spark, base).collect()}
    assert got == brute.purge(base)


def test_purge_leaves_no_rows_of_targets(spark, sf001):
    applied = W.apply_purges(spark, sf001)
    removed = applied.outcomes.filter("table_name = 'patients'").select("row_key")
    for name, df in applied.tables.items():
        assert df.join(removed, df.patient_id.cast("string") == removed.row_key, "left_semi").count() == 0, name


@pytest.mark.parametrize("which", BASES)
def test_rekey_follows_chained_email_groups(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r.table_name, r.row_key, r.old_patient_id, r.new_patient_id)
           for r in W.rekey_patients(spark, base).collect()}
    assert got == brute.rekey(base)


@pytest.mark.parametrize("which", BASES)
def test_transaction_outcomes_match_reference_sql(spark, request, which):
    from carebase.plans.reference_sql import reference_sql
    from tests.oracle import assert_same, duck
    base = request.getfixturevalue(which)
    assert_same(W.transaction_outcomes(spark, base), duck(base), reference_sql("transaction_outcomes"))


@pytest.mark.parametrize("which", BASES)
def test_registrations_match_sequential_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.request_seq: (r.outcome, r.reason, r.patient_id) for r in W.register_patients(spark, base).collect()}
    assert got == brute.register(base, AS_OF)


@pytest.mark.parametrize("name", ["book_appointments", "complete_visits", "replay_savepoints", "purge_patients",
                                  "register_patients"])
@pytest.mark.parametrize("which", BASES)
def test_workflow_matches_reference_sql(spark, request, which, name):
    from carebase.plans.reference_sql import reference_sql
    from tests.oracle import assert_same, duck
    base = request.getfixturevalue(which)
    assert_same(getattr(W, name)(spark, base), duck(base), reference_sql(name))


def test_clustered_layout_matches_reference_sql(spark, sf001, tmp_path):
    from carebase.plans.layout import write_clustered_tables
    from carebase.plans.reference_sql import reference_sql
    from tests.oracle import assert_same, duck
    assert_same(write_clustered_tables(spark, sf001, str(tmp_path / "layout")), duck(sf001),
                reference_sql("write_clustered_tables"))
