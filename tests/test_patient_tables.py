"""One patient's records: filtered as tables are read, and from tables kept by patient."""

import re

import pytest
from pyspark.sql import functions as F

from carebase.plans import patient_tables as P
from carebase.plans import reports as R


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def base(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def busiest(spark, base):
    """Patients with many visits, with bills in another name, and with documents saved again for somebody else."""
    appts = spark.read.parquet(f"{base}/appointments.parquet").select("appointment_id", F.col("patient_id").alias("visitor"))
    many = [r[0] for r in appts.groupBy("visitor").count().orderBy(F.desc("count"), "visitor").limit(1).collect()]
    bills = spark.read.parquet(f"{base}/billing.parquet").join(appts, "appointment_id").filter("visitor != patient_id")
    return many + [i for r in bills.limit(1).collect() for i in (r.visitor, r.patient_id)]


def test_records_of_one_patient_equal_those_among_all(spark, base, busiest, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("by-patient"))
    written = {r.table_name: r for r in P.write_patient_tables(spark, base, folder, buckets=5).collect()}
    assert written["patients"].rows == written["patients"].patients == spark.read.parquet(
        f"{base}/patients.parquet").select("patient_id").distinct().count()
    timeline, profile = R.patient_timeline(spark, base).cache(), R.patient_profile(spark, base).cache()
    kept = P.PatientTables(spark, base, folder, 5)
    assert rows(R.visit_timeline(kept)) == rows(timeline) and rows(R.profiles(kept)) == rows(profile)
    for patient in busiest:
        wanted = [rows(t.filter(F.col("patient_id") == patient)) for t in (profile, timeline)]
        assert [rows(R.patient_profile(spark, base, [patient])), rows(R.patient_timeline(spark, base, patient))] == wanted
        assert list(map(rows, P.patient_file(spark, base, folder, patient, 5))) == wanted


def test_documents_saved_again_for_another_patient_leave_the_first(spark, tmp_path, sf0001):
    # Made-up note: first saved for patient 1, then for patient 2.
    notes = spark.read.parquet(f"{sf0001}/clinical_notes.parquet").limit(1)
    first = notes.withColumns({"note_id": F.lit("n"), "patient_id": F.lit(1).cast("long"), "visit_date": F.lit("2025-01-01").cast("date")})
    later = first.withColumns({"patient_id": F.lit(2).cast("long"), "visit_date": F.lit("2025-02-01").cast("date")})
    store = R.Store(spark, sf0001, tables={"clinical_notes": first.union(later)})
    counts = {r.patient_id: r.clinical_notes for r in R.profiles(store, [1, 2]).collect()}
    assert counts.get(1) == 0 and R.profiles(store, [1]).first().clinical_notes == 0 and counts.get(2, 1) == 1


def test_one_patient_reads_one_bucket_and_filters_every_scan(spark, sf0001, tmp_path):
    P.write_patient_tables(spark, sf0001, str(tmp_path), buckets=8).collect()
    for df in P.patient_file(spark, sf0001, str(tmp_path), 1, 8):
        text = plan(df)
        scans = [s for s in re.findall(r"FileScan[^\n]*", text) if "patient_id" in s]
        assert scans and all("EqualTo(patient_id,1)" in s for s in scans)
        # A scan whose buckets nothing else needs is read without them, but still only from the patient's bucket.
        assert all("SelectedBucketsCount: 1 out of 8" in s or "disabled by query planner" in s for s in scans)


def test_filters_reach_the_scans_of_plain_tables(spark, sf0001):
    text = plan(R.patient_timeline(spark, sf0001, 1))
    appointments = [s for s in re.findall(r"FileScan[^\n]*", text) if "appointments.parquet" in s]
    assert appointments and all("EqualTo(patient_id,1)" in s for s in appointments)
