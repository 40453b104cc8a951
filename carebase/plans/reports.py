"""Operational reports over the clinical store.

Each report is a function ``(spark, base_dir, **parameters) -> DataFrame`` that
builds one lazy plan. Counting rules are explicit: appointments, bills and
treatments count once per key; notes and labs count their current version;
a patient extracted twice contributes each column's smallest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carebase.functions import documents as J
from carebase.functions.text import clock_time, folded, full_name, status_is
from carebase.operators.ranking import top_k, top_k_per_group
from carebase.plans.store import Store, bill_revenue, with_doc
from carebase.schema import DEFAULT_AS_OF, TOTAL

TIMELINE_COLUMNS = ["patient_id", "patient_name", "appointment_id", "appointment_date",
                    "appointment_time", "appointment_status", "reason", "doctor_name",
                    "department_name", "amount_eur", "payment_status"]


def _zero_money() -> Column:
    return F.lit(0).cast(TOTAL)


# ---------------------------------------------------------------------------
# Visit timeline


def patient_timeline(spark: SparkSession, base_dir: str, patient_id: int | None = None) -> DataFrame:
    """Every appointment with its patient, doctor, department and bills.

    One row per appointment and bill; an unbilled appointment appears once with
    NULL bill columns. Appointments whose patient, doctor or department is
    unknown are left out.
    """
    return visit_timeline(Store(spark, base_dir), patient_id)


def visit_timeline(st: Store, patient_id: int | None = None) -> DataFrame:
    """The timeline over the tables of ``st``, of one patient or of all."""
    if patient_id is not None:
        st = st.of_patients([patient_id])
    appts = st.appointments()
    patients = st.patient_names()
    doctors = st.doctors().select("doctor_id", "department_id",
                                  full_name("first_name", "last_name").alias("doctor_name"))
    depts = st.departments().select("department_id", "department_name")
    bills = st.visit_bills(["bill_id", "appointment_id", "amount_eur", "payment_status"])
    # Bills join first: the de-duplicated appointments are already partitioned
    # by appointment_id, so this join needs no second shuffle of them.
    return (appts
            .join(bills, "appointment_id", "left")
            .join(patients, "patient_id")
            .join(doctors, "doctor_id")
            .join(depts, "department_id")
            .select("patient_id", "patient_name", "appointment_id", "appointment_date",
                    "appointment_time", F.col("status").alias("appointment_status"), "reason",
                    "doctor_name", "department_name", "amount_eur", "payment_status"))


def recent_appointments(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The newest ``k`` timeline rows by date, time, appointment and amount."""
    tl = patient_timeline(spark, base_dir)
    return top_k(tl, [F.col("appointment_date").desc(), F.col("appointment_time").desc(),
                      F.col("appointment_id").desc(), F.col("amount_eur").desc_nulls_last()], k)


def upcoming_appointments(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                          doctor_id: int | None = None) -> DataFrame:
    """Each doctor's appointments from ``as_of`` on, in any status."""
    appts = Store(spark, base_dir).raw("appointments").filter(F.col("appointment_date") >= F.lit(as_of).cast("date"))
    if doctor_id is not None:
        appts = appts.filter(F.col("doctor_id") == doctor_id)
    return (appts.dropDuplicates(["appointment_id"])
            .select("appointment_id", "doctor_id", "patient_id", "appointment_date",
                    "appointment_time", "status", "reason"))


# ---------------------------------------------------------------------------
# Departments and doctors


def _appointment_facts(st: Store) -> DataFrame:
    """Distinct appointments with their doctor, status flags and billed amount."""
    appts = st.appointments(["appointment_id", "doctor_id", "patient_id", "appointment_date", "status"])
    revenue = bill_revenue(st.bills(["bill_id", "appointment_id", "amount_eur"]))
    return appts.join(revenue, "appointment_id", "left")


def _per_doctor(facts: DataFrame) -> DataFrame:
    return facts.groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(status_is("status", "Completed")).alias("completed_appointments"),
        F.count_if(status_is("status", "No-show")).alias("no_show_appointments"),
        F.count("status").alias("with_status"),
        F.sum("billed").alias("revenue"),
    )


def department_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doctors, appointments, completed and no-show visits and billed revenue per department.

    Aggregates per doctor first, then per department, so no distinct count has
    to expand rows; idle departments show zeros.
    """
    return department_totals(Store(spark, base_dir))


def department_totals(st: Store) -> DataFrame:
    """Department performance over the tables of ``st``."""
    per_doctor = _per_doctor(_appointment_facts(st))
    doctors = st.doctors().select("doctor_id", "department_id").dropDuplicates(["doctor_id"])
    per_dept = (doctors.join(per_doctor, "doctor_id", "left")
                .groupBy("department_id")
                .agg(F.count(F.lit(1)).alias("doctors"),
                     F.sum("appointments").alias("appointments"),
                     F.sum("completed_appointments").alias("completed_appointments"),
                     F.sum("no_show_appointments").alias("no_show_appointments"),
                     F.sum("revenue").alias("revenue_eur")))
    depts = st.departments().select("department_id", "department_name").dropDuplicates(["department_id"])
    return (depts.join(per_dept, "department_id", "left")
            .select("department_id", "department_name",
                    F.coalesce("doctors", F.lit(0)).cast("bigint").alias("doctors"),
                    F.coalesce("appointments", F.lit(0)).cast("bigint").alias("appointments"),
                    F.coalesce("completed_appointments", F.lit(0)).cast("bigint").alias("completed_appointments"),
                    F.coalesce("no_show_appointments", F.lit(0)).cast("bigint").alias("no_show_appointments"),
                    F.coalesce(F.col("revenue_eur").cast(TOTAL), _zero_money()).alias("revenue_eur")))


def top_departments(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Departments ranked by billed revenue, then appointment count."""
    perf = department_performance(spark, base_dir)
    return top_k(perf, [F.col("revenue_eur").desc(), F.col("appointments").desc(),
                        F.col("department_id").asc()], k)


def doctor_workload(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """Doctors ranked by appointment count and revenue, with completion rate."""
    st = Store(spark, base_dir)
    per_doctor = _per_doctor(_appointment_facts(st))
    doctors = st.doctors().select("doctor_id", "department_id",
                                  full_name("first_name", "last_name").alias("doctor_name"))
    depts = st.departments().select("department_id", "department_name")
    pct = F.round(F.try_divide(F.col("completed_appointments").cast("decimal(20,0)") * F.lit(100),
                               F.col("with_status").cast("decimal(20,0)")), 2).cast("decimal(5,2)")
    rows = (doctors.join(depts, "department_id")
            .join(per_doctor, "doctor_id", "left")
            .select("doctor_id", "doctor_name", "department_name",
                    F.coalesce("appointments", F.lit(0)).cast("bigint").alias("total_appointments"),
                    F.when(F.col("with_status") > 0, pct).alias("completed_pct"),
                    F.coalesce(F.col("revenue").cast(TOTAL), _zero_money()).alias("revenue_eur")))
    return top_k(rows, [F.col("total_appointments").desc(), F.col("revenue_eur").desc(),
                        F.col("doctor_id").asc()], k)


def department_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appointments, completed visits and billed revenue per department and month."""
    st = Store(spark, base_dir)
    facts = _appointment_facts(st)
    doctors = st.doctors().select("doctor_id", "department_id")
    depts = st.departments().select("department_id")
    return (facts.join(doctors, "doctor_id").join(depts, "department_id")
            .groupBy("department_id", F.date_format("appointment_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.count_if(status_is("status", "Completed")).alias("completed"),
                 F.coalesce(F.sum("billed").cast(TOTAL), _zero_money()).alias("revenue_eur")))


def monthly_trend(spark: SparkSession, base_dir: str, k: int = 24) -> DataFrame:
    """Appointments per calendar month with completed, cancelled and no-show counts,
    for the ``k`` earliest months."""
    counts = monthly_counts(Store(spark, base_dir).appointments(["appointment_id", "appointment_date", "status"]))
    return top_k(counts, [F.col("appointment_month").asc()], k)


def monthly_counts(appts: DataFrame) -> DataFrame:
    """Monthly appointment counts over distinct appointments."""
    return (appts.groupBy(F.date_format("appointment_date", "yyyy-MM").alias("appointment_month"))
            .agg(F.count(F.lit(1)).alias("appointments"),
                 F.count_if(status_is("status", "Completed")).alias("completed"),
                 F.count_if(status_is("status", "Cancelled")).alias("cancelled"),
                 F.count_if(status_is("status", "No-show")).alias("no_show")))


def double_booked_slots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Doctor time slots held by more than one Scheduled or Completed appointment."""
    appts = Store(spark, base_dir).appointments(["appointment_id", "doctor_id", "appointment_date",
                                                 "appointment_time", "status"])
    active = (appts.filter(status_is("status", "Scheduled") | status_is("status", "Completed"))
              .withColumn("slot_time", clock_time("appointment_time"))
              .filter(F.col("slot_time").isNotNull()))
    slot = ["doctor_id", "appointment_date", "slot_time"]
    # Count first (combined map-side), then gather ids only for the few clashing slots.
    clashing = active.groupBy(*slot).agg(F.count(F.lit(1)).alias("holders")).filter(F.col("holders") >= 2)
    return (active.join(clashing, slot, "left_semi")
            .groupBy(*slot)
            .agg(F.count(F.lit(1)).alias("holders"),
                 F.sort_array(F.collect_list("appointment_id")).alias("appointment_ids"))
            .select("doctor_id", "appointment_date", F.col("slot_time").alias("appointment_time"),
                    "holders", "appointment_ids"))


def delete_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every department and doctor, whether deleting it would be refused because
    other rows still reference it, and how many rows block it."""
    st = Store(spark, base_dir)
    dept_refs = (st.doctors().select("doctor_id", "department_id").distinct()
                 .groupBy("department_id").agg(F.count(F.lit(1)).alias("blocking")))
    depts = (st.departments().select("department_id").distinct()
             .join(dept_refs, "department_id", "left")
             .select(F.lit("departments").alias("table_name"),
                     F.col("department_id").cast("string").alias("row_key"),
                     F.coalesce("blocking", F.lit(0)).cast("bigint").alias("blocking_rows")))
    children = [("appointments", "appointment_id"), ("clinical_notes", "note_id"),
                ("treatment_records", "treatment_id"), ("lab_results", "lab_id")]
    refs = None
    for table, key in children:
        part = (st.raw(table).select(key, "doctor_id").distinct()
                .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n")))
        refs = part if refs is None else refs.unionByName(part)
    doc_refs = refs.groupBy("doctor_id").agg(F.sum("n").alias("blocking"))
    docs = (st.doctors().select("doctor_id").distinct()
            .join(doc_refs, "doctor_id", "left")
            .select(F.lit("doctors").alias("table_name"),
                    F.col("doctor_id").cast("string").alias("row_key"),
                    F.coalesce("blocking", F.lit(0)).cast("bigint").alias("blocking_rows")))
    return depts.unionByName(docs).withColumn("deletable", F.col("blocking_rows") == 0)


# ---------------------------------------------------------------------------
# Patients and billing


def patient_profile(spark: SparkSession, base_dir: str, patient_ids: list[int] | None = None) -> DataFrame:
    """One profile row per patient: visits, documents, total billed and latest dates.

    The five child tables are reduced to per-patient partial rows and combined
    by one aggregation on patient_id, instead of five separate joins.
    """
    return profiles(Store(spark, base_dir), patient_ids)


def profiles(st: Store, patient_ids: list[int] | None = None) -> DataFrame:
    """The profiles over the tables of ``st``, of some patients or of all."""
    if patient_ids is not None:
        st = st.of_patients(patient_ids)

    def only(df: DataFrame) -> DataFrame:
        return df.filter(F.col("patient_id").isin(patient_ids)) if patient_ids is not None else df

    zero = F.lit(0).cast("bigint")
    null_date = F.lit(None).cast("date")
    null_money = F.lit(None).cast(TOTAL)

    def part(df: DataFrame, appts=zero, notes=zero, treats=zero, labs=zero, billed=null_money,
             note_date=null_date, lab_date=null_date) -> DataFrame:
        return df.select("patient_id", appts.alias("n_appts"), notes.alias("n_notes"),
                         treats.alias("n_treats"), labs.alias("n_labs"), billed.alias("billed"),
                         note_date.alias("note_date"), lab_date.alias("lab_date"))

    one = F.lit(1).cast("bigint")
    parts = [
        part(only(st.appointments(["appointment_id", "patient_id"])), appts=one),
        part(only(st.current_notes(["patient_id"])), notes=one, note_date=F.col("visit_date")),
        part(only(st.treatments(["treatment_id", "patient_id"])), treats=one),
        part(only(st.current_labs(["patient_id"])), labs=one, lab_date=F.col("test_date")),
        part(only(st.bills(["bill_id", "patient_id", "amount_eur"])), billed=F.col("amount_eur").cast(TOTAL)),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    history = stacked.groupBy("patient_id").agg(
        F.sum("n_appts").alias("total_appointments"), F.sum("n_notes").alias("clinical_notes"),
        F.sum("n_treats").alias("treatment_records"), F.sum("n_labs").alias("lab_results"),
        F.sum("billed").alias("total_billed_eur"), F.max("note_date").alias("latest_clinical_note_date"),
        F.max("lab_date").alias("latest_lab_test_date"))
    patients = only(st.patients(["first_name", "last_name", "gender", "date_of_birth", "blood_type",
                                 "insurance_provider"]))
    return (patients.join(history, "patient_id", "left")
            .select("patient_id", full_name("first_name", "last_name").alias("patient_name"), "gender",
                    "date_of_birth", "blood_type", "insurance_provider",
                    F.coalesce("total_appointments", zero).alias("total_appointments"),
                    F.coalesce("clinical_notes", zero).alias("clinical_notes"),
                    F.coalesce("treatment_records", zero).alias("treatment_records"),
                    F.coalesce("lab_results", zero).alias("lab_results"),
                    F.coalesce(F.col("total_billed_eur").cast(TOTAL), _zero_money()).alias("total_billed_eur"),
                    "latest_clinical_note_date", "latest_lab_test_date"))


def top_patients_by_billing(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Patients ranked by the amount billed for their appointments.

    A bill counts for the patient of its appointment, not the patient written
    on the bill.
    """
    st = Store(spark, base_dir)
    revenue = bill_revenue(st.bills(["bill_id", "appointment_id", "amount_eur"]))
    appts = st.appointments(["appointment_id", "patient_id"])
    per_patient = (appts.join(revenue, "appointment_id")
                   .groupBy("patient_id")
                   .agg(F.count(F.lit(1)).alias("appointments"),
                        F.sum("billed").cast(TOTAL).alias("total_billed_eur")))
    patients = st.patients(["first_name", "last_name", "insurance_provider"])
    rows = (per_patient.join(patients, "patient_id")
            .select("patient_id", full_name("first_name", "last_name").alias("patient_name"),
                    "insurance_provider", "appointments", "total_billed_eur"))
    return top_k(rows, [F.col("total_billed_eur").desc_nulls_last(), F.col("patient_id").asc()], k)


def outstanding_bills_by_insurer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unpaid and partly paid bills per insurance provider and payment status."""
    from carebase.functions.text import canon_enum
    st = Store(spark, base_dir)
    bills = (st.bills(["bill_id", "patient_id", "amount_eur", "payment_status"])
             .withColumn("status", canon_enum("payment_status", ["Pending", "Overdue", "Partially Paid"]))
             .filter(F.col("status").isNotNull()))
    insurers = st.patients(["insurance_provider"])
    return (bills.join(insurers, "patient_id", "left")
            .groupBy("insurance_provider", F.col("status").alias("payment_status"))
            .agg(F.count(F.lit(1)).alias("bills"),
                 F.coalesce(F.sum("amount_eur").cast(TOTAL), _zero_money()).alias("amount_eur")))


def find_patients_by_name(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Patients whose "first last" name equals ``name`` ignoring case, accents and
    trailing spaces."""
    st = Store(spark, base_dir)
    raw = st.raw("patients").select("patient_id", "first_name", "last_name", "date_of_birth")
    matches = raw.filter(folded(full_name("first_name", "last_name")) == folded(F.lit(name)))
    collapsed = st.patients(["first_name", "last_name", "date_of_birth"])
    return (collapsed.join(matches.select("patient_id").distinct(), "patient_id", "left_semi")
            .select("patient_id", "first_name", "last_name", "date_of_birth"))


def volume_check(spark: SparkSession, base_dir: str, min_rows: int = 100) -> DataFrame:
    """Row counts of the eight main tables and whether each reaches ``min_rows``."""
    from carebase.schema import MAIN_TABLES
    st = Store(spark, base_dir)
    counts = None
    for table in MAIN_TABLES:
        c = st.raw(table).select(F.lit(table).alias("table_name")).groupBy("table_name").agg(
            F.count(F.lit(1)).alias("records"))
        counts = c if counts is None else counts.unionByName(c)
    names = spark.createDataFrame([(t,) for t in MAIN_TABLES], "table_name string")
    return (names.join(counts, "table_name", "left")
            .select("table_name", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
            .withColumn("status", F.when(F.col("records") >= min_rows, F.lit("OK"))
                        .otherwise(F.lit("Needs more data"))))


# ---------------------------------------------------------------------------
# Documents


def document_store_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalogued collection with the number of distinct documents it holds."""
    st = Store(spark, base_dir)
    counts = None
    for table, key in (("clinical_notes", "note_id"), ("treatment_records", "treatment_id"),
                       ("lab_results", "lab_id")):
        c = (st.raw(table).select(key).distinct()
             .agg(F.count(F.lit(1)).alias("documents_stored"))
             .select(F.lit(table).alias("collection_name"), "documents_stored"))
        counts = c if counts is None else counts.unionByName(c)
    catalog = st.raw("document_collection_catalog")
    return (catalog.join(F.broadcast(counts), "collection_name", "left")
            .select("collection_name", "business_reason", "modelling_choice", "documents_stored"))


def _note_text_fields(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        J.text_at("doc", "$.subjective").alias("subjective"),
        J.text_at("doc", "$.vitals.blood_pressure").alias("blood_pressure"),
        J.text_at("doc", "$.doctor_comment").alias("doctor_comment"),
        J.text_at("doc", "$.follow_up_weeks").alias("follow_up_weeks_text"),
        J.integer_at("doc", "$.vitals.heart_rate_bpm").alias("heart_rate_int"),
        J.flag_at("doc", "$.follow_up_required").alias("follow_up_flag"),
    )


def follow_up_queue(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Notes flagged for follow-up, newest first, with patient, doctor and vitals."""
    st = Store(spark, base_dir)
    notes = _note_text_fields(with_doc(st.current_notes(["patient_id", "doctor_id"])))
    flagged = notes.filter(F.col("follow_up_flag") == 1)
    doctors = st.doctors().select("doctor_id", full_name("first_name", "last_name").alias("doctor_name"))
    rows = (flagged.join(st.patient_names(), "patient_id").join(doctors, "doctor_id")
            .select("note_id", "patient_id", "patient_name", "visit_date", "doctor_name", "blood_pressure",
                    F.col("heart_rate_int").alias("heart_rate_bpm"),
                    F.col("follow_up_weeks_text").alias("follow_up_weeks"), "doctor_comment"))
    return top_k(rows, [F.col("visit_date").desc(), F.col("note_id").asc()], k)


def _lab_rows(st: Store) -> DataFrame:
    labs = with_doc(st.current_labs(["patient_id", "test_type"]))
    return labs.select("lab_id", "patient_id", "test_type", "test_date",
                       J.text_at("doc", "$.status").alias("lab_status"),
                       J.text_at("doc", "$.findings").alias("findings"))


def lab_risk_summary(spark: SparkSession, base_dir: str, status_like: str | None = None) -> DataFrame:
    """Every current lab result with patient, test, status and findings; optionally
    only statuses matching a LIKE pattern, ignoring case."""
    st = Store(spark, base_dir)
    labs = _lab_rows(st)
    if status_like is not None:
        labs = labs.filter(F.col("lab_status").ilike(status_like))
    return (labs.join(st.patient_names(), "patient_id")
            .select("lab_id", "patient_id", "patient_name", "test_type", "test_date", "lab_status", "findings"))


def abnormal_labs(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """The newest labs whose status is exactly Abnormal - Reviewed or Pending Review."""
    st = Store(spark, base_dir)
    labs = _lab_rows(st).filter(F.col("lab_status").isin("Abnormal - Reviewed", "Pending Review"))
    rows = (labs.join(st.patient_names(), "patient_id")
            .select("lab_id", "patient_id", "patient_name", "test_type", "test_date", "lab_status", "findings"))
    return top_k(rows, [F.col("test_date").desc(), F.col("lab_id").asc()], k)


def lab_status_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current lab results counted by test type and document status."""
    labs = _lab_rows(Store(spark, base_dir))
    return (labs.groupBy("test_type", "lab_status").agg(F.count(F.lit(1)).alias("total_results"))
            .orderBy(F.col("test_type").asc(), F.col("total_results").desc(), F.col("lab_status").asc_nulls_last()))


def patient_recent_notes(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most recent current notes of every patient; only these are parsed."""
    notes = Store(spark, base_dir).current_notes(["patient_id"])
    recent = with_doc(top_k_per_group(notes, ["patient_id"], [F.col("visit_date").desc(), F.col("note_id").desc()], k))
    return recent.select("patient_id", "note_id", "visit_date",
                         J.text_at("doc", "$.subjective").alias("subjective_note"),
                         J.text_at("doc", "$.vitals.blood_pressure").alias("blood_pressure"),
                         J.text_at("doc", "$.vitals.heart_rate_bpm").alias("heart_rate_bpm"),
                         J.text_at("doc", "$.doctor_comment").alias("doctor_comment"))


def patient_recent_labs(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most recent current lab results of every patient."""
    labs = Store(spark, base_dir).current_labs(["patient_id", "test_type"])
    recent = with_doc(top_k_per_group(labs, ["patient_id"], [F.col("test_date").desc(), F.col("lab_id").desc()], k))
    return recent.select("patient_id", "lab_id", "test_type", "test_date",
                         J.text_at("doc", "$.status").alias("lab_status"),
                         J.text_at("doc", "$.findings").alias("findings"))


def heart_rate_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many current notes record a heart rate, and the mean, min and max of the
    usable readings (non-negative integers or digit strings)."""
    notes = with_doc(Store(spark, base_dir).current_notes())
    present = J.is_object("document", "doc") & J.has_key("doc", "$.vitals.heart_rate_bpm")
    value = J.integer_at("doc", "$.vitals.heart_rate_bpm", allow_negative=False, to="bigint")
    return notes.agg(
        F.count_if(present).alias("notes_with_heart_rate"),
        F.round(F.sum(value.cast("decimal(20,0)")).cast("decimal(25,0)") / F.count(value).cast("decimal(12,0)"), 1)
        .try_cast("decimal(10,1)").alias("average_heart_rate"),
        F.min(value).cast("bigint").alias("min_heart_rate"),
        F.max(value).cast("bigint").alias("max_heart_rate"),
    )


def multi_medication(spark: SparkSession, base_dir: str, min_items: int = 3, k: int = 10) -> DataFrame:
    """Medication treatments listing at least ``min_items`` medications."""
    st = Store(spark, base_dir)
    treats = (st.treatments(["treatment_id", "patient_id", "treatment_type", "document"])
              .filter(F.lower(F.rtrim("treatment_type")) == "medication"))
    doc = with_doc(treats)
    rows = (doc.select("treatment_id", "patient_id",
                       J.length_at("doc", "$.medications").alias("medication_count"),
                       J.json_text(J.node("doc", "$.medications")).alias("medications"))
            .filter(F.col("medication_count") >= min_items)
            .join(st.patient_names(), "patient_id")
            .select("treatment_id", "patient_id", "patient_name", "medication_count", "medications"))
    return top_k(rows, [F.col("treatment_id").asc()], k)


def medication_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many treatments and patients list each medication."""
    treats = with_doc(Store(spark, base_dir).treatments(["treatment_id", "patient_id", "document"]))
    items = F.try_variant_get(J.node("doc", "$.medications"), "$", "array<variant>")
    listed = (treats.select("treatment_id", "patient_id", F.explode(items).alias("item"))
              .filter(J.kind(F.col("item")) == "STRING")
              .select("treatment_id", "patient_id",
                      F.try_variant_get("item", "$", "string").alias("medication"))
              .dropDuplicates(["medication", "treatment_id"]))
    return listed.groupBy("medication").agg(F.count(F.lit(1)).alias("treatments"),
                                            F.count_distinct("patient_id").alias("patients"))


def documents_by_flag(spark: SparkSession, base_dir: str, collection: str = "lab_results",
                      status: str = "Abnormal - Reviewed") -> DataFrame:
    """Whole current documents selected by a derived flag: follow-up notes, or labs
    with a given status."""
    st = Store(spark, base_dir)
    if collection == "clinical_notes":
        notes = with_doc(st.current_notes(["patient_id"]))
        return (notes.filter(J.flag_at("doc", "$.follow_up_required") == 1)
                .select(F.col("note_id").alias("doc_id"), "patient_id",
                        F.col("visit_date").alias("doc_date"), "document"))
    if collection == "lab_results":
        labs = with_doc(st.current_labs(["patient_id"]))
        return (labs.filter(J.text_at("doc", "$.status") == F.lit(status))
                .select(F.col("lab_id").alias("doc_id"), "patient_id",
                        F.col("test_date").alias("doc_date"), "document"))
    raise ValueError(f"unknown collection {collection!r}")


def note_details(spark: SparkSession, base_dir: str, note_ids: list[str] | None = None) -> DataFrame:
    """Subjective text, current doctor comment and follow-up weeks of each current note."""
    notes = Store(spark, base_dir).current_notes()
    if note_ids is not None:
        notes = notes.filter(F.col("note_id").isin(note_ids))
    doc = with_doc(notes)
    return doc.select("note_id", J.text_at("doc", "$.subjective").alias("subjective"),
                      J.text_at("doc", "$.doctor_comment").alias("updated_comment"),
                      J.text_at("doc", "$.follow_up_weeks").alias("follow_up_weeks"))


def note_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current note document flattened into typed columns."""
    doc = with_doc(Store(spark, base_dir).current_notes(["patient_id"]))
    return doc.select(
        "note_id", "patient_id", "visit_date",
        J.is_object("document", "doc").alias("readable"),
        J.text_at("doc", "$.subjective").alias("subjective"),
        J.text_at("doc", "$.vitals.blood_pressure").alias("blood_pressure"),
        J.integer_at("doc", "$.vitals.heart_rate_bpm").alias("heart_rate_bpm"),
        J.flag_at("doc", "$.follow_up_required").alias("follow_up_required"),
        J.integer_at("doc", "$.follow_up_weeks").alias("follow_up_weeks"),
        J.text_at("doc", "$.doctor_comment").alias("doctor_comment"),
    )


def lab_values_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per analyte of every current lab's results object."""
    labs = with_doc(Store(spark, base_dir).current_labs(["patient_id", "test_type"]))
    entries = F.try_variant_get(J.node("doc", "$.results"), "$", "map<string,variant>")
    exploded = labs.select("lab_id", "patient_id", "test_type", "test_date",
                           F.explode(entries).alias("result_key", "value"))
    numeric = J.kind(F.col("value")).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    return exploded.select("lab_id", "patient_id", "test_type", "test_date", "result_key",
                           J.value_text(F.col("value")).alias("value_text"),
                           F.when(numeric, F.try_variant_get("value", "$", "double")).alias("value_number"))
