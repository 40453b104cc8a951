"""Write workflows: the application's calls applied as batch jobs over the call log.

The application handled one call at a time (book a visit, complete it, save a
note or a lab, patch a note, purge a patient). Here each kind of call is one
job over all its requests, with the same outcome as applying them one by one
in ``request_seq`` order: requests are validated with joins, conflicts among
requests are settled by aggregations on the contested key, and new ids are
numbered in request order without a single-task global sort.

Every job returns a result object holding the per-request outcomes, the rows
to append or replace, and the next state of the tables it changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carebase.functions import documents as J
from carebase.functions.text import canon_enum, clock_time, folded, status_is
from carebase.operators.components import connected
from carebase.operators.dedupe import latest_per_key, one_per_key
from carebase.operators.integrity import duplicate_keys, orphans
from carebase.operators.ranking import consecutive_numbers
from carebase.operators.transactions import mark_undone, MARKERS
from carebase.plans.store import Store
from carebase.schema import (DEFAULT_AS_OF, GENDERS, PAYMENT_METHODS, RAW_SCHEMAS,
                             SLOT_HOLDING_STATUSES)
from carebase.session import cut_lineage, scratch_path
from carebase.sources.sizing import sized_by
from carebase.sources.sinks import new_run_id, write_version

SLOT = ["doctor_id", "appointment_date", "slot_time"]


@dataclass
class Applied:
    """Outcome of applying one kind of call: what the job returns, the next state of the
    tables, and the rows that it adds or replaces in them."""
    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    changes: dict[str, DataFrame] = field(default_factory=dict)


def _written(spark: SparkSession, job: str, applied: Applied, output_dir: str | None) -> DataFrame:
    """Write the changed rows of each table, the rejects and the outcomes as a new version
    under ``output_dir`` (a new scratch folder if None), and return the outcomes read back."""
    out, run_id = output_dir or scratch_path(spark, job), new_run_id()
    rejects = applied.tables.get("rejects")
    if rejects is None and "reason" in applied.outcomes.columns:
        rejects = applied.outcomes.filter(F.col("reason").isNotNull())
    for name, rows in {**applied.changes, **({"rejects": rejects} if rejects is not None else {})}.items():
        write_version(rows, out, name, run_id)
    return spark.read.parquet(write_version(applied.outcomes, out, "outcomes", run_id))


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, failing in rules:
        cond = F.coalesce(failing, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def _ledger(req: DataFrame) -> DataFrame:
    """request_seq, outcome and reason of every request of a job."""
    return req.select("request_seq",
                      F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
                      "reason")


def _keys(df: DataFrame, key: str, alias: str = "_k") -> DataFrame:
    return df.select(F.col(key).alias(alias)).filter(F.col(alias).isNotNull()).distinct()


def _flag_known(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    k = keys.withColumn(flag, F.lit(True))
    return (df.join(k, df[column] == k["_k"], "left").drop("_k")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def _touched(df: DataFrame, requests: DataFrame, on: list[str], request_cols: list[str] | None = None) -> DataFrame:
    """The rows of ``df`` whose ``on`` columns match a request: a large table is
    narrowed to the keys a batch touches before anything aggregates it."""
    keys = requests.select(*[F.col(r).alias(c) for c, r in zip(on, request_cols or on)]).dropna().distinct()
    return df.join(keys, on, "left_semi")


def _max_or_zero(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(column), F.lit(0)).alias("_base"))


def held_slots(appointments: DataFrame) -> DataFrame:
    """Distinct slots held by Scheduled or Completed visits, times zero-padded."""
    active = status_is("status", SLOT_HOLDING_STATUSES[0]) | status_is("status", SLOT_HOLDING_STATUSES[1])
    return (appointments.filter(active)
            .select("doctor_id", "appointment_date", clock_time("appointment_time").alias("slot_time"))
            .filter(F.col("slot_time").isNotNull()).distinct())


# ---------------------------------------------------------------------------
# Bookings


def booking_requests(calls: DataFrame) -> DataFrame:
    return calls.select("request_seq", "txn_id", "booking.*")


def book(requests: DataFrame, appointments: DataFrame, patient_keys: DataFrame,
         doctor_keys: DataFrame) -> Applied:
    """Apply booking requests (request_seq, patient_id, doctor_id, appointment_date,
    appointment_time, visit_reason) in request order.

    Reasons, first that applies: unknown_patient, unknown_doctor, invalid (no
    date or unreadable time), slot_taken (held by a Scheduled or Completed
    visit, or by an earlier accepted request). The earliest otherwise-valid
    request for a free slot wins it; winners get consecutive new ids above the
    largest existing appointment_id in request order.
    """
    req = requests.withColumn("slot_time", clock_time("appointment_time"))
    req = _flag_known(req, "patient_id", patient_keys, "_known_patient")
    req = _flag_known(req, "doctor_id", doctor_keys, "_known_doctor")
    held = held_slots(_touched(appointments, req, ["doctor_id", "appointment_date"])).withColumn("_held", F.lit(True))
    req = req.join(held, SLOT, "left").withColumn("_held", F.coalesce("_held", F.lit(False)))
    req = req.withColumn("reason", _first_reason([
        ("unknown_patient", ~F.col("_known_patient")),
        ("unknown_doctor", ~F.col("_known_doctor")),
        ("invalid", F.col("appointment_date").isNull() | F.col("slot_time").isNull()),
        ("slot_taken", F.col("_held")),
    ]))
    # Materialise the validated requests once: the steps below read them three times.
    req = cut_lineage(req.drop("_known_patient", "_known_doctor", "_held"))
    # Among requests still valid, the earliest per slot wins; found by a
    # per-slot minimum joined back on the unique request_seq, so a contested
    # slot never gathers its requests into one task.
    winners = (req.filter(F.col("reason").isNull()).groupBy(*SLOT)
               .agg(F.min("request_seq").alias("request_seq")).select("request_seq")
               .withColumn("_wins", F.lit(True)))
    req = (req.join(winners, "request_seq", "left")
           .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_wins").isNull(), F.lit("slot_taken"))
                       .otherwise(F.col("reason"))))
    base = _max_or_zero(appointments, "appointment_id")
    accepted = consecutive_numbers(req.filter(F.col("reason").isNull()).select("request_seq").crossJoin(base),
                                   "request_seq", "new_id", start=F.col("_base") + 1).select("request_seq", "new_id")
    out = req.join(accepted, "request_seq", "left")
    outcomes = out.select("request_seq",
                          F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
                          "reason", F.col("new_id").alias("appointment_id"))
    new_rows = out.filter(F.col("reason").isNull()).select(
        F.col("new_id").alias("appointment_id"), "patient_id", "doctor_id", "appointment_date",
        F.col("slot_time").alias("appointment_time"), F.lit("Scheduled").alias("status"),
        F.col("visit_reason").alias("reason"))
    return Applied(outcomes, {"new_appointments": new_rows,
                              "appointments": appointments.unionByName(new_rows)}, {"appointments": new_rows})


def _standalone_bookings(st: Store) -> DataFrame:
    return (booking_requests(st.calls("book_appointment", standalone=True))
            .withColumnRenamed("reason", "visit_reason").drop("txn_id"))


def apply_bookings(spark: SparkSession, base_dir: str, calls: DataFrame | None = None,
                   tables: dict[str, DataFrame] | None = None) -> Applied:
    st = Store(spark, base_dir, calls, tables)
    return book(_standalone_bookings(st), st.raw("appointments"), _keys(st.raw("patients"), "patient_id"),
                _keys(st.raw("doctors"), "doctor_id"))


def book_appointments(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply every standalone booking call in request order: write the new appointments and
    the rejects, and return the outcomes."""
    return _written(spark, "book-appointments", apply_bookings(spark, base_dir), output_dir)


# ---------------------------------------------------------------------------
# Visit completion


def complete(requests: DataFrame, appointments: DataFrame, billing: DataFrame, as_of: str) -> Applied:
    """Apply completion requests (request_seq, appointment_id, amount_eur, payment_method).

    Reasons: invalid_amount, invalid_method, unknown_appointment. An accepted
    request marks the visit Completed and writes its bill: the visit's
    existing bill with the smallest bill_id, else one bill created by the
    visit's first accepted request and numbered above the largest bill_id in
    request order. The visit's last accepted request sets amount, method,
    status Pending and billing date.
    """
    appt_patient = one_per_key(_touched(appointments.select("appointment_id", "patient_id"), requests,
                                        ["appointment_id"]), "appointment_id")
    req = (requests.withColumn("method", canon_enum("payment_method", PAYMENT_METHODS))
           .join(appt_patient.withColumn("_known", F.lit(True)), "appointment_id", "left"))
    req = req.withColumn("reason", _first_reason([
        ("invalid_amount", F.col("amount_eur").isNull() | (F.col("amount_eur") < 0)),
        ("invalid_method", F.col("method").isNull()),
        ("unknown_appointment", F.col("appointment_id").isNull() | F.col("_known").isNull()),
    ]))
    req = cut_lineage(req.drop("_known"))
    ok = req.filter(F.col("reason").isNull())
    existing = (_touched(billing, ok, ["appointment_id"])
                .groupBy("appointment_id").agg(F.min("bill_id").alias("_existing")))
    per_visit = (ok.groupBy("appointment_id")
                 .agg(F.min("request_seq").alias("_first"),
                      F.max_by(F.struct("amount_eur", "method", "request_seq"), "request_seq").alias("_last"))
                 .join(existing, "appointment_id", "left"))
    base = _max_or_zero(billing, "bill_id")
    fresh = consecutive_numbers(per_visit.filter(F.col("_existing").isNull()).select("appointment_id", "_first")
                                .crossJoin(base), "_first", "_new", start=F.col("_base") + 1)
    per_visit = (per_visit.join(fresh.select("appointment_id", "_new"), "appointment_id", "left")
                 .withColumn("bill_id", F.coalesce("_existing", "_new")))
    out = req.join(per_visit.select("appointment_id", "bill_id"), "appointment_id", "left")
    outcomes = out.select("request_seq",
                          F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
                          "reason", "appointment_id",
                          F.when(F.col("reason").isNull(), F.col("bill_id")).alias("bill_id"))
    completed = per_visit.select("appointment_id").withColumn("_done", F.lit(True))
    next_appts = (appointments.join(completed, "appointment_id", "left")
                  .withColumn("status", F.when(F.col("_done"), F.lit("Completed")).otherwise(F.col("status")))
                  .drop("_done").select(*appointments.columns))
    as_of_date = F.lit(as_of).cast("date")
    written = per_visit.join(appt_patient, "appointment_id").select(
        "bill_id", "appointment_id", F.col("patient_id").alias("_appt_patient"),
        F.col("_last.amount_eur").alias("_amount"), F.col("_last.method").alias("_method"),
        F.col("_existing").isNotNull().alias("_update"))
    updates = written.filter("_update").select("bill_id", "_amount", "_method")
    next_bills = (billing.join(updates, "bill_id", "left")
                  .withColumn("amount_eur", F.when(F.col("_method").isNotNull(), F.col("_amount"))
                              .otherwise(F.col("amount_eur")))
                  .withColumn("payment_status", F.when(F.col("_method").isNotNull(), F.lit("Pending"))
                              .otherwise(F.col("payment_status")))
                  .withColumn("billing_date", F.when(F.col("_method").isNotNull(), as_of_date)
                              .otherwise(F.col("billing_date")))
                  .withColumn("payment_method", F.when(F.col("_method").isNotNull(), F.col("_method"))
                              .otherwise(F.col("payment_method")))
                  .select(*billing.columns))
    new_bills = written.filter(~F.col("_update")).select(
        "bill_id", F.col("_appt_patient").alias("patient_id"), "appointment_id",
        F.col("_amount").alias("amount_eur"), F.col("_method").alias("payment_method"),
        F.lit("Pending").alias("payment_status"), as_of_date.alias("billing_date"))
    changed_bills = next_bills.join(updates.select("bill_id"), "bill_id", "left_semi").select(*billing.columns)
    return Applied(outcomes, {"appointments": next_appts, "billing": next_bills.unionByName(new_bills),
                              "written_bills": written},
                   {"appointments": next_appts.join(completed, "appointment_id", "left_semi"),
                    "billing": changed_bills.unionByName(new_bills)})


def apply_completions(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> Applied:
    st = Store(spark, base_dir)
    req = st.calls("complete_visit", standalone=True).select("request_seq", "completion.*")
    return complete(req, st.raw("appointments"), st.raw("billing"), as_of)


def complete_visits(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                    output_dir: str | None = None) -> DataFrame:
    """Apply every standalone visit completion in request order: write the changed
    appointments, the bills and the rejects, and return the outcomes."""
    return _written(spark, "complete-visits", apply_completions(spark, base_dir, as_of), output_dir)


# ---------------------------------------------------------------------------
# Document saves


def note_document(subjective: Column, blood_pressure: Column, heart_rate: Column, follow_up: Column,
                  weeks: Column, comment: Column) -> Column:
    """The note document (VARIANT) a save writes; follow-up is true only for input 1."""
    vitals = F.to_variant_object(F.struct(J.to_json_value(blood_pressure).alias("blood_pressure"),
                                          J.to_json_value(heart_rate).alias("heart_rate_bpm")))
    return F.to_variant_object(F.struct(
        J.to_json_value(subjective).alias("subjective"),
        vitals.alias("vitals"),
        J.to_json_value(F.coalesce(follow_up == 1, F.lit(False))).alias("follow_up_required"),
        J.to_json_value(weeks).alias("follow_up_weeks"),
        J.to_json_value(comment).alias("doctor_comment"),
    ))


def with_note_columns(notes: DataFrame) -> DataFrame:
    """Note rows with the columns that the collection derives from their documents."""
    doc = J.parse("document")
    return notes.withColumns({"follow_up_required": J.flag_at(doc, "$.follow_up_required"),
                              "heart_rate_bpm": J.integer_at(doc, "$.vitals.heart_rate_bpm")})


def with_lab_columns(labs: DataFrame) -> DataFrame:
    """Lab rows with the status that the collection derives from their documents."""
    return labs.withColumn("lab_status", J.text_at(J.parse("document"), "$.status"))


def save_notes(requests: DataFrame, appointments: DataFrame, notes: DataFrame, as_of: str) -> Applied:
    """Apply note saves (request_seq and the note arguments).

    Reasons: unknown_appointment, too_long. The note id is
    note_app_<appointment_id>; the last accepted request per note sets the
    document and visit date; patient, doctor and appointment come from the
    stored note if there is one, else from the request's appointment.
    """
    appt = one_per_key(_touched(appointments.select("appointment_id", "patient_id", "doctor_id"), requests,
                                ["appointment_id"]), "appointment_id")
    req = requests.join(appt.select("appointment_id").withColumn("_known", F.lit(True)), "appointment_id", "left")
    req = req.withColumn("reason", _first_reason([
        ("unknown_appointment", F.col("appointment_id").isNull() | F.col("_known").isNull()),
        ("too_long", (F.char_length("subjective") > 500) | (F.char_length("doctor_comment") > 500)
         | (F.char_length("blood_pressure") > 20)),
    ])).withColumn("note_id", F.concat(F.lit("note_app_"), F.col("appointment_id").cast("string")))
    last = (req.filter(F.col("reason").isNull()).groupBy("note_id")
            .agg(F.max_by(F.struct(*[c for c in req.columns if c not in ("note_id", "reason", "_known")]),
                          "request_seq").alias("_r"))
            .select("note_id", "_r.*"))
    stored = (latest_per_key(_touched(notes.select("note_id", "visit_date", "document", "patient_id", "doctor_id",
                                                   "appointment_id"),
                                      last, ["note_id"]), "note_id", ["visit_date", "document"])
              .select("note_id", F.col("patient_id").alias("_sp"), F.col("doctor_id").alias("_sd"),
                      F.col("appointment_id").alias("_sa")))
    doc = note_document(F.col("subjective"), F.col("blood_pressure"), F.col("heart_rate_bpm"),
                        F.col("follow_up_required"), F.col("follow_up_weeks"), F.col("doctor_comment"))
    written = (last.join(stored, "note_id", "left").join(appt, "appointment_id", "left")
               .select("note_id", F.coalesce("_sp", "patient_id").alias("patient_id"),
                       F.coalesce("_sd", "doctor_id").alias("doctor_id"),
                       F.coalesce("_sa", "appointment_id").alias("appointment_id"), F.lit(as_of).cast("date").alias("visit_date"), doc.alias("_doc"), "request_seq")
               .withColumn("document", J.json_text(F.col("_doc"))))
    readback = written.select(
        "note_id", "patient_id", "doctor_id", "appointment_id", "visit_date",
        J.text_at("_doc", "$.subjective").alias("subjective"),
        J.text_at("_doc", "$.vitals.blood_pressure").alias("blood_pressure"),
        J.integer_at("_doc", "$.vitals.heart_rate_bpm").alias("heart_rate_bpm"),
        J.flag_at("_doc", "$.follow_up_required").alias("follow_up_required"),
        J.integer_at("_doc", "$.follow_up_weeks").alias("follow_up_weeks"),
        J.text_at("_doc", "$.doctor_comment").alias("doctor_comment"))
    rows = written.select("note_id", "patient_id", "doctor_id", "appointment_id", "visit_date", "document")
    next_notes = notes.join(rows.select("note_id"), "note_id", "left_anti").unionByName(rows)
    rejects = req.filter(F.col("reason").isNotNull()).select("request_seq", "note_id", "reason")
    return Applied(readback, {"clinical_notes": next_notes, "written": written.drop("_doc"), "rejects": rejects,
                              "ledger": _ledger(req)}, {"clinical_notes": with_note_columns(rows)})


def apply_note_saves(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> Applied:
    st = Store(spark, base_dir)
    req = st.calls("save_clinical_note", standalone=True).select("request_seq", "note.*")
    return save_notes(req, st.raw("appointments"), st.raw("clinical_notes"), as_of)


def save_clinical_notes(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                        output_dir: str | None = None) -> DataFrame:
    """Write the notes of all standalone note saves, and the rejects; return the notes'
    fields read from their documents."""
    return _written(spark, "save-clinical-notes", apply_note_saves(spark, base_dir, as_of), output_dir)


def save_labs(requests: DataFrame, appointments: DataFrame, labs: DataFrame, as_of: str) -> Applied:
    """Apply lab saves (request_seq and the lab arguments).

    Reasons: unknown_appointment, invalid_results, too_long. A lab id keeps the
    patient, doctor and appointment it was first stored with (an existing row,
    else its first accepted request); the last accepted request sets test type,
    date, status, findings and results.
    """
    appt = one_per_key(_touched(appointments.select("appointment_id", "patient_id", "doctor_id"), requests,
                                ["appointment_id"]), "appointment_id")
    req = (requests.join(appt.select("appointment_id").withColumn("_known", F.lit(True)), "appointment_id", "left")
           .withColumn("_results", J.parse("results_text")))
    req = req.withColumn("reason", _first_reason([
        ("unknown_appointment", F.col("appointment_id").isNull() | F.col("_known").isNull()),
        ("invalid_results", F.col("results_text").isNotNull() & F.col("_results").isNull()),
        ("too_long", (F.char_length("lab_id") > 20) | (F.char_length("test_type") > 50)
         | (F.char_length("status") > 40) | (F.char_length("findings") > 500)),
    ]))
    ok = req.filter(F.col("reason").isNull())
    per_lab = ok.groupBy("lab_id").agg(
        F.min_by("appointment_id", "request_seq").alias("_first_appt"),
        F.max_by(F.struct("test_type", "status", "findings", "results_text", "request_seq"), "request_seq").alias("_last"))
    stored = (latest_per_key(_touched(labs.select("lab_id", "test_date", "document", "patient_id", "doctor_id",
                                                  "appointment_id"), per_lab, ["lab_id"]),
                             "lab_id", ["test_date", "document"])
              .select("lab_id", F.col("patient_id").alias("_sp"), F.col("doctor_id").alias("_sd"),
                      F.col("appointment_id").alias("_sa"), F.lit(True).alias("_stored")))
    first_appt = appt.select(F.col("appointment_id").alias("_first_appt"), F.col("patient_id").alias("_ap"),
                             F.col("doctor_id").alias("_ad"))
    results = J.parse("_last.results_text")
    doc = F.to_variant_object(F.struct(J.to_json_value(F.col("_last.status")).alias("status"),
                                       J.to_json_value(F.col("_last.findings")).alias("findings"),
                                       F.coalesce(results, F.parse_json(F.lit("null"))).alias("results")))
    written = (per_lab.join(stored, "lab_id", "left").join(first_appt, "_first_appt", "left")
               .select("lab_id",
                       F.when(F.col("_stored"), F.col("_sp")).otherwise(F.col("_ap")).alias("patient_id"),
                       F.when(F.col("_stored"), F.col("_sd")).otherwise(F.col("_ad")).alias("doctor_id"),
                       F.when(F.col("_stored"), F.col("_sa")).otherwise(F.col("_first_appt")).alias("appointment_id"),
                       F.col("_last.test_type").alias("test_type"), F.lit(as_of).cast("date").alias("test_date"),
                       F.col("_last.status").alias("lab_status"), F.col("_last.findings").alias("findings"),
                       J.json_text(results).alias("results"), J.json_text(doc).alias("document"),
                       F.col("_last.request_seq").alias("last_seq")))
    rows = written.select("lab_id", "patient_id", "doctor_id", "appointment_id", "test_type", "test_date", "document")
    next_labs = labs.join(rows.select("lab_id"), "lab_id", "left_anti").unionByName(rows)
    outcomes = written.select("lab_id", "patient_id", "doctor_id", "appointment_id", "test_type", "test_date",
                              "lab_status", "findings", "results")
    rejects = req.filter(F.col("reason").isNotNull()).select("request_seq", "lab_id", "reason")
    return Applied(outcomes, {"lab_results": next_labs, "written": written, "rejects": rejects,
                              "ledger": _ledger(req)},
                   {"lab_results": written.select(*rows.columns, "lab_status")})


def apply_lab_saves(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> Applied:
    st = Store(spark, base_dir)
    req = st.calls("save_lab_result", standalone=True).select("request_seq", "lab.*")
    return save_labs(req, st.raw("appointments"), st.raw("lab_results"), as_of)


def save_lab_results(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                     output_dir: str | None = None) -> DataFrame:
    """Write the lab results of all standalone lab saves, and the rejects; return the results."""
    return _written(spark, "save-lab-results", apply_lab_saves(spark, base_dir, as_of), output_dir)


# ---------------------------------------------------------------------------
# Note patches


def patch_notes(requests: DataFrame, notes: DataFrame) -> Applied:
    """Apply note patches (request_seq, note_id, doctor_comment, follow_up_weeks).

    A patch to an unknown note or to a note whose document is not a JSON
    object is rejected. Non-NULL fields replace or add that top-level key, the
    latest patch winning; other keys are kept.
    """
    current = (latest_per_key(_touched(notes, requests, ["note_id"]), "note_id", ["visit_date", "document"])
               .withColumn("_doc", J.parse("document")))
    patchable = current.filter(J.is_object("document", "_doc")).select("note_id").withColumn("_ok", F.lit(True))
    req = (requests.join(patchable, "note_id", "left")
           .withColumn("reason", F.when(F.col("_ok").isNull(), F.lit("unknown_or_unreadable_note"))))
    ok = req.filter(F.col("reason").isNull())
    per_note = ok.groupBy("note_id").agg(
        F.max_by("doctor_comment", F.when(F.col("doctor_comment").isNotNull(), F.col("request_seq"))).alias("_comment"),
        F.max_by("follow_up_weeks", F.when(F.col("follow_up_weeks").isNotNull(), F.col("request_seq"))).alias("_weeks"),
        F.count(F.lit(1)).alias("patches"))
    patched = (current.join(per_note, "note_id")
               .withColumn("_new", J.set_keys("_doc", {"doctor_comment": F.col("_comment").cast("variant"),
                                                       "follow_up_weeks": F.col("_weeks").cast("variant")})))
    outcomes = patched.select("note_id", J.text_at("_new", "$.subjective").alias("subjective"),
                              J.text_at("_new", "$.doctor_comment").alias("doctor_comment"),
                              J.text_at("_new", "$.follow_up_weeks").alias("follow_up_weeks"), "patches")
    rewritten = patched.select(*[F.col(c) for c in notes.columns if c != "document"],
                               J.json_text(F.col("_new")).alias("document")).select(*notes.columns)
    next_notes = notes.join(rewritten.select("note_id"), "note_id", "left_anti").unionByName(rewritten)
    rejects = req.filter(F.col("reason").isNotNull()).select("request_seq", "note_id", "reason")
    return Applied(outcomes, {"clinical_notes": next_notes, "rejects": rejects, "ledger": _ledger(req)},
                   {"clinical_notes": with_note_columns(rewritten)})


def patch_clinical_notes(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the notes that standalone patch calls change, and the rejects; return the notes'
    fields read from the patched documents."""
    st = Store(spark, base_dir)
    req = st.calls("patch_clinical_note", standalone=True).select("request_seq", "note_patch.*")
    return _written(spark, "patch-clinical-notes", patch_notes(req, st.raw("clinical_notes")), output_dir)


# ---------------------------------------------------------------------------
# Purge and re-key


CHILD_TABLES = ["billing", "clinical_notes", "treatment_records", "lab_results"]
FIRST_COLUMN = {t: RAW_SCHEMAS[t].fieldNames()[0] for t in RAW_SCHEMAS}


def purge(tables: dict[str, DataFrame], targets: DataFrame) -> Applied:
    """Remove target patients (column ``patient_id``) and, transitively, their
    appointments and every bill and document of theirs or of those appointments."""
    t = targets.select("patient_id").filter(F.col("patient_id").isNotNull()).distinct()
    gone_patients = tables["patients"].join(t, "patient_id", "left_semi")
    gone_appts = tables["appointments"].join(t, "patient_id", "left_semi")
    appt_keys = gone_appts.select("appointment_id").distinct()
    removed = {"patients": gone_patients, "appointments": gone_appts}
    tagged_t = t.withColumn("_p", F.lit(True))
    tagged_a = appt_keys.withColumn("_a", F.lit(True))
    for name in CHILD_TABLES:
        flagged = (tables[name].join(tagged_t, "patient_id", "left").join(tagged_a, "appointment_id", "left")
                   .withColumn("_gone", F.col("_p").isNotNull() | F.col("_a").isNotNull()))
        removed[name] = flagged.filter("_gone").select(*tables[name].columns)
    outcomes = None
    for name, rows in removed.items():
        part = rows.select(F.lit(name).alias("table_name"), F.col(FIRST_COLUMN[name]).cast("string").alias("row_key"))
        outcomes = part if outcomes is None else outcomes.unionByName(part)
    nxt = {"patients": tables["patients"].join(t, "patient_id", "left_anti"),
           "appointments": tables["appointments"].join(t, "patient_id", "left_anti")}
    for name in CHILD_TABLES:
        nxt[name] = (tables[name].join(t, "patient_id", "left_anti")
                     .join(appt_keys, "appointment_id", "left_anti"))
    return Applied(outcomes.distinct(), nxt, nxt)


def apply_purges(spark: SparkSession, base_dir: str) -> Applied:
    st = Store(spark, base_dir)
    tables = {n: st.raw(n) for n in ["patients", "appointments"] + CHILD_TABLES}
    targets = st.calls("purge_patient", standalone=True).select("purge.patient_id")
    return purge(tables, targets)


def purge_patients(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all tables without the rows that the purge calls remove, and return these by
    table and row key."""
    return _written(spark, "purge-patients", apply_purges(spark, base_dir), output_dir)


def email_groups(patients: DataFrame) -> DataFrame:
    """Map every patient sharing an email (ignoring case, accents and trailing
    spaces) with another to the smallest patient_id reachable through shared emails."""
    named = (patients.filter(F.col("email").isNotNull())
             .select("patient_id", folded("email").alias("_email")).distinct())
    first = named.groupBy("_email").agg(F.min("patient_id").alias("first"), F.count("*").alias("_n")).filter("_n > 1")
    return connected(named.join(first, "_email").select("patient_id", "first")).select(
        F.col("id").alias("patient_id"), F.col("smallest").alias("new_patient_id"))


def rekey(tables: dict[str, DataFrame]) -> Applied:
    mapping = email_groups(tables["patients"])
    outcomes = None
    nxt = {}
    for name in ["appointments"] + CHILD_TABLES:
        df = tables[name]
        moved = df.join(mapping, "patient_id")
        part = (moved.select(F.lit(name).alias("table_name"), F.col(FIRST_COLUMN[name]).cast("string").alias("row_key"),
                             F.col("patient_id").alias("old_patient_id"), "new_patient_id").distinct())
        outcomes = part if outcomes is None else outcomes.unionByName(part)
        nxt[name] = (df.join(mapping, "patient_id", "left")
                     .withColumn("patient_id", F.coalesce("new_patient_id", "patient_id")).select(*df.columns))
    nxt["patients"] = tables["patients"].join(mapping, "patient_id", "left_anti")
    return Applied(outcomes, nxt, {**nxt, "key_violations": _key_violations(nxt)})


def _key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated patient ids, and child rows whose patient is not there."""
    repeated = duplicate_keys(tables["patients"], "patients", "patient_id").select("table_name", "row_key", "rule")
    patients = _keys(tables["patients"], "patient_id", "_parent")
    for name in ["appointments"] + CHILD_TABLES:
        repeated = repeated.unionByName(orphans(tables[name], name, FIRST_COLUMN[name], "patient_id", patients).select(
            "table_name", "row_key", F.lit("unknown_patient").alias("rule")))
    return repeated


def apply_rekey(spark: SparkSession, base_dir: str) -> Applied:
    st = Store(spark, base_dir)
    return rekey({n: st.raw(n) for n in ["patients", "appointments"] + CHILD_TABLES})


@sized_by("patients", "appointments", *CHILD_TABLES)
def rekey_patients(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge patients that share an email: write all tables with the surviving ids and the key
    violations that remain, and return the child rows that moved."""
    return _written(spark, "rekey-patients", apply_rekey(spark, base_dir), output_dir)


# ---------------------------------------------------------------------------
# Transactions: register a patient and book a first visit


def registration_problem(as_of: str, prefix: str = "") -> Column:
    """invalid_patient for a registration with missing or invalid fields, else NULL;
    ``prefix`` leads to the fields where they stand in a struct."""
    born = F.col(f"{prefix}date_of_birth")
    missing = [F.col(f"{prefix}{c}").isNull() for c in ("patient_id", "first_name", "last_name", "gender")]
    bad = (F.greatest(*missing) | born.isNull() | canon_enum(f"{prefix}gender", GENDERS).isNull()
           | (born > F.lit(as_of).cast("date")))
    return F.when(bad, F.lit("invalid_patient"))


def _taken_earlier(rows: DataFrame, key: list[str], committed: DataFrame) -> DataFrame:
    """request_seq of the rows (txn_id, request_seq, *key) whose key was already
    taken when they ran: earlier in their own transaction, or by another
    transaction that committed (``committed``: txn_id, commit_seq) before them.

    Per key only the earliest call of each transaction and the two earliest
    commits among holders are kept, so a key contested by many transactions
    costs one aggregation, never a pairing of its calls.
    """
    own_first = rows.groupBy("txn_id", *key).agg(F.min("request_seq").alias("_own_first"))
    held = own_first.join(committed, "txn_id")
    first = held.groupBy(*key).agg(F.min(F.struct("commit_seq", "txn_id")).alias("_h1"))
    second = (held.join(first, key).filter(F.col("txn_id") != F.col("_h1.txn_id"))
              .groupBy(*key).agg(F.min("commit_seq").alias("_h2")))
    other_commit = F.when(F.col("_h1.txn_id") != F.col("txn_id"), F.col("_h1.commit_seq")).otherwise(F.col("_h2"))
    return (rows.select("txn_id", "request_seq", *key)
            .join(own_first, ["txn_id", *key]).join(first, key, "left").join(second, key, "left")
            .filter((F.col("_own_first") < F.col("request_seq"))
                    | F.coalesce(other_commit < F.col("request_seq"), F.lit(False)))
            .select("request_seq").distinct().withColumn("_taken", F.lit(True)))


def register_and_book_run(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                          calls: DataFrame | None = None, tables: dict[str, DataFrame] | None = None) -> Applied:
    """Apply every transaction of the call log that registers patients and books visits.

    A transaction keeps its changes only if it committed and every call that
    survives its savepoints succeeds. Calls see the rows of transactions that
    committed before them (by the commit's position in the log), standalone
    bookings accepted before them, and their own transaction's earlier calls.
    Whether a transaction commits depends only on transactions that committed
    earlier, so the outcome is found by rounds that settle transactions in
    commit order; each round is a set of joins over all transactions.
    """
    st = Store(spark, base_dir, calls, tables)
    tx = mark_undone(st.calls(standalone=False))
    marker_stats = tx.groupBy("txn_id").agg(
        F.min(F.when(F.col("call") == "commit", F.col("request_seq"))).alias("commit_seq"),
        F.min(F.when(F.col("call") == "rollback", F.col("request_seq"))).alias("rollback_seq"))
    state = marker_stats.withColumn("base_outcome", F.when(
        F.col("rollback_seq").isNotNull() & (F.col("commit_seq").isNull() | (F.col("rollback_seq") < F.col("commit_seq"))),
        F.lit("rolled_back")).when(F.col("commit_seq").isNull(), F.lit("open")))
    surviving = tx.filter(~F.col("call").isin(*MARKERS) & ~F.col("undone"))
    regs = surviving.filter(F.col("call") == "register_patient").select(
        "txn_id", "request_seq", "registration.*").withColumn("problem", registration_problem(as_of))
    books = (surviving.filter(F.col("call") == "book_appointment")
             .select("txn_id", "request_seq", "booking.*")
             .withColumn("slot_time", clock_time("appointment_time")))
    patient_keys = _keys(st.raw("patients"), "patient_id")
    doctor_keys = _keys(st.raw("doctors"), "doctor_id")
    regs = _flag_known(regs, "patient_id", patient_keys, "_stored_patient")
    own_patients = regs.filter(F.col("patient_id").isNotNull()).select("txn_id", "patient_id").distinct() \
        .withColumn("_own", F.lit(True))
    books = _flag_known(books, "doctor_id", doctor_keys, "_known_doctor")
    books = _flag_known(books, "patient_id", patient_keys, "_stored_patient")
    books = books.join(own_patients, ["txn_id", "patient_id"], "left")
    held = held_slots(st.raw("appointments")).withColumn("_held", F.lit(True))
    books = books.join(held, SLOT, "left")
    # Standalone accepted bookings hold their slots from their own position on.
    standalone = apply_bookings(spark, base_dir, calls, tables)
    solo = (standalone.tables["new_appointments"].select(
        "doctor_id", "appointment_date", F.col("appointment_time").alias("slot_time"), "appointment_id")
        .join(standalone.outcomes.select("appointment_id", F.col("request_seq").alias("_solo_seq")), "appointment_id")
        .groupBy(*SLOT).agg(F.min("_solo_seq").alias("_solo_seq")))
    books = books.join(solo, SLOT, "left")
    books = books.withColumn("static_problem", _first_reason([
        ("unknown_patient", F.col("patient_id").isNull() | (~F.col("_stored_patient") & F.col("_own").isNull())),
        ("unknown_doctor", ~F.col("_known_doctor")),
        ("invalid", F.col("appointment_date").isNull() | F.col("slot_time").isNull()),
        ("slot_taken", F.coalesce(F.col("_held"), F.lit(False)) | (F.col("_solo_seq") < F.col("request_seq"))),
    ]))
    regs = regs.withColumn("static_problem", F.coalesce(
        F.col("problem"), F.when(F.col("_stored_patient"), F.lit("duplicate_patient"))))
    books = cut_lineage(books.select("txn_id", "request_seq", "patient_id", "doctor_id", "appointment_date",
                                     "slot_time", "reason", "static_problem"))
    regs = cut_lineage(regs.select("txn_id", "request_seq", "patient_id", "first_name", "last_name", "date_of_birth",
                                   "gender", "phone", "email", "address", "blood_type", "insurance_provider",
                                   "static_problem"))
    state = cut_lineage(state)

    committed = state.filter(F.col("base_outcome").isNull()).select("txn_id", "commit_seq")
    while True:
        # A registration clashes with an earlier one of the same id in its own
        # transaction or in a transaction committed before it; a booking's slot
        # is taken the same way.
        dup = _taken_earlier(regs.filter(F.col("patient_id").isNotNull()), ["patient_id"], committed)
        reg_now = (regs.join(dup, "request_seq", "left")
                   .withColumn("problem", F.coalesce("static_problem",
                                                     F.when(F.col("_taken"), F.lit("duplicate_patient")))))
        taken = _taken_earlier(books.filter(F.col("static_problem").isNull()), SLOT, committed)
        book_now = (books.join(taken, "request_seq", "left")
                    .withColumn("problem", F.coalesce("static_problem", F.when(F.col("_taken"), F.lit("slot_taken")))))
        failures = (reg_now.select("txn_id", "request_seq", "problem").unionByName(
            book_now.select("txn_id", "request_seq", "problem"))
            .filter(F.col("problem").isNotNull())
            .groupBy("txn_id").agg(F.min_by("problem", "request_seq").alias("first_problem")))
        decided = (state.join(failures, "txn_id", "left")
                   .withColumn("outcome", F.coalesce(F.col("base_outcome"),
                                                     F.when(F.col("first_problem").isNotNull(), F.lit("rejected")),
                                                     F.lit("committed"))))
        decided = cut_lineage(decided)
        new_committed = decided.filter(F.col("outcome") == "committed").select("txn_id", "commit_seq")
        changed = (new_committed.join(committed, "txn_id", "left_anti").limit(1).count()
                   + committed.join(new_committed, "txn_id", "left_anti").limit(1).count())
        committed = new_committed
        if changed == 0:
            break
    first_reg = regs.groupBy("txn_id").agg(F.min_by("patient_id", "request_seq").alias("patient_id"))
    kept_books = book_now.join(committed.select("txn_id"), "txn_id", "left_semi")
    booked = kept_books.groupBy("txn_id").agg(F.count(F.lit(1)).alias("booked"))
    outcomes = (decided.join(first_reg, "txn_id", "left").join(booked, "txn_id", "left")
                .select("txn_id", "outcome",
                        F.when(F.col("outcome") == "rejected", F.col("first_problem")).alias("reason"),
                        "patient_id",
                        F.when(F.col("outcome") == "committed", F.coalesce("booked", F.lit(0)))
                        .otherwise(F.lit(0)).cast("bigint").alias("booked")))
    new_patients = (reg_now.join(committed.select("txn_id"), "txn_id", "left_semi")
                    .select("patient_id", "first_name", "last_name", "date_of_birth",
                            canon_enum("gender", GENDERS).alias("gender"), "phone", "email", "address",
                            "blood_type", "insurance_provider", F.lit(as_of).cast("date").alias("registration_date")))
    base = _max_or_zero(st.raw("appointments").unionByName(standalone.tables["new_appointments"]), "appointment_id")
    numbered = consecutive_numbers(kept_books.crossJoin(base), "request_seq", "appointment_id",
                                   start=F.col("_base") + 1)
    new_appts = numbered.select("appointment_id", "patient_id", "doctor_id", "appointment_date",
                                F.col("slot_time").alias("appointment_time"), F.lit("Scheduled").alias("status"),
                                "reason")
    return Applied(outcomes, {"new_patients": new_patients, "new_appointments": new_appts},
                   {"patients": new_patients, "appointments": new_appts})


def register_and_book(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                      output_dir: str | None = None) -> DataFrame:
    """Write the patients and appointments of committed transactions, and the rejects; return
    the outcome of every transaction in the call log."""
    return _written(spark, "register-and-book", register_and_book_run(spark, base_dir, as_of), output_dir)


# ---------------------------------------------------------------------------
# The transaction log itself


def transaction_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every transaction: committed, rolled back or left open, with the calls
    that survive its savepoints and its last sequence number."""
    from carebase.operators.transactions import outcomes
    return outcomes(Store(spark, base_dir).calls())


def replay_savepoints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calls that take effect: standalone calls and the surviving calls of
    committed transactions, markers removed."""
    from carebase.operators.transactions import effective_calls
    return effective_calls(Store(spark, base_dir).calls()).select("request_seq", "txn_id", "call", "submitted_at")


# ---------------------------------------------------------------------------
# Standalone registrations


def register(requests: DataFrame, patients: DataFrame, as_of: str) -> Applied:
    """Apply patient registrations (request_seq and the patient columns).

    Reasons: invalid_patient (missing name, birth date or gender, gender not
    Male or Female, birth after ``as_of``), duplicate_patient (the id is
    already stored or taken by an earlier accepted registration).
    """
    req = _flag_known(requests, "patient_id", _keys(patients, "patient_id"), "_stored")
    req = req.withColumn("reason", F.coalesce(registration_problem(as_of),
                                              F.when(F.col("_stored"), F.lit("duplicate_patient"))))
    winners = (req.filter(F.col("reason").isNull()).groupBy("patient_id")
               .agg(F.min("request_seq").alias("request_seq")).withColumn("_wins", F.lit(True)).drop("patient_id"))
    req = (req.join(winners, "request_seq", "left")
           .withColumn("reason", F.when(F.col("reason").isNull() & F.col("_wins").isNull(), F.lit("duplicate_patient"))
                       .otherwise(F.col("reason"))))
    new_rows = req.filter(F.col("reason").isNull()).select(
        "patient_id", "first_name", "last_name", "date_of_birth", canon_enum("gender", GENDERS).alias("gender"),
        "phone", "email", "address", "blood_type", "insurance_provider",
        F.lit(as_of).cast("date").alias("registration_date"))
    return Applied(_ledger(req), {"patients": patients.unionByName(new_rows), "new_patients": new_rows},
                   {"patients": new_rows})


def register_patients(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF,
                      output_dir: str | None = None) -> DataFrame:
    """Outcome of every patient registration made outside a transaction, in request
    order: invalid_patient, duplicate_patient, or accepted with the new patient row
    appended to patients."""
    st = Store(spark, base_dir)
    req = st.calls("register_patient", standalone=True).select("request_seq", "registration.*")
    applied = register(req, st.raw("patients"), as_of)
    applied.outcomes = applied.outcomes.join(req.select("request_seq", "patient_id"), "request_seq").select(
        "request_seq", "outcome", "reason", "patient_id")
    return _written(spark, "register-patients", applied, output_dir)
