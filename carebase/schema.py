"""Declared schemas and data rules of the clinical store.

Everything the integrity checks, loaders and workflows need to know about the
tables is declared here once, as data: column types, keys, required columns,
text length limits, enumerated domains, unique columns and relationships.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
MONEY = T.DecimalType(8, 2)
TOTAL = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "departments": _struct(("department_id", L), ("department_name", S), ("location", S),
                           ("phone_extension", S)),
    "doctors": _struct(("doctor_id", L), ("first_name", S), ("last_name", S), ("specialization", S),
                       ("department_id", L), ("phone", S), ("email", S), ("years_experience", I)),
    "patients": _struct(("patient_id", L), ("first_name", S), ("last_name", S), ("date_of_birth", D),
                        ("gender", S), ("phone", S), ("email", S), ("address", S), ("blood_type", S),
                        ("insurance_provider", S), ("registration_date", D)),
    "appointments": _struct(("appointment_id", L), ("patient_id", L), ("doctor_id", L),
                            ("appointment_date", D), ("appointment_time", S), ("status", S),
                            ("reason", S)),
    "billing": _struct(("bill_id", L), ("patient_id", L), ("appointment_id", L), ("amount_eur", MONEY),
                       ("payment_method", S), ("payment_status", S), ("billing_date", D)),
    "clinical_notes": _struct(("note_id", S), ("patient_id", L), ("doctor_id", L), ("appointment_id", L),
                              ("visit_date", D), ("document", S)),
    "treatment_records": _struct(("treatment_id", S), ("patient_id", L), ("doctor_id", L),
                                 ("appointment_id", L), ("treatment_type", S), ("document", S)),
    "lab_results": _struct(("lab_id", S), ("patient_id", L), ("doctor_id", L), ("appointment_id", L),
                           ("test_type", S), ("test_date", D), ("document", S)),
    "document_collection_catalog": _struct(("collection_name", S), ("business_reason", S),
                                           ("example_document", S), ("modelling_choice", S)),
}

# Argument structs of the application call log, one per kind of call.
CALL_ARGUMENTS = {
    "booking": _struct(("patient_id", L), ("doctor_id", L), ("appointment_date", D),
                       ("appointment_time", S), ("reason", S)),
    "completion": _struct(("appointment_id", L), ("amount_eur", MONEY), ("payment_method", S)),
    "note": _struct(("appointment_id", L), ("subjective", S), ("blood_pressure", S), ("heart_rate_bpm", I),
                    ("follow_up_required", I), ("follow_up_weeks", I), ("doctor_comment", S)),
    "lab": _struct(("lab_id", S), ("appointment_id", L), ("test_type", S), ("status", S), ("findings", S),
                   ("results_text", S)),
    "registration": _struct(("patient_id", L), ("first_name", S), ("last_name", S), ("date_of_birth", D),
                            ("gender", S), ("phone", S), ("email", S), ("address", S), ("blood_type", S),
                            ("insurance_provider", S)),
    "note_patch": _struct(("note_id", S), ("doctor_comment", S), ("follow_up_weeks", I)),
    "purge": _struct(("patient_id", L)),
}

RAW_SCHEMAS["procedure_calls"] = T.StructType(
    [T.StructField("request_seq", L, True), T.StructField("submitted_at", T.TimestampNTZType(), True),
     T.StructField("txn_id", L, True), T.StructField("call", S, True),
     T.StructField("savepoint_name", S, True)]
    + [T.StructField(name, st, True) for name, st in CALL_ARGUMENTS.items()]
)

# The eight main tables, in the order reports list them.
MAIN_TABLES = ["departments", "doctors", "patients", "appointments", "billing",
               "clinical_notes", "treatment_records", "lab_results"]
DOMAIN_TABLES = MAIN_TABLES + ["document_collection_catalog"]
DOCUMENT_TABLES = ["clinical_notes", "treatment_records", "lab_results"]

PRIMARY_KEYS = {
    "departments": "department_id",
    "doctors": "doctor_id",
    "patients": "patient_id",
    "appointments": "appointment_id",
    "billing": "bill_id",
    "clinical_notes": "note_id",
    "treatment_records": "treatment_id",
    "lab_results": "lab_id",
    "document_collection_catalog": "collection_name",
}

# Columns that may hold NULL; every other column of a domain table is required.
NULLABLE = {
    "departments": {"phone_extension"},
    "doctors": {"phone", "email"},
    "patients": {"phone", "email", "address", "blood_type", "insurance_provider"},
    "appointments": {"reason"},
}


def required_columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name not in NULLABLE.get(table, set())]


# Maximum text lengths in characters, per table and column.
TEXT_LIMITS = {
    "departments": {"department_name": 100, "location": 100, "phone_extension": 10},
    "doctors": {"first_name": 50, "last_name": 50, "specialization": 60, "phone": 25, "email": 100},
    "patients": {"first_name": 50, "last_name": 50, "phone": 25, "email": 100, "address": 255,
                 "blood_type": 3, "insurance_provider": 60},
    "appointments": {"reason": 255},
    "clinical_notes": {"note_id": 20},
    "treatment_records": {"treatment_id": 20, "treatment_type": 30},
    "lab_results": {"lab_id": 20, "test_type": 50},
    "document_collection_catalog": {"collection_name": 50, "business_reason": 255},
}

# Enumerated domains, each in its canonical spelling.
GENDERS = ["Male", "Female"]
APPOINTMENT_STATUSES = ["Completed", "Scheduled", "Cancelled", "No-show"]
PAYMENT_METHODS = ["Insurance", "Credit Card", "Cash", "Bank Transfer"]
PAYMENT_STATUSES = ["Paid", "Pending", "Overdue", "Partially Paid"]
MODELLING_CHOICES = ["Embedded JSON document", "Referenced relational link"]

ENUMS = {
    ("patients", "gender"): GENDERS,
    ("appointments", "status"): APPOINTMENT_STATUSES,
    ("billing", "payment_method"): PAYMENT_METHODS,
    ("billing", "payment_status"): PAYMENT_STATUSES,
    ("document_collection_catalog", "modelling_choice"): MODELLING_CHOICES,
}

# Columns unique among non-NULL values, compared ignoring case, accents and trailing spaces.
UNIQUE_COLUMNS = [("departments", "department_name"), ("doctors", "email"), ("patients", "email"),
                  ("billing", "appointment_id")]

# Statuses of a visit that hold its doctor's time slot.
SLOT_HOLDING_STATUSES = ["Scheduled", "Completed"]

@dataclass(frozen=True)
class Relationship:
    child: str
    column: str
    parent: str
    on_delete: str  # "cascade" or "restrict"

    @property
    def parent_key(self) -> str:
        return PRIMARY_KEYS[self.parent]


RELATIONSHIPS = [
    Relationship("doctors", "department_id", "departments", "restrict"),
    Relationship("appointments", "patient_id", "patients", "cascade"),
    Relationship("appointments", "doctor_id", "doctors", "restrict"),
    Relationship("billing", "patient_id", "patients", "cascade"),
    Relationship("billing", "appointment_id", "appointments", "cascade"),
] + [
    Relationship(child, column, parent, action)
    for child in DOCUMENT_TABLES
    for column, parent, action in (("patient_id", "patients", "cascade"),
                                   ("doctor_id", "doctors", "restrict"),
                                   ("appointment_id", "appointments", "cascade"))
]

# Default reference date of the extract; jobs take it as a parameter.
DEFAULT_AS_OF = "2026-07-01"
