"""Declared schemas of the source extracts, the change feeds and the warehouse.

Schemas are declared, never inferred. Every id is a bigint, money is
decimal(12,2) in the sources and decimal(14,2) in the fact, timestamps carry no
zone. String limits are the column widths of the operational system; they are
not enforced by Parquet, so the constraint checks count values beyond them.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

BIG = T.LongType()
INT = T.IntegerType()
SMALL = T.ShortType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(12, 2)
MONEY_TOTAL = T.DecimalType(14, 2)
HOURS = T.DecimalType(10, 2)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared columns and its constraints."""

    name: str
    columns: tuple  # ((name, DataType), ...)
    key: tuple = ()  # primary key columns
    required: tuple = ()  # not-null columns besides the key
    unique: tuple = ()  # extra unique constraints: columns, or tuples of columns
    lengths: dict = field(default_factory=dict)  # column -> max characters
    parents: tuple = ()  # ((column, parent table, parent column), ...)
    parted_by: str | None = None  # column whose hash divides the stored table into parts

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def names(self) -> list:
        return [c for c, _ in self.columns]


def _spec(name, columns, **kw):
    return TableSpec(name, tuple(columns), **kw)


# Column widths of the operational schema (characters).
NAME_LEN, CODE_LEN, DESC_LEN, MRN_LEN, CRED_LEN, TYPE_LEN = 100, 10, 200, 20, 20, 50

SOURCES = {
    "specialties": _spec("specialties", [
        ("specialty_id", BIG), ("specialty_name", STR), ("specialty_code", STR)],
        key=("specialty_id",), required=("specialty_name",),
        lengths={"specialty_name": NAME_LEN, "specialty_code": CODE_LEN}),
    "departments": _spec("departments", [
        ("department_id", BIG), ("department_name", STR), ("floor", INT), ("capacity", INT)],
        key=("department_id",), required=("department_name",),
        lengths={"department_name": NAME_LEN}),
    "providers": _spec("providers", [
        ("provider_id", BIG), ("first_name", STR), ("last_name", STR), ("credential", STR),
        ("specialty_id", BIG), ("department_id", BIG)],
        key=("provider_id",), required=("last_name",),
        lengths={"first_name": NAME_LEN, "last_name": NAME_LEN, "credential": CRED_LEN},
        parents=(("specialty_id", "specialties", "specialty_id"),
                 ("department_id", "departments", "department_id"))),
    "diagnoses": _spec("diagnoses", [
        ("diagnosis_id", BIG), ("icd10_code", STR), ("icd10_description", STR)],
        key=("diagnosis_id",), required=("icd10_code",),
        lengths={"icd10_code": CODE_LEN, "icd10_description": DESC_LEN}),
    "procedures": _spec("procedures", [
        ("procedure_id", BIG), ("cpt_code", STR), ("cpt_description", STR)],
        key=("procedure_id",), required=("cpt_code",),
        lengths={"cpt_code": CODE_LEN, "cpt_description": DESC_LEN}),
    "patients": _spec("patients", [
        ("patient_id", BIG), ("first_name", STR), ("last_name", STR), ("date_of_birth", DATE),
        ("gender", STR), ("mrn", STR)],
        key=("patient_id",), unique=("mrn",),
        lengths={"first_name": NAME_LEN, "last_name": NAME_LEN, "gender": 1, "mrn": MRN_LEN}),
    "encounters": _spec("encounters", [
        ("encounter_id", BIG), ("patient_id", BIG), ("provider_id", BIG),
        ("encounter_type", STR), ("encounter_date", TS), ("discharge_date", TS),
        ("department_id", BIG)],
        key=("encounter_id",), required=("encounter_type", "encounter_date"),
        lengths={"encounter_type": TYPE_LEN},
        parents=(("patient_id", "patients", "patient_id"),
                 ("provider_id", "providers", "provider_id"),
                 ("department_id", "departments", "department_id"))),
    "encounter_diagnoses": _spec("encounter_diagnoses", [
        ("encounter_diagnosis_id", BIG), ("encounter_id", BIG), ("diagnosis_id", BIG),
        ("diagnosis_sequence", INT)],
        key=("encounter_diagnosis_id",), required=("encounter_id",),
        parents=(("encounter_id", "encounters", "encounter_id"),
                 ("diagnosis_id", "diagnoses", "diagnosis_id"))),
    "encounter_procedures": _spec("encounter_procedures", [
        ("encounter_procedure_id", BIG), ("encounter_id", BIG), ("procedure_id", BIG),
        ("procedure_date", DATE)],
        key=("encounter_procedure_id",), required=("encounter_id",),
        parents=(("encounter_id", "encounters", "encounter_id"),
                 ("procedure_id", "procedures", "procedure_id"))),
    "billing": _spec("billing", [
        ("billing_id", BIG), ("encounter_id", BIG), ("claim_amount", MONEY),
        ("allowed_amount", MONEY), ("claim_date", DATE), ("claim_status", STR)],
        key=("billing_id",), required=("claim_amount",),
        lengths={"claim_status": TYPE_LEN},
        parents=(("encounter_id", "encounters", "encounter_id"),)),
}

SOURCE_ORDER = ("specialties", "departments", "providers", "diagnoses", "procedures",
                "patients", "encounters", "encounter_diagnoses", "encounter_procedures",
                "billing")

FEEDS = {
    "patient_updates": _spec("patient_updates",
                             list(SOURCES["patients"].columns) + [("changed_at", TS)],
                             required=("patient_id", "changed_at")),
    "claim_updates": _spec("claim_updates",
                           list(SOURCES["billing"].columns) + [("received_at", TS)],
                           required=("billing_id", "received_at")),
    "diagnosis_updates": _spec("diagnosis_updates",
                               list(SOURCES["encounter_diagnoses"].columns) + [("received_at", TS)],
                               required=("encounter_diagnosis_id", "encounter_id", "received_at")),
    "procedure_updates": _spec("procedure_updates",
                               list(SOURCES["encounter_procedures"].columns) + [("received_at", TS)],
                               required=("encounter_procedure_id", "encounter_id", "received_at")),
}

# ---------------------------------------------------------------------------
# Warehouse tables. load_ts is added by the store on every written row.
# ---------------------------------------------------------------------------

WAREHOUSE = {
    "dim_date": _spec("dim_date", [
        ("date_key", INT), ("calendar_date", DATE), ("year", SMALL), ("quarter", SMALL),
        ("month", SMALL), ("month_name", STR), ("year_month", STR), ("day_of_month", SMALL),
        ("day_of_week", SMALL), ("day_name", STR), ("week_of_year", SMALL), ("is_weekend", BOOL)],
        key=("date_key",), unique=("calendar_date",),
        required=("calendar_date", "year", "quarter", "month", "month_name", "year_month",
                  "day_of_month", "day_of_week", "day_name", "week_of_year", "is_weekend"),
        lengths={"month_name": 9, "year_month": 7, "day_name": 9}),
    "dim_specialty": _spec("dim_specialty", [
        ("specialty_key", BIG), ("specialty_id", BIG), ("specialty_name", STR),
        ("specialty_code", STR)],
        key=("specialty_key",), unique=("specialty_id",),
        lengths={"specialty_name": NAME_LEN, "specialty_code": CODE_LEN}),
    "dim_department": _spec("dim_department", [
        ("department_key", BIG), ("department_id", BIG), ("department_name", STR),
        ("floor", INT), ("capacity", INT)],
        key=("department_key",), unique=("department_id",),
        lengths={"department_name": NAME_LEN}),
    "dim_patient": _spec("dim_patient", [
        ("patient_key", BIG), ("patient_id", BIG), ("mrn", STR), ("first_name", STR),
        ("last_name", STR), ("full_name", STR), ("date_of_birth", DATE), ("gender", STR)],
        key=("patient_key",), unique=("patient_id",),
        lengths={"mrn": MRN_LEN, "first_name": NAME_LEN, "last_name": NAME_LEN,
                 "full_name": 2 * NAME_LEN + 1, "gender": 1}),
    "dim_provider": _spec("dim_provider", [
        ("provider_key", BIG), ("provider_id", BIG), ("first_name", STR), ("last_name", STR),
        ("full_name", STR), ("credential", STR), ("specialty_key", BIG), ("specialty_name", STR),
        ("department_key", BIG), ("department_name", STR)],
        key=("provider_key",), unique=("provider_id",),
        lengths={"first_name": NAME_LEN, "last_name": NAME_LEN, "full_name": 2 * NAME_LEN + 1,
                 "credential": CRED_LEN, "specialty_name": NAME_LEN,
                 "department_name": NAME_LEN},
        parents=(("specialty_key", "dim_specialty", "specialty_key"),
                 ("department_key", "dim_department", "department_key"))),
    "dim_encounter_type": _spec("dim_encounter_type", [
        ("encounter_type_key", BIG), ("type_name", STR), ("is_inpatient", BOOL),
        ("is_emergency", BOOL)],
        key=("encounter_type_key",), unique=("type_name",),
        required=("type_name", "is_inpatient", "is_emergency"), lengths={"type_name": TYPE_LEN}),
    "dim_diagnosis": _spec("dim_diagnosis", [
        ("diagnosis_key", BIG), ("diagnosis_id", BIG), ("icd10_code", STR),
        ("icd10_description", STR)],
        key=("diagnosis_key",), unique=("diagnosis_id",),
        lengths={"icd10_code": CODE_LEN, "icd10_description": DESC_LEN}),
    "dim_procedure": _spec("dim_procedure", [
        ("procedure_key", BIG), ("procedure_id", BIG), ("cpt_code", STR),
        ("cpt_description", STR)],
        key=("procedure_key",), unique=("procedure_id",),
        lengths={"cpt_code": CODE_LEN, "cpt_description": DESC_LEN}),
    "fact_encounters": _spec("fact_encounters", [
        ("encounter_sk", BIG), ("encounter_id", BIG), ("admit_date_key", INT),
        ("discharge_date_key", INT), ("patient_key", BIG), ("provider_key", BIG),
        ("specialty_key", BIG), ("department_key", BIG), ("encounter_type_key", BIG),
        ("encounter_count", SMALL), ("diagnosis_count", SMALL), ("procedure_count", SMALL),
        ("claim_count", SMALL), ("total_claim_amount", MONEY_TOTAL),
        ("total_allowed_amount", MONEY_TOTAL), ("length_of_stay_hours", HOURS),
        ("age_at_encounter", SMALL), ("is_inpatient", BOOL), ("is_readmit_30d", BOOL),
        ("days_to_next_encounter", INT)],
        key=("encounter_sk",), unique=("encounter_id",), parted_by="encounter_id",
        required=("encounter_id", "admit_date_key", "discharge_date_key", "patient_key",
                  "provider_key", "specialty_key", "department_key", "encounter_type_key",
                  "encounter_count", "diagnosis_count", "procedure_count", "claim_count",
                  "total_claim_amount", "total_allowed_amount", "is_inpatient",
                  "is_readmit_30d"),
        parents=(("admit_date_key", "dim_date", "date_key"),
                 ("discharge_date_key", "dim_date", "date_key"),
                 ("patient_key", "dim_patient", "patient_key"),
                 ("provider_key", "dim_provider", "provider_key"),
                 ("specialty_key", "dim_specialty", "specialty_key"),
                 ("department_key", "dim_department", "department_key"),
                 ("encounter_type_key", "dim_encounter_type", "encounter_type_key"))),
    "bridge_encounter_diagnoses": _spec("bridge_encounter_diagnoses", [
        ("encounter_sk", BIG), ("diagnosis_key", BIG), ("diagnosis_sequence", SMALL),
        ("is_primary", BOOL)],
        key=("encounter_sk", "diagnosis_key"),
        parents=(("encounter_sk", "fact_encounters", "encounter_sk"),
                 ("diagnosis_key", "dim_diagnosis", "diagnosis_key"))),
    "bridge_encounter_procedures": _spec("bridge_encounter_procedures", [
        ("bridge_sk", BIG), ("encounter_procedure_id", BIG), ("encounter_sk", BIG),
        ("procedure_key", BIG), ("procedure_date_key", INT)],
        key=("bridge_sk",), unique=("encounter_procedure_id",),
        required=("encounter_procedure_id", "encounter_sk", "procedure_key",
                  "procedure_date_key"),
        parents=(("encounter_sk", "fact_encounters", "encounter_sk"),
                 ("procedure_key", "dim_procedure", "procedure_key"),
                 ("procedure_date_key", "dim_date", "date_key"))),
}

# The warehouse with patient history: dim_patient has a row for each version of a patient.
HISTORY_WAREHOUSE = WAREHOUSE | {"dim_patient": replace(
    WAREHOUSE["dim_patient"], unique=(("patient_id", "version"),),
    columns=WAREHOUSE["dim_patient"].columns + (
        ("version", INT), ("valid_from", TS), ("valid_to", TS), ("is_current", BOOL)))}

# Publication order: every table comes after the tables its keys point at.
WAREHOUSE_ORDER = ("dim_date", "dim_specialty", "dim_department", "dim_patient",
                   "dim_encounter_type", "dim_diagnosis", "dim_procedure", "dim_provider",
                   "fact_encounters", "bridge_encounter_diagnoses",
                   "bridge_encounter_procedures")

# Tables whose rows carry a load timestamp.
STAMPED = tuple(t for t in WAREHOUSE_ORDER if t != "dim_date" and not t.startswith("bridge_"))

PAIR_SUMMARY = _spec("pair_summary", [
    ("icd10_code", STR), ("icd10_description", STR), ("cpt_code", STR),
    ("cpt_description", STR), ("encounter_count", BIG)],
    key=("icd10_code", "icd10_description", "cpt_code", "cpt_description"))

DIAGNOSIS_SHARES = _spec("diagnosis_revenue_shares", [
    ("encounter_id", BIG), ("diagnosis_id", BIG), ("allocation_factor", T.DecimalType(6, 5)),
    ("allowed_share", MONEY_TOTAL)],
    key=("encounter_id", "diagnosis_id"))

PATIENT_SKETCHES = _spec("patient_sketches", [
    ("month", DATE), ("specialty_name", STR), ("total_encounters", BIG), ("patients", T.BinaryType())],
    key=("month", "specialty_name"))

CHECK_SCHEMA = T.StructType([
    T.StructField("check_name", STR, False),
    T.StructField("actual", T.DecimalType(38, 2), True),
    T.StructField("expected", T.DecimalType(38, 2), True),
    T.StructField("passed", BOOL, False),
])
