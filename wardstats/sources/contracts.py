"""Contracts of the eight raw hospital tables.

A contract names the table, the folder it normally lives in, the columns a
job cannot run without (``required``), further columns that are typed when
present (``optional``), and the natural key.  Timestamps of admissions stay
text on load: the quality checks compare the text before and after parsing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DataType, DateType, DoubleType, IntegerType, LongType, StringType,
                               TimestampNTZType)

BIGINT, INT, DOUBLE, STRING = LongType(), IntegerType(), DoubleType(), StringType()
TS, DATE = TimestampNTZType(), DateType()


@dataclass(frozen=True)
class TableContract:
    name: str
    folder: str
    required: tuple[tuple[str, DataType], ...]
    optional: tuple[tuple[str, DataType], ...] = ()
    key: tuple[str, ...] = ()

    @property
    def required_names(self) -> list[str]:
        return [n for n, _ in self.required]

    @property
    def types(self) -> dict[str, DataType]:
        return dict(self.required + self.optional)


PATIENTS = TableContract(
    "patients", "hosp",
    (("subject_id", BIGINT), ("gender", STRING), ("anchor_age", INT), ("anchor_year", INT),
     ("anchor_year_group", STRING)),
    (("dod", DATE),),
    key=("subject_id",))

ADMISSIONS = TableContract(
    "admissions", "hosp",
    (("subject_id", BIGINT), ("hadm_id", BIGINT), ("admittime", STRING), ("dischtime", STRING),
     ("admission_type", STRING), ("admission_location", STRING), ("discharge_location", STRING),
     ("insurance", STRING), ("language", STRING), ("marital_status", STRING), ("race", STRING),
     ("hospital_expire_flag", INT)),
    (("deathtime", STRING),),
    key=("hadm_id",))

DIAGNOSES_ICD = TableContract(
    "diagnoses_icd", "hosp",
    (("subject_id", BIGINT), ("hadm_id", BIGINT), ("seq_num", INT), ("icd_code", STRING),
     ("icd_version", INT)),
    key=("hadm_id", "seq_num"))

D_ICD_DIAGNOSES = TableContract(
    "d_icd_diagnoses", "hosp",
    (("icd_code", STRING), ("icd_version", INT), ("long_title", STRING)),
    key=("icd_code", "icd_version"))

LABEVENTS = TableContract(
    "labevents", "hosp",
    (("subject_id", BIGINT), ("hadm_id", BIGINT), ("itemid", BIGINT), ("charttime", TS),
     ("valuenum", DOUBLE), ("flag", STRING)),
    (("labevent_id", BIGINT), ("specimen_id", BIGINT), ("storetime", TS), ("value", STRING),
     ("valueuom", STRING), ("ref_range_lower", DOUBLE), ("ref_range_upper", DOUBLE),
     ("priority", STRING), ("comments", STRING)),
    key=("labevent_id",))

D_LABITEMS = TableContract(
    "d_labitems", "hosp",
    (("itemid", BIGINT), ("label", STRING), ("fluid", STRING), ("category", STRING)),
    key=("itemid",))

TRANSFERS = TableContract(
    "transfers", "hosp",
    (("subject_id", BIGINT), ("hadm_id", BIGINT), ("transfer_id", BIGINT), ("eventtype", STRING),
     ("intime", TS), ("outtime", TS)),
    (("careunit", STRING),),
    key=("transfer_id",))

ICUSTAYS = TableContract(
    "icustays", "icu",
    (("subject_id", BIGINT), ("hadm_id", BIGINT), ("stay_id", BIGINT), ("intime", TS),
     ("outtime", TS), ("los", DOUBLE)),
    (("first_careunit", STRING), ("last_careunit", STRING)),
    key=("stay_id",))

CONTRACTS: dict[str, TableContract] = {c.name: c for c in (
    PATIENTS, ADMISSIONS, DIAGNOSES_ICD, D_ICD_DIAGNOSES, LABEVENTS, D_LABITEMS, TRANSFERS,
    ICUSTAYS)}

TABLE_NAMES = tuple(CONTRACTS)

# Full column order of each raw table as delivered.
COLUMN_ORDER: dict[str, tuple[str, ...]] = {
    "patients": ("subject_id", "gender", "anchor_age", "anchor_year", "anchor_year_group", "dod"),
    "admissions": ("subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
                   "admission_type", "admission_location", "discharge_location", "insurance",
                   "language", "marital_status", "race", "hospital_expire_flag"),
    "diagnoses_icd": ("subject_id", "hadm_id", "seq_num", "icd_code", "icd_version"),
    "d_icd_diagnoses": ("icd_code", "icd_version", "long_title"),
    "labevents": ("labevent_id", "subject_id", "hadm_id", "specimen_id", "itemid", "charttime",
                  "storetime", "value", "valuenum", "valueuom", "ref_range_lower",
                  "ref_range_upper", "flag", "priority", "comments"),
    "d_labitems": ("itemid", "label", "fluid", "category"),
    "transfers": ("subject_id", "hadm_id", "transfer_id", "eventtype", "careunit", "intime",
                  "outtime"),
    "icustays": ("subject_id", "hadm_id", "stay_id", "first_careunit", "last_careunit", "intime",
                 "outtime", "los"),
}
