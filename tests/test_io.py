"""CSV discovery, reading and the publishing run."""

import gzip
import os

import pytest

from tests.compare import data_root
from wardstats.plans.publish import PublishError, check_roots, publish_reports
from wardstats.sources import Tables
from wardstats.sources.contracts import CONTRACTS, COLUMN_ORDER
from wardstats.sources.csv_io import (DatasetError, find_table_files, read_written_csv, scan_csv,
                                      scan_dataset)
from wardstats.sources.tables import MissingColumnsError, conform_table


def write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode()
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def minimal_tree(root, skip=()):
    """One tiny CSV per table with just the header and one empty-ish row."""
    for name, c in CONTRACTS.items():
        if name in skip:
            continue
        header = ",".join(COLUMN_ORDER[name])
        write(os.path.join(root, c.folder, f"{name}.csv"), header + "\n")


def test_tokens_quotes_and_leading_zeros(spark, tmp_path):
    # Made-up dictionary rows, including a deliberately unparseable version ("ten").
    path = str(tmp_path / "d_icd_diagnoses.csv")
    write(path, 'icd_code,icd_version,long_title,extra\n'
                '0389,9,"Sepsis, ""unspecified""",x\n'
                'NA,10,  spaced  ,\n'
                'A01,ten,NULL,#N/A\n')
    raw = scan_csv(spark, path)
    rows = raw.collect()
    assert rows[0]["long_title"] == 'Sepsis, "unspecified"'
    assert rows[1]["icd_code"] is None and rows[1]["long_title"] == "  spaced  "
    assert rows[2]["long_title"] is None and rows[2]["extra"] is None
    typed = conform_table(raw, CONTRACTS["d_icd_diagnoses"]).collect()
    assert typed[0]["icd_code"] == "0389" and typed[0]["icd_version"] == 9
    assert typed[2]["icd_version"] is None


def test_discovery_prefers_the_tables_folder_then_the_shortest_path(spark, tmp_path):
    root = str(tmp_path / "tree")
    minimal_tree(root)
    write(os.path.join(root, "a", "Patients.CSV"), "subject_id\n")
    write(os.path.join(root, "deeper", "nested", "hosp", "ADMISSIONS.csv.gz"),
          ",".join(COLUMN_ORDER["admissions"]) + "\n", gz=True)
    found = find_table_files(spark, root)
    assert found["patients"].endswith("/hosp/patients.csv")
    assert found["admissions"].endswith("/hosp/admissions.csv")
    assert found["icustays"].endswith("/icu/icustays.csv")


def test_gzip_file_is_read(spark, tmp_path):
    root = str(tmp_path / "tree")
    minimal_tree(root, skip=("admissions",))
    write(os.path.join(root, "hosp", "Admissions.csv.gz"),
          ",".join(COLUMN_ORDER["admissions"]) + "\n1,2,2150-01-01 00:00:00,,,,,,,,,,0\n", gz=True)
    t = scan_dataset(spark, root)
    row = t["admissions"].first()
    assert (row["subject_id"], row["hadm_id"], row["admittime"]) == (1, 2, "2150-01-01 00:00:00")


def test_missing_root_table_and_columns_fail(spark, tmp_path):
    with pytest.raises(DatasetError):
        find_table_files(spark, str(tmp_path / "nowhere"))
    root = str(tmp_path / "tree")
    minimal_tree(root, skip=("labevents",))
    with pytest.raises(DatasetError, match="labevents"):
        find_table_files(spark, root)
    write(os.path.join(root, "hosp", "labevents.csv"), "subject_id,hadm_id\n")
    with pytest.raises(ValueError, match="itemid"):
        scan_dataset(spark, root)


def test_conform_names_every_missing_column(spark):
    df = spark.createDataFrame([(1,)], "subject_id long")
    with pytest.raises(MissingColumnsError, match="anchor_age.*anchor_year"):
        conform_table(df, CONTRACTS["patients"])


def test_private_root_inside_public_root_is_refused():
    with pytest.raises(PublishError):
        check_roots("/out/public", "/out/public/private")
    with pytest.raises(PublishError):
        check_roots("file:///out/public/", "/out/public")
    check_roots("/out/public", "/out/private")


def test_publish_writes_tiers_and_refuses_stale_row_level_tables(spark, tmp_path):
    t = Tables(spark, data_root("sf0.001"))
    pub, priv = str(tmp_path / "public"), str(tmp_path / "private")
    counts = {r["table_name"]: (r["tier"], r["row_count"])
              for r in publish_reports(spark, t, pub, priv).collect()}
    assert sorted(os.listdir(pub)) == sorted(
        ["admission_outcomes_summary", "data_quality_checks", "diagnosis_profile",
         "hospital_kpis", "icu_utilization_summary", "lab_summary"])
    assert sorted(os.listdir(priv)) == ["admissions_summary", "icu_utilization"]
    assert counts["hospital_kpis"] == ("public", 11)
    assert counts["data_quality_checks"] == ("public", 14)
    head = read_written_csv(spark, f"{priv}/admissions_summary")
    assert head.columns[:3] == ["subject_id", "hadm_id", "gender"]
    again = {r["table_name"]: r["row_count"] for r in publish_reports(spark, t, pub, priv).collect()}
    assert again == {k: v[1] for k, v in counts.items()}
    with open(os.path.join(pub, "lab_summary", "notes.txt"), "w") as f:
        f.write("kept by someone else")
    with pytest.raises(PublishError, match="notes.txt"):
        publish_reports(spark, t, pub, priv)
    os.makedirs(os.path.join(pub, "icu_utilization"))
    with pytest.raises(PublishError, match="icu_utilization"):
        publish_reports(spark, t, pub, priv)


def test_publish_names_missing_columns_of_every_table_and_reruns_after_a_stop(spark, tmp_path):
    t = dict(Tables(spark, data_root("sf0.001")))
    t["patients"] = t["patients"].drop("anchor_age")
    t["labevents"] = t["labevents"].drop("flag")
    pub, priv = str(tmp_path / "public"), str(tmp_path / "private")
    with pytest.raises(MissingColumnsError, match="anchor_age.*flag"):
        publish_reports(spark, t, pub, priv)
    # A write that stopped midway leaves a staging folder; the rerun replaces it.
    os.makedirs(os.path.join(pub, "lab_summary", "_temporary", "0"))
    full = Tables(spark, data_root("sf0.001"))
    counts = {r["table_name"]: r["row_count"] for r in publish_reports(spark, full, pub, priv).collect()}
    assert counts["lab_summary"] > 0
    assert "_temporary" not in os.listdir(os.path.join(pub, "lab_summary"))
