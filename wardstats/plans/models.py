"""Learned risk scores: in-hospital death and long stay.

Features are built with Spark from the raw tables, one row per admission;
the estimator is a Spark ML pipeline (indexing, one-hot encoding, scaling
inside logistic regression), so training and scoring are distributed.
Admissions whose hadm_id is divisible by 5 are held out and scored; the
others with a known label train the model.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions import duration_days, is_abnormal, parse_timestamp, round_scaled
from wardstats.session import run_folder

Tables = Mapping[str, DataFrame]

HOLDOUT_MODULUS = 5

ARRIVAL_CATEGORIES = ("admission_type", "admission_location", "insurance", "language",
                      "marital_status", "race", "gender")


def _patients(t: Tables) -> DataFrame:
    # One row per patient; a repeated subject_id keeps its smallest age.
    return t["patients"].groupBy("subject_id").agg(
        F.min("gender").alias("gender"), F.min("anchor_age").alias("anchor_age"),
        F.min("anchor_year").alias("anchor_year"))


def arrival_features(t: Tables) -> DataFrame:
    """Per distinct hadm_id: attributes known when the patient arrives."""
    a = t["admissions"].select(
        "hadm_id", "subject_id", *[c for c in ARRIVAL_CATEGORIES if c != "gender"],
        parse_timestamp(F.col("admittime").cast("string")).alias("admit_ts"),
        parse_timestamp(F.col("dischtime").cast("string")).alias("disch_ts"))
    per = a.groupBy("hadm_id").agg(
        F.min("subject_id").alias("subject_id"),
        *[F.min(c).alias(c) for c in ARRIVAL_CATEGORIES if c != "gender"],
        F.min("admit_ts").alias("admit_ts"), F.max("disch_ts").alias("disch_ts"),
        F.count(F.lit(1)).alias("admission_rows"))
    per = per.join(_patients(t), on="subject_id", how="left")
    return per.withColumns({
        "admit_hour": F.hour("admit_ts").cast("double"),
        "admit_dow": F.dayofweek("admit_ts").cast("double"),
        "admit_month": F.month("admit_ts").cast("double"),
        "admit_year_offset": (F.year("admit_ts") - F.col("anchor_year")).cast("double"),
        "anchor_age": F.col("anchor_age").cast("double"),
    })


def stay_features(t: Tables) -> DataFrame:
    """Per distinct hadm_id: arrival attributes plus stay, ICU, diagnosis and lab measures.

    Child tables are aggregated per admission before joining; the outcome
    and its echoes (death flag, death time, discharge location, date of
    death) are never read.
    """
    base = arrival_features(t).withColumn(
        "los_days", round_scaled(duration_days("admit_ts", "disch_ts")))
    dx = t["diagnoses_icd"].groupBy("hadm_id").agg(
        F.count(F.lit(1)).cast("double").alias("dx_rows"),
        F.count_distinct("icd_code").cast("double").alias("dx_codes"))
    labs = t["labevents"].filter(F.col("hadm_id").isNotNull()).groupBy("hadm_id").agg(
        F.count(F.lit(1)).cast("double").alias("lab_rows"),
        F.count_if(is_abnormal("flag")).cast("double").alias("lab_abnormal"),
        F.count_if(F.col("valuenum").isNull()).cast("double").alias("lab_missing"),
        F.count_if(F.col("priority") == "STAT").cast("double").alias("lab_stat"),
        F.count_distinct("itemid").cast("double").alias("lab_tests"))
    icu = t["icustays"].groupBy("hadm_id").agg(
        F.count_distinct("stay_id").cast("double").alias("icu_stays"),
        F.coalesce(F.sum("los"), F.lit(0.0)).alias("icu_days"))
    out = base.join(dx, "hadm_id", "left").join(labs, "hadm_id", "left").join(icu, "hadm_id", "left")
    counts = ["dx_rows", "dx_codes", "lab_rows", "lab_abnormal", "lab_missing", "lab_stat",
              "lab_tests", "icu_stays", "icu_days"]
    out = out.fillna(0.0, subset=counts)
    return out.withColumns({
        "lab_abnormal_share": F.col("lab_abnormal") / F.greatest(F.col("lab_rows"), F.lit(1.0)),
        "lab_per_day": F.col("lab_rows") / F.greatest(F.col("los_days"), F.lit(0.5)),
        "icu_share": F.col("icu_days") / F.greatest(F.col("los_days"), F.lit(0.5)),
    })


def risk_pipeline(categorical: Sequence[str], numeric: Sequence[str]) -> Pipeline:
    # One indexer for all categorical columns: a single pass learns every vocabulary.
    idx = StringIndexer(inputCols=list(categorical),
                        outputCols=[f"{c}__idx" for c in categorical], handleInvalid="keep",
                        stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical],
                        outputCols=[f"{c}__vec" for c in categorical], handleInvalid="keep")
    imp = Imputer(inputCols=list(numeric), outputCols=[f"{c}__imp" for c in numeric],
                  strategy="median")
    vec = VectorAssembler(inputCols=[f"{c}__vec" for c in categorical]
                          + [f"{c}__imp" for c in numeric], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[idx, ohe, imp, vec, lr])


def _fill_categories(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    return df.fillna("(missing)", subset=list(categorical))


def train_and_score(features: DataFrame, label: DataFrame, categorical: Sequence[str],
                    numeric: Sequence[str], model_path: str | None,
                    score_name: str) -> DataFrame:
    """Fit on labelled admissions outside the hold-out, save, and score the hold-out.

    Without ``model_path`` the model is saved to a new run folder.

    The per-admission features are cached once for the fit (indexer,
    imputer and optimizer passes) and the scoring.  The scores are written
    to the shared checkpoint folder before the cache is released, so the
    returned table does not rebuild the features.
    """
    feats = _fill_categories(features, categorical).persist()
    held = (F.col("hadm_id") % HOLDOUT_MODULUS) == 0
    fresh = run_folder(feats.sparkSession, "risk_model")
    try:
        train = feats.join(label, "hadm_id").filter(~held & F.col("label").isNotNull())
        path = model_path or fresh
        risk_pipeline(categorical, numeric).fit(train).write().overwrite().save(path)
        # A fitted model holds its training summary, and through it the session,
        # which tasks cannot receive; the saved one holds the coefficients only.
        return score(PipelineModel.load(path), feats.filter(held), score_name).checkpoint(eager=True)
    finally:
        feats.unpersist()


def score(model: PipelineModel, features: DataFrame, score_name: str) -> DataFrame:
    scored = model.transform(features)
    return scored.select("hadm_id", vector_to_array("probability")[1].alias(score_name))


MORTALITY_NUMERIC = ("anchor_age", "admit_year_offset", "los_days", "dx_rows", "dx_codes",
                     "lab_rows", "lab_abnormal", "lab_missing", "lab_stat", "lab_tests",
                     "icu_stays", "icu_days", "lab_abnormal_share", "lab_per_day", "icu_share",
                     "admission_rows")


def mortality_risk_model(t: Tables, model_path: str | None = None) -> DataFrame:
    """Risk of in-hospital death for each held-out admission (higher is likelier)."""
    label = t["admissions"].groupBy("hadm_id").agg(
        F.max("hospital_expire_flag").cast("double").alias("label"))
    label = label.withColumn("label", F.when(F.col("label") >= 1, 1.0).when(
        F.col("label") == 0, 0.0))
    return train_and_score(stay_features(t), label, ARRIVAL_CATEGORIES, MORTALITY_NUMERIC,
                           model_path, "risk")


ARRIVAL_NUMERIC = ("anchor_age", "anchor_year", "admit_hour", "admit_dow", "admit_month",
                   "admit_year_offset")


def long_stay_risk_model(t: Tables, model_path: str | None = None,
                         long_los_days: float = 7.0) -> DataFrame:
    """Probability that a held-out admission stays seven days or more, from arrival data only."""
    feats = arrival_features(t).withColumn("anchor_year", F.col("anchor_year").cast("double"))
    los = round_scaled(duration_days("admit_ts", "disch_ts"))
    label = feats.select("hadm_id", F.when(los.isNull(), F.lit(None).cast("double"))
                         .when(los >= long_los_days, 1.0).otherwise(0.0).alias("label"))
    feats = feats.drop("disch_ts")
    return train_and_score(feats, label, ARRIVAL_CATEGORIES, ARRIVAL_NUMERIC, model_path,
                           "probability")
