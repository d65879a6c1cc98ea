"""Risk models reach their held-out ranking quality and are reproducible."""

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.compare import data_root
from wardstats import jobs
from wardstats.plans import models
from wardstats.plans.publish import publish_reports
from wardstats.sources import Tables


def auc(scored, score_col, label):
    df = scored.join(label, "hadm_id")
    positives = df.filter("label = 1").count()
    return positives, BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="label").evaluate(df)


def test_mortality_model_ranks_deaths(spark, tmp_path):
    root = data_root("sf0.1")
    path = str(tmp_path / "mortality")
    scored = models.mortality_risk_model(Tables(spark, root), path)
    label = spark.read.parquet(f"{root}/admissions.parquet").groupBy("hadm_id").agg(
        F.max("hospital_expire_flag").cast("double").alias("label")).filter("label IS NOT NULL")
    deaths, area = auc(scored, "risk", label)
    assert deaths >= 50 and area >= 0.70
    held = spark.read.parquet(f"{root}/admissions.parquet").filter("hadm_id % 5 = 0") \
        .select("hadm_id").distinct().count()
    assert scored.count() == held
    again = models.score(PipelineModel.load(path),
                         models._fill_categories(models.stay_features(Tables(spark, root)),
                                                 models.ARRIVAL_CATEGORIES)
                         .filter("hadm_id % 5 = 0"), "risk")
    a = {r[0]: r[1] for r in scored.collect()}
    b = {r[0]: r[1] for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_long_stay_model_uses_arrival_data(spark):
    root = data_root("sf0.1")
    scored = jobs.long_stay_risk_model(spark, root)
    label = jobs.admissions_summary(spark, root).filter("los_days IS NOT NULL") \
        .groupBy("hadm_id").agg(F.max("long_los_flag").cast("double").alias("label"))
    positives, area = auc(scored, "probability", label)
    assert positives >= 50 and area >= 0.65
    assert scored.filter("probability < 0 OR probability > 1").count() == 0


def test_models_score_after_tables_were_published(spark, tmp_path):
    root = data_root("sf0.001")
    publish_reports(spark, Tables(spark, root), f"{tmp_path}/public", f"{tmp_path}/private")
    assert jobs.mortality_risk_model(spark, root).count() > 0
    assert jobs.long_stay_risk_model(spark, root).count() > 0
