"""Model jobs: planted signals are recovered, saved models reproduce scores, rankings are complete."""

import pytest
from pyspark.sql import functions as F

from riskweave.ml import explain, isolation, models
from riskweave.operators import sampling
from riskweave.operators.evaluation import ranking_areas


def _auc(df):
    return ranking_areas(df.withColumn("g", F.lit(1)), ["g"]).first()


def test_logistic(spark, sf001):
    scores = models.train_logistic_model(spark, sf001)
    rows = scores.agg(F.min("fraud_probability"), F.max("fraud_probability")).first()
    assert 0 <= rows[0] <= rows[1] <= 1
    assert _auc(scores)["AUC_ROC"] >= 0.65
    coefs = {r["feature"]: r["coefficient"] for r in models.linear_coefficients(spark, sf001).collect()}
    parts = {"high_risk_attempts": 3, "is_international": 2, "is_night_transaction": 2, "high_risk_merchant": 2, "pin_changed_recently": 1}
    assert len(coefs) == 56 and coefs["compound_risk_score"] > 0 and sum(k * coefs[f] for f, k in parts.items()) > 0


def test_early_stop_and_production_outputs(spark, sf001):
    row = models.train_boosted_early_stop(spark, sf001).first()
    assert row["n_trees"] == row["best_round"] + 1
    assert row["best_val_auc_pr"] > 0.0583
    imp = models.tree_importance(spark, sf001).collect()
    assert len(imp) == 53 and abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
    shap = explain.shap_importance(spark, sf001).collect()
    assert sorted(r["rank"] for r in shap) == list(range(1, 54))
    top3 = {r["feature"] for r in shap if r["rank"] <= 3}
    assert {"is_night_transaction", "is_international"} < top3 and top3 & {"failed_attempts", "high_risk_attempts"}  # the last two carry one signal
    vals = explain.shap_values(spark, sf001, n=300).collect()
    for r in vals[:50]:
        assert r["base_value"] + sum(r["shap"]) == pytest.approx(r["log_odds"], abs=1e-6)
    scored = models.score_transactions(spark, sf001)
    one = scored.limit(1).collect()[0]
    path = models.trained_model_path(spark, sf001, models.PRODUCTION)
    alone = models.score_with(models.load_model(path), spark.read.parquet(f"{sf001}/card_txns.parquet").where(F.col("transaction_id") == one["transaction_id"]).limit(1), 203).first()
    assert alone["fraud_probability"] == pytest.approx(one["fraud_probability"], abs=1e-12)


def test_importance_laws(spark, sf001):
    imp = models.tree_importance(spark, sf001).collect()
    assert {r["feature"] for r in imp if r["rank"] <= 5} & {"high_risk_attempts", "failed_attempts"}
    shap = {r["feature"] for r in explain.shap_importance(spark, sf001).collect() if r["rank"] <= 10}
    assert {"is_night_transaction", "is_international"} <= shap and {"high_risk_attempts", "failed_attempts"} & shap


def test_feature_rank_check_finds_misplaced_features(spark, sf001):
    assert explain.check_feature_ranks(spark, sf001).count() == len(explain.FEATURE_EXPECTATIONS)
    ranking = spark.createDataFrame([("failed_attempts", 1), ("is_international", 12), ("pin_changed_recently", 12), ("is_weekend", 50)], "feature string, rank int")
    passed = {r.feature: r.passed for r in explain.feature_rank_check(ranking).collect()}
    assert {f for f, ok in passed.items() if ok} == {"failed_attempts", "pin_changed_recently", "is_weekend"}


def test_boosted_models(spark, sf001):
    scores = models.train_boosted_models(spark, sf001).persist()
    assert scores.where("fraud_probability between 0 and 1").count() == scores.count()
    areas = {r["model"]: r["AUC_ROC"] for r in ranking_areas(scores, ["model"]).collect()}
    assert set(areas) == set(models.BOOSTED_VARIANTS) and min(areas.values()) >= 0.65


def test_isolation(spark, sf001):
    out = isolation.isolation_outliers(spark, sf001)
    share = out.agg(F.avg((F.col("iso_anomaly") == -1).cast("double"))).first()[0]
    assert 0.04 <= share <= 0.06
    scores = isolation.train_isolation_forest(spark, sf001)
    lo, hi = scores.agg(F.min("fraud_probability"), F.max("fraud_probability")).first()
    assert lo == 0.0 and hi == 1.0


def test_forest_importance(spark, sf001):
    rows = models.forest_importance(spark, sf001).collect()
    assert len(rows) == 18 and abs(sum(r["importance"] for r in rows) - 1) < 1e-9
    assert "failed_attempts" in {r["feature"] for r in rows if r["rank"] <= 5}


def test_chosen_rows_come_once_and_are_picked_before_any_shuffle(spark, tmp_path):
    spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "transaction_id string, v int").write.parquet(f"{tmp_path}/card_txns.parquet")
    rows = models.rows_of(spark, str(tmp_path), spark.createDataFrame([("a",), ("c",)], "transaction_id string"))
    assert sorted(map(tuple, rows.collect())) == [("a", 1), ("c", 3)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")


def test_production_model_comes_with_the_rows_of_its_training(spark, monkeypatch, tmp_path):
    """They are read from where the training stored them, not split again."""
    rows = spark.createDataFrame([("a", 0, "train"), ("b", 1, "validation")], "transaction_id string, is_fraud int, split string")
    rows.write.partitionBy("split").parquet(f"{tmp_path}/split_rows")
    monkeypatch.setattr(models, "trained_model_path", lambda *_: f"{tmp_path}/{models.PRODUCTION}")
    monkeypatch.setattr(models, "load_model", lambda path: path)
    monkeypatch.setattr(models, "load_meta", lambda *_: {"feature_names": []})
    found = models.production_model(spark, "no such folder")[2]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))


def test_splits_by_their_ends_are_those_by_rank(spark):
    rows = spark.range(700).selectExpr("cast(id as string) transaction_id", "cast(id % 9 = 0 as int) is_fraud").union(spark.createDataFrame([("x", 2)], "transaction_id string, is_fraud int"))
    by_rank = {r["transaction_id"]: r["split"] for r in sampling.assign_splits(rows).collect()}
    by_end = {r["transaction_id"]: r["split"] for r in rows.withColumn("split", sampling.split_of_rows(rows)).collect()}
    assert by_end == by_rank and set(by_rank.values()) == {"train", "validation", "test"}


def test_splits_are_found_without_ranking_every_row(spark, monkeypatch):
    monkeypatch.setattr(sampling, "rank_rows", lambda *_, **__: pytest.fail("the whole table was ranked"))
    rows = spark.range(100).selectExpr("cast(id as string) transaction_id", "cast(id % 2 as int) is_fraud")
    sizes = {r["split"]: r["count"] for r in rows.groupBy(sampling.split_of_rows(rows).alias("split")).count().collect()}
    assert sizes == {"test": 16, "validation": 14, "train": 70}


def test_isolation_forest_keeps_no_vectors_in_memory(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda *_: pytest.fail("vectors of the whole table were kept"))
    scores = isolation.train_isolation_job(spark, sf001.replace("sf0.01", "sf0.001"), str(tmp_path), n_trees=5)
    assert scores.where("fraud_probability between 0 and 1").count() == scores.count() > 0
