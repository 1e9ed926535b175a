"""Publishing jobs return what their operators compute; saved forests score as before."""

import numpy as np
import pandas as pd
import pytest

from riskweave.ml import isolation, models
from riskweave.operators import evaluation, sampling
from riskweave.plans import published
from riskweave.sources import feed, tables
from tests.helpers import data_dir, normalize


@pytest.mark.parametrize(
    "job, operator",
    [
        (published.export_risk_tiers, evaluation.export_risk_tiers),
        (published.ingest_feed_files, feed.ingest_feed_files),
        (published.upsert_feed_into_transactions, feed.upsert_feed_into_transactions),
        (published.standardize_transactions, tables.standardized_transactions),
        (published.model_splits, sampling.build_model_splits),
    ],
)
def test_published_rows_equal_the_operators(spark, sf001, job, operator):
    stored, computed = job(spark, sf001), operator(spark, sf001)
    assert stored.columns == computed.columns
    assert normalize(stored.collect()) == normalize(computed.collect())


def test_reloaded_forest_gives_identical_scores(spark, tmp_path):
    x = np.random.default_rng(5).normal(size=(300, 3))
    nodes = pd.concat([isolation._grow(42, 64)((t,), pd.DataFrame({"features": list(x[t * 64 : t * 64 + 64])})) for t in range(4)])
    model = isolation.IsolationForestModel(nodes, 64, offset=-0.5)
    isolation.IsolationForestStage.of(model).write().save(str(tmp_path / "forest"))
    again = isolation.IsolationForestStage.load(str(tmp_path / "forest")).fitted()
    assert again.offset == -0.5 and np.array_equal(model.score_samples(x), again.score_samples(x))


def test_scoring_refuses_models_that_it_cannot_apply(spark, sf001):
    for model_id in (301, 999):  # the isolation forest, and an id that isn't registered
        with pytest.raises(ValueError):
            models.score_transactions(spark, sf001, model_id=model_id)


def test_saved_models_score_both_sets(spark, sf001):
    """Every model scores the same transactions once, as its training job did."""
    trained = {"logistic_regression": models.train_logistic_model(spark, sf001), "isolation_forest": isolation.train_isolation_forest(spark, sf001)}
    rows = published.score_saved_models(spark, sf001)
    assert rows.columns == ["model", "transaction_id", "eval_set", "is_fraud", "fraud_probability"]
    splits = {(r.transaction_id, r.split, r.is_fraud) for r in sampling.build_model_splits(spark, sf001).where("split != 'train'").collect()}
    found = {}
    for r in rows.collect():
        found.setdefault(r.model, {})[r.transaction_id, r.eval_set, r.is_fraud] = r.fraud_probability
        assert 0 <= r.fraud_probability <= 1
    assert set(found) == {"logistic_regression", "boosted_trees_v3", "isolation_forest"} and rows.count() == 3 * len(splits)
    assert all(set(scores) == splits for scores in found.values())
    for name, scores in trained.items():
        again = {i: p for (i, _, _), p in found[name].items()}
        assert all(abs(again[r.transaction_id] - r.fraud_probability) < 1e-6 for r in scores.collect())


@pytest.mark.parametrize("job, name", [(published.write_unique_snapshot, "snapshot"), (published.upsert_feed_into_transactions, "updated")])
def test_a_new_run_replaces_the_published_table(spark, job, name):
    base = data_dir("sf0.001")
    place = published.table_place(spark, base, name)
    first = job(spark, base)
    version = feed.current_version(spark, place)
    second = job(spark, base)
    assert feed.current_version(spark, place) > version
    stored = normalize(feed.current_table(spark, place).collect())
    # whoever still reads the first version gets all of it
    assert stored == normalize(second.collect()) == normalize(first.collect())
    assert len(stored) == len({r[0] for r in first.select("transaction_id").collect()})


def test_an_incomplete_snapshot_is_not_published(spark, tmp_path, monkeypatch):
    base = data_dir("sf0.001")
    published.publish_snapshot(spark, base, str(tmp_path / "table"))
    version = feed.current_version(spark, str(tmp_path / "table"))
    whole = tables.transactions(spark, base)
    monkeypatch.setattr(published.tables, "transactions", lambda *_: whole.limit(10))
    with pytest.raises(published.checks.CheckFailed):
        published.publish_snapshot(spark, base, str(tmp_path / "table"))
    assert feed.current_version(spark, str(tmp_path / "table")) == version
