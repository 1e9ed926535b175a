"""Tail treatment, the combined review queue, label updates and the published snapshot."""

import pytest

from riskweave.operators import checks, distributions, evaluation
from riskweave.plans import published
from riskweave.sources import feed
from tests.helpers import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_queue_and_treatment_match_reference_sql(spark, scale):
    base = data_dir(scale)
    assert_same_rows(evaluation.combined_review_queue(spark, base), evaluation.COMBINED_REVIEW_QUEUE_SQL, base)
    assert_same_rows(distributions.heavy_tail_treatment(spark, base), distributions.HEAVY_TAIL_TREATMENT_SQL, base, rel=1e-6)


def test_label_updates_move_only_what_they_touch(spark):
    # Made-up scores: twenty transactions, the two highest fraudulent.
    scored = spark.createDataFrame([("m", f"t{i:02}", 1 - i / 20, int(i < 2)) for i in range(20)], "Model string, transaction_id string, fraud_probability double, is_fraud int")
    same = evaluation.reevaluate(scored, scored.limit(5)).first()
    assert (same["changed_labels"], same["fraud_before"], same["fraud_after"], same["passed"]) == (0, 2, 2, True)
    assert same["auc_pr_before"] == same["auc_pr_after"] == 1.0 and same["fraud_10pct_after"] == 100.0
    confirmed = spark.createDataFrame([("t19", 1), ("t00", None), ("x", 1)], "transaction_id string, is_fraud int")
    moved = evaluation.reevaluate(scored, confirmed).first()
    assert (moved["transactions"], moved["changed_labels"], moved["fraud_after"], moved["passed"]) == (20, 1, 3, False)
    assert moved["auc_pr_after"] == pytest.approx((1 + 1 + 3 / 20) / 3) and moved["fraud_10pct_after"] == pytest.approx(200 / 3)


def test_a_failed_snapshot_leaves_the_earlier_one(spark, tmp_path):
    root = str(tmp_path / "card_txns")
    first = published.publish_snapshot(spark, data_dir("odd"), root)
    ids = first.count()
    assert ids == first.select("transaction_id").distinct().count()

    def refuse(_):
        raise checks.CheckFailed("made up")

    with pytest.raises(checks.CheckFailed):
        feed.publish_table(first.limit(1), root, refuse)
    assert feed.current_table(spark, root).count() == ids
