import os

import pytest

from riskweave.operators import evaluation as e
from tests.helpers import assert_same_rows

CASES = [
    (e.confusion_matrix, e.CONFUSION_MATRIX_SQL),
    (e.threshold_decision_table, e.THRESHOLD_DECISION_TABLE_SQL),
    (e.pr_curve, e.PR_CURVE_SQL),
    (e.best_f1_threshold, e.BEST_F1_THRESHOLD_SQL),
    (e.lift_curve, e.LIFT_CURVE_SQL),
    (e.tier_summary, e.TIER_SUMMARY_SQL),
    (e.export_risk_tiers, e.EXPORT_RISK_TIERS_SQL),
    (e.review_scenarios, e.REVIEW_SCENARIOS_SQL),
    (e.check_scores, e.CHECK_SCORES_SQL),
    (e.check_score_parity, e.CHECK_SCORE_PARITY_SQL),
    (e.score_distribution, e.SCORE_DISTRIBUTION_SQL),
    (e.metric_drift, e.METRIC_DRIFT_SQL),
    (e.final_model_evaluation, e.FINAL_MODEL_EVALUATION_SQL),
    (e.model_vs_rules, e.MODEL_VS_RULES_SQL),
    (e.model_results_by_segment, e.MODEL_RESULTS_BY_SEGMENT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(fn(spark, base), sql, base)
