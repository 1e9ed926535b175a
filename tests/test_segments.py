import pytest

from riskweave.operators import segments as s
from tests.helpers import assert_same_rows

CASES = [
    (s.rate_by_merchant, s.RATE_BY_MERCHANT_SQL),
    (s.rate_by_age, s.RATE_BY_AGE_SQL),
    (s.rate_by_credit, s.RATE_BY_CREDIT_SQL),
    (s.rate_by_tenure, s.RATE_BY_TENURE_SQL),
    (s.rate_by_distance, s.RATE_BY_DISTANCE_SQL),
    (s.rate_by_channel, s.RATE_BY_CHANNEL_SQL),
    (s.top_channel_pairs, s.TOP_CHANNEL_PAIRS_SQL),
    (s.night_international_interaction, s.NIGHT_INTERNATIONAL_INTERACTION_SQL),
    (s.pin_change_signal, s.PIN_CHANGE_SIGNAL_SQL),
    (s.pin_failed_overlap, s.PIN_FAILED_OVERLAP_SQL),
    (s.loss_by_country, s.LOSS_BY_COUNTRY_SQL),
    (s.loss_by_merchant, s.LOSS_BY_MERCHANT_SQL),
    (s.rate_by_category_level, s.RATE_BY_CATEGORY_LEVEL_SQL),
    (s.rate_by_hour, s.RATE_BY_HOUR_SQL),
    (s.rate_by_weekend, s.RATE_BY_WEEKEND_SQL),
    (s.monthly_fraud_trend, s.MONTHLY_FRAUD_TREND_SQL),
    (s.rate_by_distance_interval, s.RATE_BY_DISTANCE_INTERVAL_SQL),
    (s.fraud_type_breakdown, s.FRAUD_TYPE_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    import os

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(fn(spark, base), sql, base)
