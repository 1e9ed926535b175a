"""Column-expression building blocks (all JVM-side, no Python UDFs)."""

from riskweave.functions.columns import (
    half_up,
    high_risk_attempts,
    high_risk_merchant,
    night_international,
    norm_text,
    parse_txn_date,
    pct_half_up,
    risk_score,
    zero_if_null,
)
