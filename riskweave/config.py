"""Column roles and business constants shared by every operator."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten numeric columns profiled by the exploratory reports.
NUMERIC_COLUMNS = (
    "customer_age",
    "credit_score",
    "account_age_years",
    "account_balance",
    "transaction_amount",
    "num_prev_transactions",
    "transaction_freq_monthly",
    "distance_from_home_km",
    "time_since_last_txn_hrs",
    "failed_attempts",
)

# The four categorical model inputs, in design-vector order.
CATEGORY_COLUMNS = ("merchant_category", "payment_method", "device_type", "country")

# The four raw 0/1 flags, in design-vector order.
FLAG_COLUMNS = ("is_weekend", "is_night_transaction", "is_international", "pin_changed_recently")

# Text columns normalized (trimmed, lower-cased) by the standardized table.
TEXT_KEY_COLUMNS = ("country", "city", "merchant_category", "payment_method", "device_type")

# Merchant categories treated as high risk (compared after trim + lower-case).
HIGH_RISK_MERCHANTS = ("atm withdrawal", "jewelry", "crypto exchange")

# Weights of the compound rule score: failed attempts >= 2, international,
# night, high-risk merchant, recent PIN change.  The score runs 0..10.
RISK_SCORE_WEIGHTS = {
    "high_risk_attempts": 3,
    "is_international": 2,
    "is_night_transaction": 2,
    "high_risk_merchant": 2,
    "pin_changed_recently": 1,
}

LABEL = "is_fraud"
KEY = "transaction_id"

# Review-tier labels and default lower edges (an edge value falls in the higher tier).
TIER_1 = "Tier 1 — Escalate"
TIER_2 = "Tier 2 — Standard Review"
TIER_3 = "Tier 3 — Deprioritize"
TIER_EDGES = (0.50, 0.60)

# Candidate thresholds of the decision table.
DECISION_THRESHOLDS = (0.40, 0.42, 0.44, 0.46, 0.48, 0.50, 0.52, 0.55, 0.57, 0.60, 0.65, 0.70)

# Review policies of the production model: name -> threshold.
REVIEW_SCENARIOS = (
    ("High-precision tier", 0.60),
    ("Balanced tier", 0.57),
    ("High-recall tier", 0.50),
)

PRODUCTION_MODEL_ID = 203

# The stored transaction schema (27 columns, in storage order).
TXN_FIELDS = (
    ("transaction_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("transaction_date", T.StringType()),
    ("transaction_time", T.StringType()),
    ("hour_of_day", T.IntegerType()),
    ("is_weekend", T.IntegerType()),
    ("is_night_transaction", T.IntegerType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("merchant_category", T.StringType()),
    ("payment_method", T.StringType()),
    ("device_type", T.StringType()),
    ("customer_age", T.IntegerType()),
    ("credit_score", T.IntegerType()),
    ("account_age_years", T.DoubleType()),
    ("account_balance", T.DoubleType()),
    ("transaction_amount", T.DoubleType()),
    ("num_prev_transactions", T.IntegerType()),
    ("transaction_freq_monthly", T.IntegerType()),
    ("distance_from_home_km", T.DoubleType()),
    ("time_since_last_txn_hrs", T.DoubleType()),
    ("is_international", T.IntegerType()),
    ("failed_attempts", T.IntegerType()),
    ("pin_changed_recently", T.IntegerType()),
    ("is_fraud", T.IntegerType()),
    ("fraud_type", T.StringType()),
    ("received_at", T.TimestampType()),
)
TXN_COLUMNS = tuple(name for name, _ in TXN_FIELDS)
TXN_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TXN_FIELDS])

# The 26 analysis columns (everything but the warehouse arrival time).
ANALYSIS_COLUMNS = TXN_COLUMNS[:-1]

# Columns that are not model features: identifiers, date, time, city and the
# label-leaking fraud type.
NON_FEATURE_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "transaction_time", "city", "fraud_type")

# The eleven raw numeric model inputs (tree layouts, in vector order).
TREE_NUMERIC_COLUMNS = (
    "customer_age",
    "credit_score",
    "num_prev_transactions",
    "transaction_freq_monthly",
    "hour_of_day",
    "failed_attempts",
    "distance_from_home_km",
    "time_since_last_txn_hrs",
    "transaction_amount",
    "account_balance",
    "account_age_years",
)

# Stored columns that model features are made from.
RAW_FEATURES = CATEGORY_COLUMNS + FLAG_COLUMNS + TREE_NUMERIC_COLUMNS
