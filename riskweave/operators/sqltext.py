"""Fragments for the DuckDB reference SQL kept beside each report.

The reference SQL states what a report returns in plain SQL over the stored
tables; tests run it in DuckDB and compare with the Spark result.
"""

UNIQUE_TXNS = "t AS (SELECT DISTINCT * FROM card_txns)"


def pct(num: str, den: str, places: int = 2) -> str:
    """100 * num / den rounded half-up (integer arithmetic), as SQL."""
    f = 10**places
    return f"CASE WHEN ({den}) > 0 THEN ((({num}) * {2 * 100 * f} + ({den})) // (2 * ({den}))) / {f}.0 END"


def ratio(num: str, den: str, places: int) -> str:
    """num / den rounded half-up (integer arithmetic, num >= 0), as SQL."""
    f = 10**places
    return f"CASE WHEN ({den}) > 0 THEN ((({num}) * {2 * f} + ({den})) // (2 * ({den}))) / {f}.0 END"


def hundredths(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) > 0 THEN (({num}) * 20000 + ({den})) // (2 * ({den})) END"


def norm(col: str) -> str:
    return f"nullif(lower(trim({col})), '')"


RISK_SCORE = (
    "(3 * coalesce(CAST(failed_attempts >= 2 AS INT), 0)"
    " + CASE WHEN is_international = 1 THEN 2 ELSE 0 END"
    " + CASE WHEN is_night_transaction = 1 THEN 2 ELSE 0 END"
    " + 2 * coalesce(CAST(lower(trim(merchant_category)) IN ('atm withdrawal', 'jewelry', 'crypto exchange') AS INT), 0)"
    " + CASE WHEN pin_changed_recently = 1 THEN 1 ELSE 0 END)"
)
