"""Reusable column expressions.

Rates are rounded half-up in exact integer arithmetic: ``pmod`` keeps the
division on longs, so a 2-place percentage is the same in every engine and
never suffers binary floating-point ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.config import HIGH_RISK_MERCHANTS, RISK_SCORE_WEIGHTS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(c) -> Column:
    """A count, an amount in cents or a product of them, in a type that such products can't overflow."""
    return _col(c).cast("decimal(38,0)")


def product(a: str, b: str) -> Column:
    """Two counts multiplied without overflow, for ``half_up``."""
    return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")


def half_up(num, den, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * num / den, places)`` rounded half away from zero, exactly.

    ``num`` and ``den`` are integer columns (counts or cents).  The result is a
    double; it is null when ``den`` is zero or null.
    """
    num, den = _whole(num), _whole(den)
    den = F.when(den > 0, den)
    factor = 10**places
    mag = F.call_function("div", F.abs(num) * (2 * scale * factor) + den, den * 2)
    return F.signum(num) * mag / float(factor) + F.lit(0.0)


def pct_half_up(num, den, places: int = 2) -> Column:
    """``100 * num / den`` rounded half-up to ``places`` decimals."""
    return half_up(num, den, places=places, scale=100)


def hundredths(num, den) -> Column:
    """``100 * num / den`` in hundredths of a percent, as a long (half-up)."""
    num, den = _whole(num), _whole(den)
    den = F.when(den > 0, den)
    return F.call_function("div", num * 20000 + den, den * 2)


def zero_if_null(c) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def norm_text(c) -> Column:
    """Trim surrounding white space and lower-case; an empty result becomes null."""
    t = F.lower(F.trim(_col(c), F.lit(" \t\n\x0b\x0c\r")))
    return F.when(t != "", t)


def parse_txn_date(c) -> Column:
    """A date from ``yyyy-MM-dd`` or ``dd/MM/yyyy`` text; anything else is null."""
    c = _col(c)
    iso = F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    dmy = F.when(c.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(c, "dd/MM/yyyy"))
    return F.coalesce(iso, dmy)


def high_risk_attempts(failed_attempts="failed_attempts", minimum: int = 2) -> Column:
    """1 when there were ``minimum`` or more failed attempts; null counts as 0."""
    return F.coalesce((_col(failed_attempts) >= minimum).cast("int"), F.lit(0))


def night_international(night="is_night_transaction", international="is_international") -> Column:
    """1 when the transaction is both at night and international."""
    return ((zero_if_null(night) == 1) & (zero_if_null(international) == 1)).cast("int")


def high_risk_merchant(merchant="merchant_category", values=HIGH_RISK_MERCHANTS) -> Column:
    """1 for the high-risk merchant categories, ignoring case and outer spaces."""
    return F.coalesce(F.lower(F.trim(_col(merchant))).isin(list(values)).cast("int"), F.lit(0))


def risk_score(
    failed_attempts="failed_attempts",
    international="is_international",
    night="is_night_transaction",
    merchant="merchant_category",
    pin="pin_changed_recently",
    weights=None,
) -> Column:
    """The compound rule score (0..10); a null flag or count adds nothing."""
    w = dict(RISK_SCORE_WEIGHTS if weights is None else weights)
    parts = [
        high_risk_attempts(failed_attempts) * w["high_risk_attempts"],
        F.when(_col(international) == 1, w["is_international"]).otherwise(0),
        F.when(_col(night) == 1, w["is_night_transaction"]).otherwise(0),
        high_risk_merchant(merchant) * w["high_risk_merchant"],
        F.when(_col(pin) == 1, w["pin_changed_recently"]).otherwise(0),
    ]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("int")


def cents(amount="transaction_amount") -> Column:
    """Money as exact integer cents (half-up from the stored double)."""
    return _col(amount).cast("decimal(20,2)").__mul__(100).cast("long")
