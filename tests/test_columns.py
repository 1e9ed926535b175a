"""Exact rounding of very large counts, early stopping and CSV fields."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from riskweave.functions.columns import half_up, norm_text, product
from riskweave.ml.models import stop_early
from riskweave.sources.feed import split_fields, unquote


def rounded(num: int, den: int, places: int = 2) -> float:
    with localcontext(prec=80):
        return float((Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))


def test_half_up_is_exact_at_any_table_size(spark):
    rows = [(10**k + 7 * i, 3 * 10**k + i, 10 ** (k - 1) + 13 * i, 2 * 10**k + 1) for k in (3, 9, 12) for i in range(60)] + [(1, 1, 8, 25)]
    df = spark.createDataFrame(rows, "a long, b long, c long, d long")
    found = df.select("*", half_up(product("a", "b"), product("c", "d")).alias("lift"), half_up("c", "d", 4).alias("share"), half_up("a", F.lit(0)).alias("none")).collect()
    for r in found:
        assert r.lift == rounded(r.a * r.b, r.c * r.d) and r.share == rounded(r.c, r.d, 4) and r.none is None


def test_norm_text_trims_any_white_space(spark):
    df = spark.createDataFrame([("\t Crypto \r\n",), (" \n",), (None,)], "t string")
    assert [r[0] for r in df.select(norm_text("t")).collect()] == ["crypto", None, None]


def test_training_stops_at_the_first_gap():
    """A made-up score history with a late second peak."""
    history = [(i, 0.1 + i / 100) for i in range(13)] + [(i, 0.15) for i in range(13, 59)] + [(59, 0.9)]
    assert stop_early(history, 30) == (12, 0.1 + 12 / 100, 42)
    assert stop_early(history, 60) == (59, 0.9, 59)


def test_long_and_empty_quoted_fields(spark):
    """Made-up CSV lines."""
    long = "x, ""y" * 25_000
    line = 'a,"' + long.replace('"', '""') + '","",,"say ""hi"""'
    found = spark.createDataFrame([(line,)], "line string").select(F.transform(split_fields(F.col("line")), unquote)).first()[0]
    assert found == ["a", long, None, None, 'say "hi"']
