"""Transaction loaders: headed CSV round trip, SQL view, narrowed types."""

import os

import pytest
from pyspark.sql import functions as F

from riskweave.operators import checks
from riskweave.sources import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_round_trip_in_any_column_order(spark, scale, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    stored = tables.raw_transactions(spark, base)
    shuffled = list(reversed(stored.columns))
    path = str(tmp_path / "csv")
    writer = stored.select(*shuffled).write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    # Keep padded text as stored: the writer trims it unless told not to.
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    loaded = tables.read_transactions_csv(spark, path)
    assert loaded.columns == stored.columns
    assert loaded.schema.simpleString() == tables.raw_transactions(spark, base).schema.simpleString().replace(" not null", "")
    # Empty text is read back as null by the CSV reader, so compare with that mapping.
    expect = stored.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in stored.dtypes])
    assert loaded.count() == stored.count()
    assert loaded.exceptAll(expect).count() == 0 and expect.exceptAll(loaded).count() == 0


def test_csv_without_arrival_time_and_bad_value(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    stored = tables.raw_transactions(spark, base).drop("received_at")
    path = str(tmp_path / "old")
    stored.write.option("header", True).csv(path)
    loaded = tables.read_transactions_csv(spark, path)
    assert loaded.where(F.col("received_at").isNotNull()).count() == 0
    # A made-up file whose age field is not a number must fail the load.
    bad = str(tmp_path / "bad")
    stored.limit(1).withColumn("customer_age", F.lit("forty")).write.option("header", True).csv(bad)
    with pytest.raises(Exception):
        tables.read_transactions_csv(spark, bad).collect()
    # A file without the label column is refused before any row is read.
    nolabel = str(tmp_path / "nolabel")
    stored.drop("is_fraud").limit(5).write.option("header", True).csv(nolabel)
    with pytest.raises(ValueError):
        tables.read_transactions_csv(spark, nolabel)


def test_registered_view_matches_dataframe(spark, sf001):
    name = tables.register_transactions(spark, sf001, "txns_view")
    via_sql = spark.sql(f"SELECT is_fraud, count(*) AS n FROM {name} GROUP BY is_fraud")
    direct = tables.transactions(spark, sf001).groupBy("is_fraud").agg(F.count(F.lit(1)).alias("n"))
    assert sorted(via_sql.collect()) == sorted(direct.collect())


def test_narrow_types(spark):
    df = spark.createDataFrame(
        [("2024-01-31", 23, 1, 70, 812, 12.5), ("31/01/2024", 0, 0, 18, 300, None), ("bad", None, None, None, None, 1e10)],
        "transaction_date string, hour_of_day int, is_fraud int, customer_age int, credit_score int, transaction_amount double",
    )
    out = checks.narrow_types(df)
    assert dict(out.dtypes) == {
        "transaction_date": "date", "hour_of_day": "tinyint", "is_fraud": "tinyint",
        "customer_age": "smallint", "credit_score": "smallint", "transaction_amount": "float",
    }
    rows = out.orderBy(F.col("hour_of_day").desc_nulls_last()).collect()
    assert str(rows[0]["transaction_date"]) == "2024-01-31" and str(rows[1]["transaction_date"]) == "2024-01-31"
    assert rows[2]["transaction_date"] is None and rows[2]["customer_age"] is None
    with pytest.raises(Exception):
        checks.narrow_types(spark.createDataFrame([(300,)], "hour_of_day int")).collect()


def test_only_repeated_rows_are_shuffled_to_drop_repeats(spark, tmp_path, monkeypatch):
    rows = [("a", 1), ("b", 2), ("a", 1), ("c", 3), (None, 4), (None, 4)]
    spark.createDataFrame(rows, "transaction_id string, v int").write.parquet(f"{tmp_path}/card_txns.parquet")
    found = tables.unique_transactions(spark, str(tmp_path))
    assert sorted(map(str, found.collect())) == sorted(map(str, tables.transactions(spark, str(tmp_path)).collect()))
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(tables, "REPEATED_KEYS", 0)
    assert tables.unique_transactions(spark, str(tmp_path)).count() == 4
