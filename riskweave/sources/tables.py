"""Table loaders.

Every query starts from the stored tables.  ``card_txns`` may hold exact
repeat rows; a repeated ``transaction_id`` always repeats the whole row, so a
de-duplication on the key alone is exact.  It is one hash shuffle on a unique
key (no skew); Catalyst prunes the columns a report does not use before that
shuffle, so a two-column report only moves two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import KEY, TEXT_KEY_COLUMNS, TXN_COLUMNS, TXN_FIELDS
from riskweave.functions.columns import norm_text, parse_txn_date
from riskweave.session import store_once


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored Parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(base, name))


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load headed transaction CSV files into the stored schema.

    Every field is read as text and cast by column name, so the files may
    hold the columns in any order.  A column the files lack (the arrival
    time, in exports made before it existed) comes back as null; a value that
    does not fit its type fails the job instead of turning into null.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("enforceSchema", False).csv(path)
    present = set(raw.columns)
    missing = [n for n, _ in TXN_FIELDS[:-1] if n not in present]
    if missing:
        raise ValueError(f"transaction CSV lacks columns: {missing}")
    return raw.select(*[(F.col(f"`{n}`") if n in present else F.lit(None)).cast(t).alias(n) for n, t in TXN_FIELDS])


def register_transactions(spark: SparkSession, base: str, name: str = "card_txns") -> str:
    """Expose the de-duplicated transaction table to ``spark.sql`` under ``name``."""
    transactions(spark, base).createOrReplaceTempView(name)
    return name


def raw_transactions(spark: SparkSession, base: str) -> DataFrame:
    """``card_txns`` as stored, repeats included."""
    return read_table(spark, base, "card_txns")


def unique_by_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key; valid because repeated keys are exact copies."""
    return df.dropDuplicates([key])


#: Up to so many repeated keys are sent to every task.
REPEATED_KEYS = 1_000_000


def few_repeats_dropped(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key, like ``unique_by_key``, for tables in which few keys repeat: all other rows stay where they are.

    Keys are compared by their hashes, which are quicker to shuffle and look up than texts; rows that share one are then
    told apart by the key itself.  Those rows are stored at once.  ``df`` is read three times, so pass stored rows.
    """
    hashed = F.xxhash64(key)
    repeated = store_once(df.groupBy(hashed.alias("_hash")).count().where("count > 1").select("_hash"), "repeated")
    if repeated.count() > REPEATED_KEYS:
        return unique_by_key(df, key)
    same, repeated = hashed == F.col("_hash"), F.broadcast(repeated)
    return df.join(repeated, same, "left_anti").unionByName(store_once(unique_by_key(df.join(repeated, same, "left_semi"), key), "repeats"))


# Marker file of a table folder whose ``card_txns`` is already one row per transaction.
UNIQUE_MARKER = "_UNIQUE_BY_TRANSACTION_ID"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def table_state(spark: SparkSession, base: str, name: str) -> tuple[str, int, int]:
    """Path, size and time of the last change of a stored table: different once its files are."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(path), fs.getContentSummary(path).getLength(), fs.getFileStatus(path).getModificationTime()


def transactions(spark: SparkSession, base: str) -> DataFrame:
    """``card_txns`` with each transaction once (snapshots written by ``write_unique_snapshot`` are read as is)."""
    raw = raw_transactions(spark, base)
    if _exists(spark, f"{base.rstrip('/')}/{UNIQUE_MARKER}"):
        return raw
    return unique_by_key(raw)


def unique_transactions(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """``transactions`` (or some columns of them) for jobs over whole rows, which are not shuffled to find the repeats."""
    rows = raw_transactions(spark, base).select(*columns or "*")
    return rows if _exists(spark, f"{base.rstrip('/')}/{UNIQUE_MARKER}") else few_repeats_dropped(rows)


def write_unique_snapshot(spark: SparkSession, base: str, out: str) -> str:
    """Write ``card_txns`` once per transaction into ``out`` and mark the folder, for jobs running many reports."""
    unique_transactions(spark, base).write.mode("overwrite").parquet(table_path(out, "card_txns"))
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{out.rstrip('/')}/{UNIQUE_MARKER}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
    return out


def standardize(df: DataFrame) -> DataFrame:
    """Analysis-ready rows: one per transaction, parsed date, normalized text.

    The date is read from ``yyyy-MM-dd`` or ``dd/MM/yyyy`` (other text gives
    null); the five text keys are trimmed and lower-cased with empty results
    as null.  Other columns are copied unchanged.  Applying it twice changes
    nothing, because both steps are idempotent on their own output.
    """
    date_col = df["transaction_date"]
    if dict(df.dtypes)["transaction_date"] == "date":
        parsed = date_col
    else:
        parsed = parse_txn_date(date_col)
    out = unique_by_key(df).withColumns(
        {"transaction_date": parsed, **{c: norm_text(c) for c in TEXT_KEY_COLUMNS}}
    )
    return out.select(*TXN_COLUMNS)


def standardized_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The standardized transaction table computed from ``card_txns``."""
    return standardize(raw_transactions(spark, base))


def write_standardized(spark: SparkSession, base: str, out_path: str) -> DataFrame:
    """Write the standardized table as Parquet and return it read back."""
    standardized_transactions(spark, base).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def labels(spark: SparkSession, base: str) -> DataFrame:
    """(transaction_id, is_fraud), each transaction once."""
    return raw_transactions(spark, base).select(KEY, "is_fraud").dropDuplicates([KEY])


def with_text_keys(df: DataFrame, cols) -> DataFrame:
    """Normalize the named text columns in place."""
    return df.withColumns({c: norm_text(c) for c in cols})




# Reference SQL (DuckDB) of the standardized table.
STANDARDIZE_TRANSACTIONS_SQL = """SELECT transaction_id, customer_id,
  coalesce(CASE WHEN regexp_full_match(transaction_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(transaction_date, '%Y-%m-%d') END,
           CASE WHEN regexp_full_match(transaction_date, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(transaction_date, '%d/%m/%Y') END)::DATE AS transaction_date,
  transaction_time, hour_of_day, is_weekend, is_night_transaction,
  nullif(lower(trim(country)), '') AS country, nullif(lower(trim(city)), '') AS city,
  nullif(lower(trim(merchant_category)), '') AS merchant_category, nullif(lower(trim(payment_method)), '') AS payment_method,
  nullif(lower(trim(device_type)), '') AS device_type, customer_age, credit_score, account_age_years, account_balance,
  transaction_amount, num_prev_transactions, transaction_freq_monthly, distance_from_home_km, time_since_last_txn_hrs,
  is_international, failed_attempts, pin_changed_recently, is_fraud, fraud_type, received_at
FROM (SELECT DISTINCT * FROM card_txns)"""
