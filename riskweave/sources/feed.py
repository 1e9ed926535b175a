"""Late-record feed: parse headed CSV lines, quarantine bad lines, upsert by key.

The feed arrives as raw text lines of headed CSV files.  Parsing is pure
column expressions: a regular expression splits each record into RFC 4180
fields (a record is well formed only when its fields, re-joined with commas,
give back the line), each file's header supplies the field names, and typed
values come from ``try_cast`` / ``try_to_timestamp``.  Headers are joined to
their records on ``file_name`` (one header row per file).

The upsert keeps, per transaction, the candidate with the latest
``received_at``; on a tie a feed record beats a stored row, and among feed
records the greatest (file_name, line_no) wins.  That order is total, so the
merge is a deterministic ``max_by`` in one shuffle on ``transaction_id``: the
same feed applied twice, or applied in any split of batches, gives the same
table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import KEY, TXN_COLUMNS, TXN_FIELDS
from riskweave.functions.columns import parse_txn_date
from riskweave.sources.tables import raw_transactions, read_table

# One CSV field: a quoted field (quotes doubled inside) or a plain field without quotes or commas.
CSV_FIELD = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)(?=,|$)'
RECEIVED_FORMAT = "yyyy-MM-dd HH:mm:ss"

FEED_COLUMNS = ("file_name", "line_no") + TXN_COLUMNS
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")


def split_fields(line: Column) -> Column:
    """Raw (still quoted) fields of one CSV record."""
    return F.regexp_extract_all(line, F.lit(CSV_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip surrounding quotes and undouble inner quotes; an empty field, quoted or not, is null."""
    inner = F.when(field.startswith('"'), F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")).otherwise(field)
    value = F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)
    return F.when(value != "", value)


def parse_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into typed records and a quarantine of invalid lines.

    Returns (records, quarantine).  Blank lines and headers appear in neither.
    Every other line lands in exactly one of them.
    """
    lines = lines.select("file_name", "line_no", "line")
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), lambda f: F.trim(unquote(f))).alias("_header")
    )
    body = lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
    x = body.join(headers, "file_name", "left").withColumn("_raw", split_fields(F.col("line")))
    well_formed = F.array_join(F.col("_raw"), ",") == F.col("line")
    expected = F.array(*[F.lit(c) for c in TXN_COLUMNS])
    header_ok = F.col("_header").isNotNull() & (F.array_size(F.array_except(expected, F.col("_header"))) == 0) & (
        F.array_size(F.col("_header")) == len(TXN_COLUMNS)
    )
    fields = F.map_from_arrays(
        F.when(header_ok, F.col("_header")).otherwise(expected), F.transform(F.col("_raw"), unquote)
    )
    x = x.withColumn("_fields", F.when(header_ok & well_formed & (F.array_size("_raw") == len(TXN_COLUMNS)), fields))
    values = {name: F.col("_fields")[name] for name, _ in TXN_FIELDS}
    typed = {}
    for name, dtype in TXN_FIELDS:
        if name == "transaction_date":
            typed[name] = values[name]
        elif name == "received_at":
            typed[name] = F.try_to_timestamp(values[name], F.lit(RECEIVED_FORMAT))
        elif dtype.simpleString() == "string":
            typed[name] = values[name]
        else:
            typed[name] = values[name].try_cast(dtype)
    x = x.withColumns({f"_t_{n}": c for n, c in typed.items()})
    bad_number = [
        F.when(values[n].isNotNull() & F.col(f"_t_{n}").isNull(), F.lit(f"unparseable {n}"))
        for n, t in TXN_FIELDS
        if t.simpleString() in ("int", "double")
    ]
    reason = (
        F.when(~header_ok, F.lit("missing or bad header"))
        .when(~well_formed, F.lit("malformed quoting"))
        .when(F.array_size("_raw") != len(TXN_COLUMNS), F.concat(F.lit("expected 27 fields, found "), F.array_size("_raw").cast("string")))
        .when(F.col("_t_transaction_id").isNull() | (F.trim(F.col("_t_transaction_id")) == ""), F.lit("empty transaction_id"))
        .otherwise(F.coalesce(*bad_number, F.lit(None).cast("string")))
    )
    reason = F.coalesce(
        reason,
        F.when(parse_txn_date(F.col("_t_transaction_date")).isNull(), F.lit("bad transaction_date")),
        F.when(F.col("_t_received_at").isNull(), F.lit("bad received_at")),
    )
    x = x.withColumn("_reason", reason)
    # Pass the parsed row through a generator before filtering: a filter is not
    # pushed below it, so the split, map and casts are computed once per line
    # instead of being inlined into the filter condition many times over.
    keep = ["file_name", "line_no", "line", "_reason", *[f"_t_{n}" for n in TXN_COLUMNS]]
    x = x.select(F.inline(F.array(F.struct(*keep))))
    records = x.where(F.col("_reason").isNull()).select("file_name", "line_no", *[F.col(f"_t_{n}").alias(n) for n in TXN_COLUMNS])
    quarantine = x.where(F.col("_reason").isNotNull()).select("file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return records, quarantine


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "txn_feed_lines")


def ingest_feed_files(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of every valid feed line, columns bound by each file's header."""
    return parse_feed_lines(feed_lines(spark, base))[0]


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Invalid feed lines with the reason each was set aside."""
    return parse_feed_lines(feed_lines(spark, base))[1]


def merge_candidates(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Keep the winning candidate per transaction_id (latest received_at, feed over stored, then file order)."""
    s = stored.select(*TXN_COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_line"))
    r = records.select(*TXN_COLUMNS, F.lit(1).alias("_src"), F.col("file_name").alias("_file"), F.col("line_no").cast("long").alias("_line"))
    both = s.unionByName(r)
    order = F.struct("received_at", "_src", "_file", "_line")
    best = both.groupBy(KEY).agg(F.max_by(F.struct(*[c for c in TXN_COLUMNS if c != KEY]), order).alias("_w"))
    return best.select(KEY, *[F.col(f"_w.{c}").alias(c) for c in TXN_COLUMNS if c != KEY]).select(*TXN_COLUMNS)


def upsert_feed_into_transactions(spark: SparkSession, base: str) -> DataFrame:
    """The transaction table after applying every valid feed record by transaction_id."""
    return merge_candidates(raw_transactions(spark, base), ingest_feed_files(spark, base))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def publish_table(df: DataFrame, table_root: str, check: Callable[[DataFrame], None] | None = None) -> str:
    """Write a new version of a table, then commit it with a marker file.

    ``check`` sees the written version first; if it raises, the version is never committed.

    The version folder is complete before its marker is created, and creating
    one file is atomic on every Hadoop file system, so readers see the old or
    the new table, never a mix.  A job that stops midway leaves the previous
    version current and can simply be run again.
    """
    spark = df.sparkSession
    stamp = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSS")).first()[0]
    version = f"v-{stamp}-{uuid.uuid4().hex[:12]}"
    path = f"{table_root.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(path)
    if check:
        check(spark.read.parquet(path))
    fs, marker = _fs(spark, f"{table_root.rstrip('/')}/_commits/{version}")
    fs.create(marker, False).close()
    return path


def current_version(spark: SparkSession, table_root: str) -> str | None:
    fs, commits = _fs(spark, f"{table_root.rstrip('/')}/_commits")
    if not fs.exists(commits):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(commits))
    return names[-1] if names else None


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The most recently committed version of a published table."""
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_root}")
    return spark.read.parquet(f"{table_root.rstrip('/')}/{version}")


def run_upsert_job(spark: SparkSession, base: str, table_root: str, quarantine_path: str) -> DataFrame:
    """Parse, quarantine, merge and atomically publish the updated transaction table."""
    records, quarantine = parse_feed_lines(feed_lines(spark, base))
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    stored = current_table(spark, table_root) if current_version(spark, table_root) else raw_transactions(spark, base)
    publish_table(merge_candidates(stored, records), table_root)
    return current_table(spark, table_root)
