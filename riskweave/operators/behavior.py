"""What a customer did before each transaction: volume, velocity, amounts and habits.

A customer's history is summed up by day.  A transaction then adds two parts: the totals of all earlier
days, and a window over the same day.  So no task ever holds more than one day of one customer, however
much of the table a single account makes up, and a customer's running totals have one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.functions.columns import cents, norm_text, parse_txn_date
from riskweave.operators import sqltext as q
from riskweave.session import store_once
from riskweave.sources.tables import transactions, unique_transactions

DAY = 86400
HOUR = 3600


def event_second(date="transaction_date", time="transaction_time") -> Column:
    """Seconds since 1970 (UTC) of a date and an H:mm, HH:mm or HH:mm:ss time; null if either can't be read."""
    time = F.col(time)
    part = lambda i: F.regexp_extract(time, r"^(\d{1,2}):(\d{2})(?::(\d{2}))?$", i)
    number = lambda i: F.coalesce(part(i).try_cast("int"), F.lit(0))
    readable = time.rlike(r"^(\d{1,2}:\d{2}|\d{2}:\d{2}:\d{2})$") & (number(1) < 24) & (number(2) < 60) & (number(3) < 60)
    return F.when(readable, F.unix_date(parse_txn_date(date)).cast("long") * DAY + number(1) * HOUR + number(2) * 60 + number(3))


def _earlier_days(rows: DataFrame, by: list[str], **totals: Column) -> DataFrame:
    """For each group and day the totals of all days before it; ``by`` starts with the customer."""
    days = rows.groupBy(*by, "day").agg(*(total.alias(name) for name, total in totals.items()))
    before = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    running = {name: (F.max if name.startswith("last") else F.sum)(name).over(before) for name in totals}
    return days.select(*by, "day", *(value.alias(f"{name}_before") for name, value in running.items()))


def behavior_features(txns: DataFrame) -> DataFrame:
    """Every transaction with its customer's history at that moment (strictly earlier event times only).

    A transaction without a readable date and time is in no history and has only its ids; one without
    a customer has no history.
    """
    amount = F.col("transaction_amount").cast("double")
    rows = txns.select(
        "transaction_id",
        "customer_id",
        F.coalesce("customer_id", "transaction_id").alias("who"),
        event_second().alias("at"),
        F.when(~F.isnan(amount), amount).alias("amount"),
        F.coalesce(norm_text("merchant_category"), F.lit("")).alias("merchant"),
    )
    # read five times below
    rows = store_once(rows, "events").withColumn("day", F.floor(F.col("at") / DAY)).withColumn("hour", F.floor(F.pmod("at", F.lit(DAY)) / HOUR))
    dated = rows.where(F.col("at").isNotNull())

    # the last hour of a day is also read by the next day, whose first hour looks back on it
    near = F.when(F.col("hour") == 23, F.array("day", F.col("day") + 1)).otherwise(F.array("day"))
    seen = dated.withColumn("own_day", F.col("day")).withColumn("day", F.explode(near)).repartition("who", "day")
    own = F.col("own_day") == F.col("day")
    today = lambda *by: Window.partitionBy("who", "day", *by).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last_hour = Window.partitionBy("who", "day").orderBy("at").rangeBetween(-HOUR, -1)
    seen = seen.withColumns(
        {
            "n": F.count_if(own).over(today()),
            "amounts": F.sum(F.when(own, F.col("amount"))).over(today()),
            "n_amounts": F.count(F.when(own, F.col("amount"))).over(today()),
            "last": F.max(F.when(own, F.col("at"))).over(today()),
            "txns_last_hour": F.count("at").over(last_hour),
            "merchants": F.count_if(own).over(today("merchant")),
            "hours": F.count_if(own).over(today("hour")),
        }
    ).where(own)

    customer = ["who"]
    totals = _earlier_days(dated, customer, n=F.count("at"), amounts=F.sum("amount"), n_amounts=F.count("amount"), last=F.max("at"))
    merchants = _earlier_days(dated, [*customer, "merchant"], merchants=F.count("at"))
    hours = _earlier_days(dated, [*customer, "hour"], hours=F.count("at"))
    x = seen.join(totals, [*customer, "day"]).join(merchants, [*customer, "merchant", "day"]).join(hours, [*customer, "hour", "day"])
    both = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))
    found = x.select(
        "transaction_id",
        "customer_id",
        F.timestamp_seconds("at").alias("event_time"),
        both("n").alias("prior_txns"),
        "txns_last_hour",
        ((F.col("at") - F.coalesce("last", "last_before")) / HOUR).alias("hours_since_previous"),
        F.try_divide(both("amounts"), both("n_amounts")).alias("mean_prior_amount"),
        F.when(F.col("merchant") != "", both("merchants")).alias("prior_same_merchant"),
        both("hours").alias("prior_same_hour"),
    )
    return found.unionByName(rows.where(F.col("at").isNull()).select("transaction_id", "customer_id"), allowMissingColumns=True)


def customer_behavior_features(spark: SparkSession, base: str) -> DataFrame:
    """Customer baselines and velocity of every transaction, from that customer's earlier transactions."""
    return behavior_features(unique_transactions(spark, base, "transaction_id", "customer_id", "transaction_date", "transaction_time", "transaction_amount", "merchant_category"))


def rapid_sequences(txns: DataFrame, minutes: int = 60) -> DataFrame:
    """Runs of two or more transactions of a customer, each at most ``minutes`` after the one before.

    Rows without a customer or a readable date and time are in no run.  Runs are found day by day: a day needs only the
    customer's last event time and the last start of a run from the days before it.
    """
    rows = txns.select("customer_id", event_second().alias("at"), cents().alias("cents"), norm_text("merchant_category").alias("merchant"), (F.col("is_fraud") == 1).alias("fraud"))
    rows = rows.where("customer_id is not null and at is not null").withColumn("day", F.floor(F.col("at") / DAY)).repartition("customer_id", "day")
    key = ["customer_id", "day"]
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*key).agg(F.max("at").alias("end")).select(*key, F.max("end").over(earlier).alias("end_before"))
    today = Window.partitionBy(*key).orderBy("at")
    gap = F.col("at") - F.coalesce(F.lag("at").over(today), "end_before")
    opened = rows.join(ends, key).withColumn("start", F.when(gap.isNull() | (gap > 60 * minutes), F.col("at")))
    opened = opened.withColumn("start", F.max("start").over(today))
    starts = opened.groupBy(*key).agg(F.max("start").alias("start")).select(*key, F.max("start").over(earlier).alias("start_before"))
    runs = opened.join(starts, key).groupBy("customer_id", F.coalesce("start", "start_before").alias("start")).agg(
        F.max("at").alias("end"),
        F.count("at").alias("transactions"),
        (F.coalesce(F.sum("cents"), F.lit(0)) / 100.0).cast("double").alias("total_amount"),
        F.count_distinct("merchant").alias("merchants"),
        F.count_if("fraud").alias("fraud_cases"),
    )
    times = (F.timestamp_seconds("start").alias("started_at"), F.timestamp_seconds("end").alias("ended_at"))
    return runs.where("transactions > 1").select("customer_id", *times, "transactions", "total_amount", "merchants", "fraud_cases")


def rapid_transaction_sequences(spark: SparkSession, base: str, minutes: int = 60) -> DataFrame:
    """Each customer's runs of transactions in quick succession, as cases for account review."""
    return rapid_sequences(transactions(spark, base), minutes)


_EVENTS_SQL = f"""{q.UNIQUE_TXNS},
p AS (SELECT *, coalesce(try_strptime(transaction_date, '%Y-%m-%d'), try_strptime(transaction_date, '%d/%m/%Y')) AS d,
             coalesce(try_strptime(transaction_time, '%H:%M:%S'), try_strptime(transaction_time, '%H:%M')) AS c FROM t)"""

CUSTOMER_BEHAVIOR_FEATURES_SQL = f"""WITH {_EVENTS_SQL},
e AS (SELECT transaction_id, customer_id, d + (c - date_trunc('day', c)) AS at, {q.norm("merchant_category")} AS m,
             CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount END AS amount FROM p)
SELECT a.transaction_id, a.customer_id, a.at AS event_time,
       CASE WHEN a.at IS NOT NULL THEN count(b.at) END AS prior_txns,
       CASE WHEN a.at IS NOT NULL THEN count(b.at) FILTER (WHERE b.at >= a.at - INTERVAL 1 HOUR) END AS txns_last_hour,
       (epoch(a.at) - epoch(max(b.at))) / 3600 AS hours_since_previous, avg(b.amount) AS mean_prior_amount,
       CASE WHEN a.at IS NOT NULL AND a.m IS NOT NULL THEN count(b.at) FILTER (WHERE b.m = a.m) END AS prior_same_merchant,
       CASE WHEN a.at IS NOT NULL THEN count(b.at) FILTER (WHERE hour(b.at) = hour(a.at)) END AS prior_same_hour
FROM e a LEFT JOIN e b ON a.customer_id = b.customer_id AND b.at < a.at GROUP BY a.transaction_id, a.customer_id, a.at, a.m"""

RAPID_TRANSACTION_SEQUENCES_SQL = f"""WITH {_EVENTS_SQL},
e AS (SELECT customer_id, d + (c - date_trunc('day', c)) AS event_time, {q.norm("merchant_category")} AS m, is_fraud,
             CASE WHEN NOT isnan(transaction_amount) THEN transaction_amount::DECIMAL(18, 2) END AS amount FROM p),
g AS (SELECT *, coalesce(event_time > lag(event_time) OVER w + INTERVAL 1 HOUR, true) AS opens FROM e
      WHERE event_time IS NOT NULL AND customer_id IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY event_time)),
r AS (SELECT *, max(CASE WHEN opens THEN event_time END) OVER (PARTITION BY customer_id ORDER BY event_time) AS started_at FROM g)
SELECT customer_id, started_at, max(event_time) AS ended_at, count(*) AS transactions, coalesce(sum(amount), 0)::DOUBLE AS total_amount,
       count(DISTINCT m) AS merchants, count(*) FILTER (WHERE is_fraud = 1) AS fraud_cases
FROM r GROUP BY customer_id, started_at HAVING count(*) > 1"""
