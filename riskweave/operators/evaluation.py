"""Model evaluation and review policy over the scored-transaction table.

Threshold metrics come from one conditional aggregate per model.  Ranking
metrics (ROC and PR areas, PR curve, best F1) come from per-model counts at
each distinct score, accumulated with the bucketed running sums of
``ranking.cumulative_counts``; queue metrics (top-k capture and lift) count
ids by range in the tie group at a cut.  At most one row per cut is collected
to the Spark driver and no window spans a whole model's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.config import DECISION_THRESHOLDS, PRODUCTION_MODEL_ID, REVIEW_SCENARIOS, TIER_1, TIER_2, TIER_3, TIER_EDGES
from riskweave.functions.columns import cents, half_up, norm_text, pct_half_up, risk_score
from riskweave.operators import sqltext
from riskweave.operators.ranking import cumulative_counts, exact_quantiles_long, floor_rate, quantile_columns, rank_rows, top_k_capture
from riskweave.operators.rules import capture_and_lift, queue_capture
from riskweave.session import store_once
from riskweave.sources.scores import SCORED_SQL, latest_scores, scored_transactions
from riskweave.sources.tables import read_table, transactions

INF = float("inf")

#: Features by whose levels a model's results are reported.
REVIEW_SEGMENTS = ("country", "merchant_category", "payment_method", "device_type")


def _fraud() -> Column:
    return F.col("is_fraud") == 1


def confusion_counts(scored: DataFrame, threshold: float = 0.5, group=("Model",)) -> DataFrame:
    """TN, FP, FN, TP per model for ``score >= threshold``."""
    flag = F.col("fraud_probability") >= threshold
    return scored.groupBy(*group).agg(
        F.count_if(~flag & ~_fraud()).alias("TN"),
        F.count_if(flag & ~_fraud()).alias("FP"),
        F.count_if(~flag & _fraud()).alias("FN"),
        F.count_if(flag & _fraud()).alias("TP"),
    )


def fp_per_tp(fp: Column, tp: Column) -> Column:
    """False positives per true positive, 1 place; +Infinity when nothing is caught."""
    return F.when(tp == 0, F.lit(INF)).otherwise(half_up(fp, tp, 1))


def confusion_matrix(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts of each model on the test set at a score threshold."""
    c = confusion_counts(scored_transactions(spark, base), threshold)
    return c.select(
        "Model", "TN", "FP", "FN", "TP",
        F.try_divide(F.col("FN") * 100.0, (F.col("FN") + F.col("TP")).cast("double")).alias("pct_fraud_missed"),
        fp_per_tp(F.col("FP"), F.col("TP")).alias("FP_per_TP"),
    ).orderBy("Model")


def score_counts(scored: DataFrame, group=("Model",)) -> DataFrame:
    """Rows and positives at each distinct score, with running sums from the top score down."""
    g = list(group)
    counts = scored.groupBy(*g, "fraud_probability").agg(F.count(F.lit(1)).alias("n"), F.count_if(_fraud()).alias("p"))
    return cumulative_counts(counts, g, "fraud_probability", ["n", "p"], descending=True)


def ranking_areas(scored: DataFrame, group=("Model",)) -> DataFrame:
    """ROC area (ties count half) and average precision per group."""
    g = list(group)
    cum = score_counts(scored, g)
    a = cum.groupBy(*g).agg(
        F.sum("n").alias("N"),
        F.sum("p").alias("P"),
        F.sum((F.col("n") - F.col("p")) * (F.col("p_before") + F.col("p") / 2.0)).alias("_roc"),
        F.sum(F.col("p") * (F.col("p_upto") / F.col("n_upto"))).alias("_ap"),
    )
    neg = (F.col("N") - F.col("P")).cast("double")
    return a.select(
        *g,
        "N",
        "P",
        F.try_divide(F.col("_roc"), F.col("P").cast("double") * neg).alias("AUC_ROC"),
        F.try_divide(F.col("_ap"), F.col("P").cast("double")).alias("AUC_PR"),
    )


def precision_recall_f1(c: DataFrame) -> list[Column]:
    tp, fp, fn = F.col("TP").cast("double"), F.col("FP").cast("double"), F.col("FN").cast("double")
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    recall = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * precision * recall, precision + recall), F.lit(0.0))
    return [precision.alias("Precision"), recall.alias("Recall"), f1.alias("F1")]


def evaluate_models(scored: DataFrame, rate: float = 0.10, threshold: float = 0.5, group=("Model",)) -> DataFrame:
    """Precision, recall, F1, ROC and PR areas and top-rate capture and lift per model."""
    g = list(group)
    c = confusion_counts(scored, threshold, g)
    areas = ranking_areas(scored, g)
    queue = queue_capture(scored, "fraud_probability", rate, g)
    x = c.join(areas, g).join(queue.drop("N", "P"), g)
    return x.select(
        *g, *precision_recall_f1(x), "AUC_ROC", "AUC_PR", *capture_and_lift(x), fp_per_tp(F.col("FP"), F.col("TP")).alias("FP_per_TP")
    )


def rules_baseline(spark: SparkSession, base: str, scored: DataFrame, rate: float = 0.10) -> DataFrame:
    """Capture and lift of the compound-rule queue over the scored transactions."""
    ids = scored.select("transaction_id").distinct()
    rows = transactions(spark, base).join(ids, "transaction_id").select("transaction_id", "is_fraud", risk_score().alias("risk_score"))
    c = queue_capture(store_once(rows, "rule-scores"), "risk_score", rate)
    return c.select(F.lit("Rules").alias("Model"), *capture_and_lift(c))


def final_model_evaluation(spark: SparkSession, base: str, rate: float = 0.10) -> DataFrame:
    """Every deployed model on the test set beside the rule baseline."""
    scored = store_once(scored_transactions(spark, base, "test"), "scored")
    models = evaluate_models(scored, rate)
    return models.unionByName(rules_baseline(spark, base, scored, rate), allowMissingColumns=True).select(
        "Model", "Precision", "Recall", "F1", "AUC_ROC", "AUC_PR", "Lift_10pct", "Fraud_10pct", "FP_per_TP"
    ).orderBy("Model")


def review_queue(scored: DataFrame, escalate: float = 0.60, capacity: float = 0.27) -> DataFrame:
    """Positions of the rows (transaction_id, fraud_probability, risk_score, is_fraud) that get reviewed.

    Scores from ``escalate`` on come first, highest first, and all of them are queued.  Up to the share
    ``capacity`` of all rows, those with the highest risk_score follow.  Ties go by transaction_id.
    """
    by_model = F.col("fraud_probability") >= escalate
    rows = scored.withColumn("queue_source", F.when(by_model, "model").otherwise("rules"))
    worth = F.when(by_model, F.col("fraud_probability")).otherwise(F.col("risk_score").cast("double"))
    ranked = rank_rows(rows, [], [F.asc("queue_source"), worth.desc(), F.asc("transaction_id")], "queue_position")
    places = ranked.agg(floor_rate(F.count(F.lit(1)), capacity)).first()[0]
    queued = ranked.where((F.col("queue_source") == "model") | (F.col("queue_position") <= places))
    return queued.select("transaction_id", F.col("queue_position").cast("long"), "queue_source", "fraud_probability", "risk_score", "is_fraud")


def combined_review_queue(spark: SparkSession, base: str, escalate: float = 0.60, capacity: float = 0.27, model_id: int = PRODUCTION_MODEL_ID) -> DataFrame:
    """The review queue of the test set: the production model's top tier, then the highest rule scores."""
    scored = scored_transactions(spark, base, "test", [model_id]).select("transaction_id", "fraud_probability", "is_fraud")
    rules = transactions(spark, base).select("transaction_id", risk_score().alias("risk_score"))
    return review_queue(scored.join(rules, "transaction_id"), escalate, capacity)


def queue_summary(queue: DataFrame) -> DataFrame:
    """Rows, fraud caught and precision of each source of a review queue."""
    return queue.groupBy("queue_source").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(_fraud()).alias("fraud_caught"), F.avg(_fraud().cast("double")).alias("precision")
    )


def reevaluate(scored: DataFrame, updated: DataFrame, rate: float = 0.10, tol: float = 0.01) -> DataFrame:
    """Average precision and top-rate capture of each model under the labels it had and those in ``updated``.

    ``updated`` is a transaction table; a transaction without a label there keeps its old one.
    """
    labels = updated.select("transaction_id", F.col("is_fraud").alias("_new"))
    both = scored.join(labels, "transaction_id", "left").withColumn("_new", F.coalesce("_new", "is_fraud"))
    states = F.array(*(F.struct(F.lit(s).alias("state"), F.col(c).alias("is_fraud")) for s, c in (("before", "is_fraud"), ("after", "_new"))))
    changed = (~F.col("is_fraud").eqNullSafe(F.col("_new"))).alias("changed")
    rows = both.select("Model", "transaction_id", "fraud_probability", changed, F.inline(states))
    g = ["Model", "state"]
    counts = rows.groupBy(*g).agg(F.count_if("changed").alias("changed"))
    captured = queue_capture(rows, "fraud_probability", rate, g)
    per = ranking_areas(rows, g).join(counts, g).join(captured.select(*g, F.try_divide(F.col("fraud_caught") * 100.0, F.col("P").cast("double")).alias("captured")), g)
    value = lambda name, state: F.max(F.when(F.col("state") == state, F.col(name)))
    wide = {"fraud": "P", "auc_pr": "AUC_PR", "fraud_10pct": "captured"}
    out = per.groupBy("Model").agg(
        F.max("N").alias("transactions"),
        F.max("changed").alias("changed_labels"),
        *(value(column, state).alias(f"{name}_{state}") for name, column in wide.items() for state in ("before", "after")),
    )
    return out.withColumn("passed", F.abs(F.col("auc_pr_after") - F.col("auc_pr_before")) <= tol)


def threshold_table(scored: DataFrame, thresholds=DECISION_THRESHOLDS, group=("Model",)) -> DataFrame:
    """Flagged, caught and cost at each threshold, one aggregate for all thresholds."""
    g = list(group)
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(_fraud()).alias("_p")]
    for i, t in enumerate(thresholds):
        flag = F.col("fraud_probability") >= t
        aggs += [F.count_if(flag).alias(f"f{i}"), F.count_if(flag & _fraud()).alias(f"c{i}")]
    a = scored.groupBy(*g).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(t)).alias("Threshold"), F.col(f"f{i}").alias("Flagged"), F.col(f"c{i}").alias("Fraud_Caught")) for i, t in enumerate(thresholds)])
    x = a.select(*g, "_n", "_p", F.inline(rows)).where(F.col("Flagged") > 0)
    fp = F.col("Flagged") - F.col("Fraud_Caught")
    return x.select(
        *g,
        "Threshold",
        "Flagged",
        pct_half_up("Flagged", "_n").alias("Pct_Flagged"),
        "Fraud_Caught",
        pct_half_up("Fraud_Caught", "_p").alias("Pct_Fraud"),
        half_up("Fraud_Caught", "Flagged", 4).alias("Precision"),
        half_up(fp, F.col("_n") - F.col("_p"), 4).alias("FP_Rate"),
        half_up(fp, F.greatest(F.col("Fraud_Caught"), F.lit(1)), 1).alias("Legit_per_Fraud"),
    )


def threshold_decision_table(spark: SparkSession, base: str, thresholds=DECISION_THRESHOLDS) -> DataFrame:
    """For each candidate threshold, what each model flags and catches on the test set."""
    return threshold_table(scored_transactions(spark, base, "test"), thresholds).orderBy("Model", "Threshold")


def metric_drift(spark: SparkSession, base: str, tol: float = 0.01, rate: float = 0.10) -> DataFrame:
    """Whether each model's average precision holds from validation to test."""
    scored = store_once(scored_transactions(spark, base, None).where(F.col("eval_set").isin("validation", "test")), "scored")
    g = ["Model", "eval_set"]
    areas = ranking_areas(scored, g)
    queue = queue_capture(scored, "fraud_probability", rate, g)
    per = areas.select(*g, "AUC_PR").join(
        queue.select(*g, F.try_divide(F.col("fraud_caught") * 100.0, F.col("P").cast("double")).alias("fraud_10pct")), g
    )
    wide = per.groupBy("Model").agg(
        F.max(F.when(F.col("eval_set") == "validation", F.col("AUC_PR"))).alias("val_auc_pr"),
        F.max(F.when(F.col("eval_set") == "test", F.col("AUC_PR"))).alias("test_auc_pr"),
        F.max(F.when(F.col("eval_set") == "validation", F.col("fraud_10pct"))).alias("val_fraud_10pct"),
        F.max(F.when(F.col("eval_set") == "test", F.col("fraud_10pct"))).alias("test_fraud_10pct"),
    )
    drift = F.col("test_auc_pr") - F.col("val_auc_pr")
    return wide.select(
        "Model", "val_auc_pr", "test_auc_pr", drift.alias("drift"), (F.abs(drift) <= tol).alias("passed"), "val_fraud_10pct", "test_fraud_10pct"
    ).orderBy("Model")


def pr_points(scored: DataFrame, group=("Model",)) -> DataFrame:
    """Precision and recall of flagging ``score >= t`` at every distinct score t."""
    g = list(group)
    cum = score_counts(scored, g)
    tot = cum.groupBy(*g).agg(F.sum("n").alias("_N"), F.sum("p").alias("_P"))
    return cum.join(F.broadcast(tot), g).select(
        *g,
        F.col("fraud_probability").alias("threshold"),
        (F.col("p_upto") / F.col("n_upto")).alias("precision"),
        F.try_divide(F.col("p_upto").cast("double"), F.col("_P").cast("double")).alias("recall"),
        (F.col("_P") / F.col("_N")).alias("base_rate"),
    )


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision and recall of each model at every distinct test score, plus the end point."""
    pts = pr_points(scored_transactions(spark, base, "test"))
    ends = pts.groupBy("Model").agg(F.first("base_rate").alias("base_rate")).select(
        "Model", F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"), "base_rate"
    )
    return pts.unionByName(ends).orderBy("Model", F.asc_nulls_last("threshold"))


def best_f1_threshold(spark: SparkSession, base: str) -> DataFrame:
    """The threshold maximizing F1 per model; on a tie the lowest threshold wins."""
    pts = pr_points(scored_transactions(spark, base, "test"))
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + 1e-8)
    pts = pts.withColumn("f1", f1)
    best = pts.groupBy("Model").agg(
        F.max_by(F.struct("threshold", "precision", "recall", "f1"), F.struct(F.col("f1"), -F.col("threshold"))).alias("b")
    )
    return best.select("Model", "b.threshold", "b.precision", "b.recall", "b.f1").orderBy("Model")


def lift_curve(spark: SparkSession, base: str, steps: int = 100) -> DataFrame:
    """Capture and lift of each model's queue at every whole-percent size."""
    scored = store_once(scored_transactions(spark, base, "test").select("Model", "transaction_id", "is_fraud", "fraud_probability"), "scored")
    tot = scored.groupBy("Model").agg(F.count(F.lit(1)).alias("N"), F.count_if(_fraud()).alias("P"))
    pcts = scored.sparkSession.range(1, steps + 1).select(F.col("id").cast("int").alias("pct"))
    ks = tot.crossJoin(F.broadcast(pcts)).select(
        "Model", F.col("pct").alias("kid"), ((F.col("N") * F.col("pct") - F.pmod(F.col("N") * F.col("pct"), F.lit(steps))) / steps).cast("long").alias("k")
    )
    caught = top_k_capture(scored, ["Model"], "fraud_probability", "transaction_id", "is_fraud", ks)
    x = caught.join(tot, "Model")
    fc = F.col("positives").cast("double")
    return x.select(
        "Model",
        F.col("kid").cast("int").alias("pct"),
        F.col("k").cast("long").alias("k"),
        F.col("positives").alias("fraud_caught"),
        F.try_divide(fc * 100.0, F.col("P").cast("double")).alias("capture_pct"),
        F.when((F.col("k") > 0) & (F.col("P") > 0), (fc / F.col("k")) / (F.col("P") / F.col("N"))).alias("lift"),
    ).orderBy("Model", "pct")


def segment_results(scored: DataFrame, features=REVIEW_SEGMENTS, threshold: float = 0.5) -> DataFrame:
    """What a model catches, misses and blocks at ``threshold`` in every level of each of ``features``.

    ``scored`` holds fraud_probability, is_fraud, transaction_amount and the features.  Levels are trimmed and
    lower-cased, and null is one of them.  Rows are summed up once for each combination of levels, and
    those sums once for each feature.
    """
    flag = F.col("fraud_probability") >= threshold
    sums = {
        "transactions": F.count(F.lit(1)),
        "fraud_cases": F.count_if(_fraud()),
        "flagged": F.count_if(flag),
        "fraud_caught": F.count_if(flag & _fraud()),
        "_missed": F.coalesce(F.sum(F.when(~flag & _fraud(), cents())), F.lit(0)).cast("long"),
    }
    combined = scored.groupBy(*(norm_text(c).alias(c) for c in features)).agg(*(value.alias(name) for name, value in sums.items()))
    levels = F.inline(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("level")) for c in features)))
    found = combined.select(levels, *sums).groupBy("feature", "level").agg(*(F.sum(name).alias(name) for name in sums))
    legit, blocked = F.col("transactions") - F.col("fraud_cases"), F.col("flagged") - F.col("fraud_caught")
    return found.select(
        "feature",
        "level",
        "transactions",
        "fraud_cases",
        "flagged",
        "fraud_caught",
        F.try_divide(F.col("fraud_caught") * 100.0, F.col("fraud_cases").cast("double")).cast("double").alias("recall_pct"),
        blocked.alias("legit_blocked"),
        F.try_divide(blocked * 100.0, legit.cast("double")).cast("double").alias("legit_blocked_pct"),
        (F.col("_missed") / 100.0).cast("double").alias("missed_loss_usd"),
    )


def model_results_by_segment(spark: SparkSession, base: str, model_id: int = PRODUCTION_MODEL_ID, threshold: float = 0.5) -> DataFrame:
    """Where the production model misses fraud, what that costs, and where it blocks good customers, on the test set."""
    log = read_table(spark, base, "score_log").where((F.col("model_id") == model_id) & (F.col("eval_set") == "test"))
    scores = latest_scores(log).where("fraud_probability is not null").select("transaction_id", "fraud_probability")
    rows = transactions(spark, base).select("transaction_id", "is_fraud", "transaction_amount", *REVIEW_SEGMENTS)
    return segment_results(scores.join(rows, "transaction_id"), threshold=threshold)


def production_scores(spark: SparkSession, base: str, model_id: int = PRODUCTION_MODEL_ID, eval_set: str = "test") -> DataFrame:
    return scored_transactions(spark, base, eval_set, model_ids=[model_id])


def review_scenarios(spark: SparkSession, base: str, scenarios=REVIEW_SCENARIOS, model_id: int = PRODUCTION_MODEL_ID) -> DataFrame:
    """Cost and yield of the review policies of the production model (unrounded)."""
    scored = production_scores(spark, base, model_id)
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(_fraud()).alias("_p")]
    for i, (_, t) in enumerate(scenarios):
        flag = F.col("fraud_probability") >= t
        aggs += [F.count_if(flag).alias(f"f{i}"), F.count_if(flag & _fraud()).alias(f"c{i}")]
    a = scored.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(n).alias("scenario"), F.lit(float(t)).alias("threshold"), F.col(f"f{i}").alias("flagged"), F.col(f"c{i}").alias("fraud_caught")) for i, (n, t) in enumerate(scenarios)]
    )
    x = a.select("_n", "_p", F.inline(rows))
    precision = F.try_divide(F.col("fraud_caught").cast("double"), F.col("flagged").cast("double"))
    return x.select(
        "scenario",
        "threshold",
        "flagged",
        F.try_divide(F.col("flagged") * 100.0, F.col("_n").cast("double")).alias("pct_flagged"),
        "fraud_caught",
        F.try_divide(F.col("fraud_caught") * 100.0, F.col("_p").cast("double")).alias("pct_fraud"),
        precision.alias("precision"),
        (F.col("flagged") - F.col("fraud_caught")).alias("legit_blocked"),
        F.try_divide(precision, F.try_divide(F.col("_p").cast("double"), F.col("_n").cast("double"))).alias("lift"),
    )


def model_vs_rules(spark: SparkSession, base: str, threshold: float = 0.60, rate: float = 0.10, model_id: int = PRODUCTION_MODEL_ID) -> DataFrame:
    """The production model's capture and lift against the rule queue, at its threshold and equal budget."""
    scored = store_once(production_scores(spark, base, model_id).select("transaction_id", "is_fraud", "fraud_probability"), "scored")
    flag = F.col("fraud_probability") >= threshold
    m = scored.agg(
        F.count(F.lit(1)).alias("N"), F.count_if(_fraud()).alias("P"), F.count_if(flag).alias("mf"), F.count_if(flag & _fraud()).alias("mc")
    )
    at_budget = queue_capture(scored, "fraud_probability", rate).select(F.col("fraud_caught").alias("bc"))
    rows = transactions(spark, base).join(scored.select("transaction_id"), "transaction_id").select(
        "transaction_id", "is_fraud", risk_score().alias("risk_score")
    )
    rq = queue_capture(store_once(rows, "rule-scores"), "risk_score", rate).select(F.col("k").alias("rk"), F.col("fraud_caught").alias("rc"))
    x = m.crossJoin(at_budget).crossJoin(rq)
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    base_rate = F.try_divide(P, N)
    model_capture = F.try_divide(F.col("mc") * 100.0, P)
    model_lift = F.try_divide(F.try_divide(F.col("mc").cast("double"), F.col("mf").cast("double")), base_rate)
    rules_capture = F.try_divide(F.col("rc") * 100.0, P)
    rules_lift = F.try_divide(F.try_divide(F.col("rc").cast("double"), F.col("rk").cast("double")), base_rate)
    return x.select(
        model_capture.alias("model_capture_pct"),
        model_lift.alias("model_lift"),
        rules_capture.alias("rules_capture_pct"),
        rules_lift.alias("rules_lift"),
        F.try_divide(F.col("bc") * 100.0, P).alias("model_capture_at_budget_pct"),
        (model_capture - rules_capture).alias("capture_gain_pp"),
        (model_lift - rules_lift).alias("lift_gain"),
    )


SCORE_QUANTILES = {0.01: "p01", 0.05: "p05", 0.10: "p10", 0.25: "p25", 0.50: "p50", 0.75: "p75", 0.90: "p90", 0.95: "p95", 0.99: "p99"}


def score_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Summary of each model's test-score distribution with exact percentiles."""
    scored = scored_transactions(spark, base, "test")
    s = F.col("fraud_probability")
    basic = scored.groupBy("Model").agg(
        F.count(F.lit(1)).alias("n"), F.min(s).alias("min"), F.max(s).alias("max"), F.avg(s).alias("mean"),
        *[F.count_if(s >= t).alias(f"n_ge_{int(round(t * 100)):03d}") for t in (0.30, 0.40, 0.45, 0.50)],
    )
    longdf = scored.select("Model", s.alias("value"))
    qs = quantile_columns(exact_quantiles_long(longdf, ["Model"], list(SCORE_QUANTILES)), ["Model"], SCORE_QUANTILES)
    cols = ["Model", "n", "min", "max", "mean", *SCORE_QUANTILES.values(), "n_ge_030", "n_ge_040", "n_ge_045", "n_ge_050"]
    return basic.join(qs, "Model").select(*cols).orderBy("Model")


def assign_risk_tiers(df: DataFrame, edges=TIER_EDGES, score: str = "fraud_probability", closed: str = "left") -> DataFrame:
    """Add ``risk_tier``.  By default an edge value falls in the higher tier.

    ``closed='right'`` gives right-closed bins over (0, 1]: a score of 0 gets
    no tier and an edge value falls in the lower tier.
    """
    lo, hi = edges
    s = F.col(score)
    if closed == "left":
        tier = F.when(s >= hi, TIER_1).when(s >= lo, TIER_2).otherwise(TIER_3)
    else:
        tier = F.when(s > hi, TIER_1).when(s > lo, TIER_2).when(s > 0, TIER_3)
    return df.withColumn("risk_tier", tier)


def tier_summary(spark: SparkSession, base: str, edges=TIER_EDGES, model_id: int = PRODUCTION_MODEL_ID) -> DataFrame:
    """Rows, fraud and precision in each review tier of the production model."""
    tiers = assign_risk_tiers(production_scores(spark, base, model_id), edges)
    g = tiers.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("row_count"), F.count_if(_fraud()).alias("fraud_caught"))
    tot = g.agg(F.sum("row_count").alias("_n"))
    return g.crossJoin(F.broadcast(tot)).select(
        "risk_tier",
        "row_count",
        (F.col("row_count") * 100.0 / F.col("_n")).alias("share_pct"),
        "fraud_caught",
        (F.col("fraud_caught") / F.col("row_count")).alias("precision"),
        F.try_divide((F.col("row_count") - F.col("fraud_caught")).cast("double"), F.col("fraud_caught").cast("double")).alias("legit_per_fraud"),
    ).orderBy("risk_tier")


def export_risk_tiers(spark: SparkSession, base: str, edges=TIER_EDGES, model_id: int = PRODUCTION_MODEL_ID) -> DataFrame:
    """Review tier of each production-model test score: the score export rows."""
    tiers = assign_risk_tiers(production_scores(spark, base, model_id), edges)
    return tiers.select("transaction_id", "fraud_probability", "is_fraud", "risk_tier")


def check_scores(spark: SparkSession, base: str) -> DataFrame:
    """Validate the score log as stored: one score per transaction and model, all in [0, 1]."""
    log = read_table(spark, base, "score_log")
    s = F.col("fraud_probability")
    bad = s.isNotNull() & (F.isnan(s) | (s < 0) | (s > 1))
    valid = s.isNotNull() & ~F.isnan(s) & (s >= 0) & (s <= 1)
    a = log.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        F.count_if(s.isNull()).alias("null_scores"),
        F.count_if(bad).alias("out_of_range"),
        F.min(F.when(valid, s)).alias("min_score"),
        F.max(F.when(valid, s)).alias("max_score"),
    )
    passed = (F.col("rows") == F.col("distinct_transactions")) & (F.col("null_scores") == 0) & (F.col("out_of_range") == 0)
    return a.withColumn("passed", passed).orderBy("model_id")


def check_score_parity(spark: SparkSession, base: str, tol: float = 1e-6) -> DataFrame:
    """Re-scoring a transaction with the same model must reproduce its score."""
    log = read_table(spark, base, "score_log")
    all_models = log.select("model_id").distinct()
    valid = log.where(F.col("fraud_probability").isNotNull())
    pairs = valid.groupBy("transaction_id", "model_id").agg(
        F.count_distinct("scored_at").alias("_k"),
        F.max_by("fraud_probability", "scored_at").alias("_last"),
        F.min_by("fraud_probability", "scored_at").alias("_first"),
    )
    re = pairs.where(F.col("_k") >= 2).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rescored_transactions"), F.max(F.abs(F.col("_last") - F.col("_first"))).alias("max_abs_diff")
    )
    out = all_models.join(re, "model_id", "left").select(
        "model_id", F.coalesce(F.col("rescored_transactions"), F.lit(0)).cast("long").alias("rescored_transactions"), "max_abs_diff"
    )
    return out.withColumn("passed", F.col("max_abs_diff").isNull() | (F.col("max_abs_diff") <= tol)).orderBy("model_id")


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_TEST = "WITH " + SCORED_SQL + ", s AS (SELECT * FROM sc WHERE eval_set = 'test')"


def _pct_sql(num: str, den: str, places: int) -> str:
    f = 10**places
    return f"CASE WHEN ({den}) > 0 THEN ((({num}) * {200 * f} + ({den})) // (2 * ({den}))) / {f}.0 END"


CONFUSION_MATRIX_SQL = f"""{_TEST},
c AS (SELECT Model, count(*) FILTER (WHERE fraud_probability < 0.5 AND is_fraud = 0) AS TN,
             count(*) FILTER (WHERE fraud_probability >= 0.5 AND is_fraud = 0) AS FP,
             count(*) FILTER (WHERE fraud_probability < 0.5 AND is_fraud = 1) AS FN,
             count(*) FILTER (WHERE fraud_probability >= 0.5 AND is_fraud = 1) AS TP FROM s GROUP BY 1)
SELECT Model, TN, FP, FN, TP, CASE WHEN FN + TP > 0 THEN FN * 100.0 / (FN + TP) END AS pct_fraud_missed,
       CASE WHEN TP = 0 THEN 'Infinity'::DOUBLE ELSE ((FP * 20 + TP) // (2 * TP)) / 10.0 END AS FP_per_TP FROM c"""

_THRESHOLDS_SQL = ", ".join(f"({t})" for t in DECISION_THRESHOLDS)

THRESHOLD_DECISION_TABLE_SQL = f"""{_TEST},
th AS (SELECT col0::DOUBLE AS t FROM (VALUES {_THRESHOLDS_SQL})),
tot AS (SELECT Model, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM s GROUP BY 1),
a AS (SELECT s.Model, th.t, count(*) AS f, count(*) FILTER (WHERE is_fraud = 1) AS c
      FROM s JOIN th ON s.fraud_probability >= th.t GROUP BY 1, 2)
SELECT a.Model, t AS Threshold, f AS Flagged, {_pct_sql('f', 'n', 2)} AS Pct_Flagged, c AS Fraud_Caught,
       {_pct_sql('c', 'p', 2)} AS Pct_Fraud, ((c * 20000 + f) // (2 * f)) / 10000.0 AS Precision,
       CASE WHEN n - p > 0 THEN (((f - c) * 20000 + (n - p)) // (2 * (n - p))) / 10000.0 END AS FP_Rate,
       (((f - c) * 20 + greatest(c, 1)) // (2 * greatest(c, 1))) / 10.0 AS Legit_per_Fraud
FROM a JOIN tot USING (Model)"""

_CURVE_SQL = """g AS (SELECT Model, fraud_probability AS t, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM s GROUP BY 1, 2),
cum AS (SELECT *, sum(n) OVER w AS n_upto, sum(p) OVER w AS p_upto, sum(p) OVER w - p AS p_before,
               sum(n) OVER (PARTITION BY Model) AS big_n, sum(p) OVER (PARTITION BY Model) AS big_p
        FROM g WINDOW w AS (PARTITION BY Model ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

PR_CURVE_SQL = f"""{_TEST}, {_CURVE_SQL}
SELECT Model, t AS threshold, p_upto / n_upto AS precision, CASE WHEN big_p > 0 THEN p_upto / big_p END AS recall,
       big_p / big_n AS base_rate FROM cum
UNION ALL
SELECT Model, NULL, 1.0, 0.0, any_value(big_p / big_n) FROM cum GROUP BY Model"""

BEST_F1_THRESHOLD_SQL = f"""{_TEST}, {_CURVE_SQL},
pts AS (SELECT Model, t, p_upto / n_upto AS precision, p_upto / big_p AS recall FROM cum),
f AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM pts)
SELECT Model, arg_max(t, (f1, -t)) AS threshold, arg_max(precision, (f1, -t)) AS precision,
       arg_max(recall, (f1, -t)) AS recall, max(f1) AS f1 FROM f GROUP BY Model"""

LIFT_CURVE_SQL = f"""{_TEST},
r AS (SELECT Model, is_fraud, row_number() OVER (PARTITION BY Model ORDER BY fraud_probability DESC, transaction_id) AS rk,
             count(*) OVER (PARTITION BY Model) AS n, count(*) FILTER (WHERE is_fraud = 1) OVER (PARTITION BY Model) AS p FROM s),
m AS (SELECT DISTINCT Model, n, p FROM r),
k AS (SELECT Model, n, p, pct::INT AS pct, (n * pct) // 100 AS k FROM m, range(1, 101) x(pct))
SELECT k.Model, k.pct, k.k::BIGINT AS k,
       (SELECT count(*) FROM r WHERE r.Model = k.Model AND r.is_fraud = 1 AND r.rk <= k.k) AS fraud_caught,
       CASE WHEN k.p > 0 THEN (SELECT count(*) FROM r WHERE r.Model = k.Model AND r.is_fraud = 1 AND r.rk <= k.k) * 100.0 / k.p END AS capture_pct,
       CASE WHEN k.k > 0 AND k.p > 0 THEN ((SELECT count(*) FROM r WHERE r.Model = k.Model AND r.is_fraud = 1 AND r.rk <= k.k) / k.k) / (k.p / k.n) END AS lift
FROM k"""

TIER_SUMMARY_SQL = f"""{_TEST},
x AS (SELECT CASE WHEN fraud_probability >= 0.6 THEN '{TIER_1}' WHEN fraud_probability >= 0.5 THEN '{TIER_2}' ELSE '{TIER_3}' END AS risk_tier, is_fraud
      FROM s WHERE model_id = {PRODUCTION_MODEL_ID})
SELECT risk_tier, count(*) AS row_count, count(*) * 100.0 / sum(count(*)) OVER () AS share_pct,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_caught, count(*) FILTER (WHERE is_fraud = 1) / count(*) AS precision,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) > 0 THEN (count(*) - count(*) FILTER (WHERE is_fraud = 1)) / count(*) FILTER (WHERE is_fraud = 1) END AS legit_per_fraud
FROM x GROUP BY 1"""

EXPORT_RISK_TIERS_SQL = f"""{_TEST}
SELECT transaction_id, fraud_probability, is_fraud,
       CASE WHEN fraud_probability >= 0.6 THEN '{TIER_1}' WHEN fraud_probability >= 0.5 THEN '{TIER_2}' ELSE '{TIER_3}' END AS risk_tier
FROM s WHERE model_id = {PRODUCTION_MODEL_ID}"""

REVIEW_SCENARIOS_SQL = f"""{_TEST},
p AS (SELECT * FROM s WHERE model_id = {PRODUCTION_MODEL_ID}),
scen AS (SELECT * FROM (VALUES {', '.join(f"('{n}', {t})" for n, t in REVIEW_SCENARIOS)}) v(scenario, threshold)),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS pp FROM p),
a AS (SELECT scenario, threshold::DOUBLE AS threshold,
             (SELECT count(*) FROM p WHERE fraud_probability >= threshold) AS flagged,
             (SELECT count(*) FROM p WHERE fraud_probability >= threshold AND is_fraud = 1) AS fraud_caught FROM scen)
SELECT scenario, threshold, flagged, flagged * 100.0 / n AS pct_flagged, fraud_caught, fraud_caught * 100.0 / pp AS pct_fraud,
       CASE WHEN flagged > 0 THEN fraud_caught / flagged END AS precision, flagged - fraud_caught AS legit_blocked,
       CASE WHEN flagged > 0 THEN (fraud_caught / flagged) / (pp / n) END AS lift
FROM a, tot"""

CHECK_SCORES_SQL = """SELECT model_id, count(*) AS rows, count(DISTINCT transaction_id) AS distinct_transactions,
       count(*) FILTER (WHERE fraud_probability IS NULL) AS null_scores,
       count(*) FILTER (WHERE fraud_probability IS NOT NULL AND (isnan(fraud_probability) OR fraud_probability < 0 OR fraud_probability > 1)) AS out_of_range,
       min(fraud_probability) FILTER (WHERE NOT isnan(fraud_probability) AND fraud_probability BETWEEN 0 AND 1) AS min_score,
       max(fraud_probability) FILTER (WHERE NOT isnan(fraud_probability) AND fraud_probability BETWEEN 0 AND 1) AS max_score,
       count(*) = count(DISTINCT transaction_id) AND count(*) FILTER (WHERE fraud_probability IS NULL) = 0
         AND count(*) FILTER (WHERE fraud_probability IS NOT NULL AND (isnan(fraud_probability) OR fraud_probability < 0 OR fraud_probability > 1)) = 0 AS passed
FROM score_log GROUP BY 1"""

CHECK_SCORE_PARITY_SQL = """WITH v AS (SELECT DISTINCT * FROM score_log WHERE fraud_probability IS NOT NULL),
p AS (SELECT transaction_id, model_id, count(DISTINCT scored_at) AS k, arg_max(fraud_probability, scored_at) AS last,
             arg_min(fraud_probability, scored_at) AS first FROM v GROUP BY 1, 2),
m AS (SELECT DISTINCT model_id FROM score_log),
r AS (SELECT model_id, count(*) AS c, max(abs(last - first)) AS d FROM p WHERE k >= 2 GROUP BY 1)
SELECT m.model_id, coalesce(r.c, 0) AS rescored_transactions, r.d AS max_abs_diff, r.d IS NULL OR r.d <= 1e-6 AS passed
FROM m LEFT JOIN r USING (model_id)"""

SCORE_DISTRIBUTION_SQL = f"""{_TEST}
SELECT Model, count(*) AS n, min(fraud_probability) AS min, max(fraud_probability) AS max, avg(fraud_probability) AS mean,
       {', '.join(f'quantile_cont(fraud_probability, {q}) AS {n}' for q, n in SCORE_QUANTILES.items())},
       count(*) FILTER (WHERE fraud_probability >= 0.30) AS n_ge_030, count(*) FILTER (WHERE fraud_probability >= 0.40) AS n_ge_040,
       count(*) FILTER (WHERE fraud_probability >= 0.45) AS n_ge_045, count(*) FILTER (WHERE fraud_probability >= 0.50) AS n_ge_050
FROM s GROUP BY 1"""

_AREAS_SQL = """g AS (SELECT Model, eval_set, fraud_probability AS t, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p FROM s GROUP BY 1, 2, 3),
cum AS (SELECT *, sum(n) OVER w AS n_upto, sum(p) OVER w AS p_upto FROM g
        WINDOW w AS (PARTITION BY Model, eval_set ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ar AS (SELECT Model, eval_set, sum(n) AS big_n, sum(p) AS big_p,
              sum((n - p) * (p_upto - p + p / 2.0)) / (sum(p) * (sum(n) - sum(p))) AS auc_roc,
              sum(p * (p_upto / n_upto)) / sum(p) AS auc_pr FROM cum GROUP BY 1, 2),
rk AS (SELECT Model, eval_set, is_fraud, row_number() OVER (PARTITION BY Model, eval_set ORDER BY fraud_probability DESC, transaction_id) AS r,
              count(*) OVER (PARTITION BY Model, eval_set) AS n FROM s),
q AS (SELECT Model, eval_set, count(*) FILTER (WHERE is_fraud = 1 AND r <= n * 10 // 100) AS caught, any_value(n * 10 // 100) AS k FROM rk GROUP BY 1, 2)"""

METRIC_DRIFT_SQL = f"""WITH {SCORED_SQL}, s AS (SELECT * FROM sc WHERE eval_set IN ('validation', 'test')), {_AREAS_SQL},
w AS (SELECT ar.Model, max(auc_pr) FILTER (WHERE ar.eval_set = 'validation') AS val_auc_pr,
             max(auc_pr) FILTER (WHERE ar.eval_set = 'test') AS test_auc_pr,
             max(caught * 100.0 / big_p) FILTER (WHERE ar.eval_set = 'validation') AS val_fraud_10pct,
             max(caught * 100.0 / big_p) FILTER (WHERE ar.eval_set = 'test') AS test_fraud_10pct
      FROM ar JOIN q USING (Model, eval_set) GROUP BY 1)
SELECT Model, val_auc_pr, test_auc_pr, test_auc_pr - val_auc_pr AS drift, abs(test_auc_pr - val_auc_pr) <= 0.01 AS passed,
       val_fraud_10pct, test_fraud_10pct FROM w"""

FINAL_MODEL_EVALUATION_SQL = f"""WITH {SCORED_SQL}, s AS (SELECT * FROM sc WHERE eval_set = 'test'), {_AREAS_SQL},
c AS (SELECT Model, count(*) FILTER (WHERE fraud_probability >= 0.5 AND is_fraud = 1) AS tp,
             count(*) FILTER (WHERE fraud_probability >= 0.5 AND is_fraud = 0) AS fp,
             count(*) FILTER (WHERE fraud_probability < 0.5 AND is_fraud = 1) AS fn FROM s GROUP BY 1),
pr AS (SELECT Model, tp, fp, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS pre,
              CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rec FROM c),
ids AS (SELECT DISTINCT transaction_id FROM s),
rs AS (SELECT t.transaction_id, t.is_fraud, {sqltext.RISK_SCORE} AS rs
       FROM (SELECT DISTINCT * FROM card_txns) t JOIN ids USING (transaction_id)),
rr AS (SELECT is_fraud, row_number() OVER (ORDER BY rs DESC, transaction_id) AS r, count(*) OVER () AS n,
              count(*) FILTER (WHERE is_fraud = 1) OVER () AS p FROM rs),
rq AS (SELECT count(*) FILTER (WHERE is_fraud = 1 AND r <= n * 10 // 100) AS caught, any_value(n * 10 // 100) AS k,
              any_value(n) AS n, any_value(p) AS p FROM rr)
SELECT pr.Model, pre AS Precision, rec AS Recall, CASE WHEN pre + rec > 0 THEN 2 * pre * rec / (pre + rec) ELSE 0.0 END AS F1,
       auc_roc AS AUC_ROC, auc_pr AS AUC_PR, (caught / k) / (big_p / big_n) AS Lift_10pct, caught * 100.0 / big_p AS Fraud_10pct,
       CASE WHEN tp = 0 THEN 'Infinity'::DOUBLE ELSE ((fp * 20 + tp) // (2 * tp)) / 10.0 END AS FP_per_TP
FROM pr JOIN ar USING (Model) JOIN q USING (Model)
UNION ALL
SELECT 'Rules', NULL, NULL, NULL, NULL, NULL, (caught / k) / (p / n), caught * 100.0 / p, NULL FROM rq"""

MODEL_VS_RULES_SQL = f"""WITH {SCORED_SQL}, s AS (SELECT * FROM sc WHERE eval_set = 'test' AND model_id = {PRODUCTION_MODEL_ID}),
m AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS p,
             count(*) FILTER (WHERE fraud_probability >= 0.6) AS mf,
             count(*) FILTER (WHERE fraud_probability >= 0.6 AND is_fraud = 1) AS mc FROM s),
mr AS (SELECT is_fraud, row_number() OVER (ORDER BY fraud_probability DESC, transaction_id) AS r FROM s),
rs AS (SELECT t.transaction_id, t.is_fraud, {sqltext.RISK_SCORE} AS rs
       FROM (SELECT DISTINCT * FROM card_txns) t JOIN s USING (transaction_id)),
rr AS (SELECT is_fraud, row_number() OVER (ORDER BY rs DESC, transaction_id) AS r FROM rs),
k AS (SELECT n * 10 // 100 AS k FROM m),
x AS (SELECT m.*, k.k, (SELECT count(*) FROM mr WHERE is_fraud = 1 AND r <= k.k) AS bc,
             (SELECT count(*) FROM rr WHERE is_fraud = 1 AND r <= k.k) AS rc FROM m, k)
SELECT mc * 100.0 / p AS model_capture_pct, (mc / mf) / (p / n) AS model_lift, rc * 100.0 / p AS rules_capture_pct,
       (rc / k) / (p / n) AS rules_lift, bc * 100.0 / p AS model_capture_at_budget_pct,
       mc * 100.0 / p - rc * 100.0 / p AS capture_gain_pp, (mc / mf) / (p / n) - (rc / k) / (p / n) AS lift_gain FROM x"""

COMBINED_REVIEW_QUEUE_SQL = f"""WITH {SCORED_SQL},
r AS (SELECT DISTINCT transaction_id, {sqltext.RISK_SCORE} AS risk_score FROM card_txns),
s AS (SELECT sc.*, r.risk_score, CASE WHEN fraud_probability >= 0.60 THEN 'model' ELSE 'rules' END AS queue_source
      FROM sc JOIN r USING (transaction_id) WHERE model_id = 203 AND eval_set = 'test'),
o AS (SELECT *, row_number() OVER (ORDER BY queue_source, CASE queue_source WHEN 'model' THEN fraud_probability ELSE risk_score END DESC, transaction_id) AS queue_position,
             count(*) OVER () AS n FROM s)
SELECT transaction_id, queue_position, queue_source, fraud_probability, risk_score, is_fraud FROM o
WHERE queue_source = 'model' OR queue_position <= n * 27 // 100"""

MODEL_RESULTS_BY_SEGMENT_SQL = f"""WITH {sqltext.UNIQUE_TXNS}, {SCORED_SQL},
s AS (SELECT t.*, sc.fraud_probability >= 0.5 AS flag FROM sc JOIN t USING (transaction_id) WHERE sc.model_id = {PRODUCTION_MODEL_ID} AND sc.eval_set = 'test'),
l AS ({' UNION ALL '.join(f"SELECT '{c}' AS feature, {sqltext.norm(c)} AS level, flag, is_fraud = 1 AS fraud, transaction_amount AS a FROM s" for c in REVIEW_SEGMENTS)})
SELECT feature, level, count(*) AS transactions, count(*) FILTER (WHERE fraud) AS fraud_cases, count(*) FILTER (WHERE flag) AS flagged,
       count(*) FILTER (WHERE flag AND fraud) AS fraud_caught,
       100.0 * count(*) FILTER (WHERE flag AND fraud) / nullif(count(*) FILTER (WHERE fraud), 0) AS recall_pct,
       count(*) FILTER (WHERE flag AND NOT fraud) AS legit_blocked,
       100.0 * count(*) FILTER (WHERE flag AND NOT fraud) / nullif(count(*) FILTER (WHERE NOT fraud), 0) AS legit_blocked_pct,
       coalesce(sum(a::DECIMAL(18, 2)) FILTER (WHERE fraud AND NOT flag AND NOT isnan(a)), 0)::DOUBLE AS missed_loss_usd
FROM l GROUP BY feature, level"""
