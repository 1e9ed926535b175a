"""Toxicity and quality models: accuracy on rows that they weren't fitted on."""

import random

import pytest
from pyspark.sql import functions as F

from riskweave.llm import importance_sampling, toxicity

ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "word " * 200_000), (9005, "!!! ???")]


def made_up(mark: str, share: float, seed: int, shortest: int = 20, longest: int = 90):
    """Invented texts of which some carry inflected forms of one marked word."""
    draw = random.Random(seed)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "lm", "st", "mp", "x")]
    rows = []
    for i in range(900):
        text, label = draw.choices(words, k=draw.randrange(shortest, longest)), int(draw.random() < share)
        if label:
            for at in draw.sample(range(len(text)), 4):
                text[at] = mark + draw.choice(["en", "ing", "er", "s"])
        rows.append((i, " ".join(text), label))
    return rows


def test_toxicity_of_held_out_rows(spark):
    rows = made_up("zounds", 0.2, 1)
    docs = spark.createDataFrame([r[:2] for r in rows] + ODD, "doc_id long, text string").withColumn("score", F.lit("an older score"))
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 3] + [(1, None), (2, 7), (None, 1), (77777, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert len(found) == len(rows) + len(ODD) and all(0 <= r.score <= 1 for r in found.values())
    held_out = [(found[i].predicted, label) for i, _, label in rows if i % 3 == 0]
    assert sum(p == y for p, y in held_out) / len(held_out) > 0.97
    assert found[9001].score == found[9002].score == found[9003].score < 0.5


def test_rare_toxic_words_count_over_the_whole_sample(spark):
    """Invented texts: each toxic one has one of 130 made-up words, and each of these is in about ten labelled texts."""
    draw = random.Random(5)
    plain = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "lm", "st", "mp", "x")]
    rare = ["".join(draw.choices("qvwyzj", k=8)) for _ in range(130)]
    rows = []
    for i in range(16_000):
        text = draw.choices(plain, k=8)
        if i % 10 == 0:
            text[draw.randrange(8)] = rare[i // 10 % len(rare)]
        rows.append((i, " ".join(text), int(i % 10 == 0), i // 10 // len(rare) % 5 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, held_out boolean")
    weights = toxicity.fit(docs, docs.where("not held_out").select("doc_id", "toxic"))
    found = toxicity.score(docs.where("held_out"), weights).groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    shares = {r.toxic: r.share for r in found}
    assert shares[1] > 0.9 and shares[0] < 0.01


def test_toxicity_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit(docs, labels) is None
    assert toxicity.score(docs, None).first().score == 0
    assert toxicity.score(docs.limit(0), None).collect() == []


def test_resampling_drops_what_is_unlike_the_target(spark):
    rows = made_up("||", 0.25, 2, 150, 900)
    rows = [(i, text if not label else " ".join(w + " |" for w in text.split()), label) for i, text, label in rows]
    docs = spark.createDataFrame([r[:2] for r in rows] + ODD[:3], "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i, _, label in rows if not label and i % 2], "doc_id long")
    weighed = importance_sampling.weigh(docs, importance_sampling.fit(docs, good)).cache()
    cut = importance_sampling.cut(weighed)
    kept = {r.doc_id for r in weighed.where(F.col("draw") >= cut).collect()}
    clean = {i for i, _, label in rows if not label}
    assert len(kept & clean) / len(clean) > 0.97 and len(kept - clean - {9001, 9002, 9003}) / 225 < 0.1
    assert all(r.log_weight == 0 for r in weighed.where("doc_id > 9000").collect())


@pytest.mark.parametrize("weights", [[-3.0 - i for i in range(500)], [-3.5] * 300, [-9.0] * 50 + [5.0] * 7, [0.0] * 9])
def test_cut_is_the_kth_largest_draw(spark, weights):
    df = spark.createDataFrame([(float(w), float((i * 37) % 101)) for i, w in enumerate(weights)], "log_weight double, draw double")
    k = round(sum(min(1.0, 2.718281828459045 ** (w + importance_sampling.LOG_ENVELOPE)) for w in weights))
    draws = sorted(((i * 37) % 101 for i in range(len(weights))), reverse=True)
    assert importance_sampling.cut(df) == (float("-inf") if k >= len(weights) else draws[k - 1])
