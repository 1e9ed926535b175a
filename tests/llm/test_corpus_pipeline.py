"""The corpus pipeline on small tables with odd rows and columns named like those that its stages compute."""

import random

import pytest

import corpus_pipeline

OWN = ["score", "predicted", "log_weight", "draw", "n_words", "hits", "items", "_row"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented texts; every tenth is toxic by its made-up word, every tenth is bad, and one holds a test item."""
    draw = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "rt", "lm", "st", "mp", "x")]
    item = " ".join(draw.choices(words, k=30))
    texts, labels = {}, []
    for i in range(600):
        text = draw.choices(words, k=40)
        if i % 10 == 1:
            text[5:9] = ["zounds"] * 4
        if i % 10 == 2:
            text = draw.choices(["@@", "##", "zz9", "qq7"], k=800)
        texts[i] = " ".join(text)
        labels.append((i, int(i % 10 != 2), int(i % 10 == 1)))
    texts |= {1000: item, 1001: None, 1002: "", 1003: texts[0]}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, *(f"{c} of {i}" for c in OWN)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in OWN)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_stages_decide_and_leave_columns_alone(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        rows = {r.doc_id: r for r in found.collect()}
        assert [(i, r) for i, r in rows.items() if r.text != texts[i] or any(r[c] != f"{c} of {i}" for c in OWN)] == [], name
        kept[name] = set(rows)
    toxic, bad = ({i for i in range(600) if i % 10 == k} for k in (1, 2))
    assert len(toxic & kept["toxicity"]) <= 3 and len(kept["toxicity"]) >= len(texts) - len(toxic)
    assert len(bad & kept["quality classifier"]) <= 3 and len(kept["quality classifier"] - bad) >= 0.95 * (600 - len(bad))
    assert set(texts) - kept["near-duplicates"] == {1003}
    assert set(texts) - kept["benchmark decontamination"] == {1000}


def test_run_packs_what_the_stages_keep(spark, tables):
    folder, _ = tables
    pieces = corpus_pipeline.run(spark, folder).collect()
    found = {p.doc_id for p in pieces}
    assert {1001, 1002} <= found and not {1000, 1003} & found
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_empty_documents(spark, tables, tmp_path):
    folder, _ = tables
    empty = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).collect() == []
