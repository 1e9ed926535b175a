"""Feed parsing and upsert against a plain-Python reference (csv module)."""

import csv
import datetime as dt
import os
import re

import duckdb
import pytest

from riskweave.config import TXN_FIELDS
from riskweave.sources import feed

INTS = {n for n, t in TXN_FIELDS if t.simpleString() == "int"}
DOUBLES = {n for n, t in TXN_FIELDS if t.simpleString() == "double"}
NAMES = [n for n, _ in TXN_FIELDS]


def _date_ok(s):
    for pat, fmt in ((r"^\d{4}-\d{2}-\d{2}$", "%Y-%m-%d"), (r"^\d{2}/\d{2}/\d{4}$", "%d/%m/%Y")):
        if s is not None and re.match(pat, s):
            try:
                dt.datetime.strptime(s, fmt)
                return True
            except ValueError:
                return False
    return False


def _int_ok(s):
    return s is None or re.match(r"^\s*[+-]?\d+\s*$", s) is not None


def _float_ok(s):
    if s is None:
        return True
    try:
        float(s)
        return True
    except ValueError:
        return False


def reference_parse(base):
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{base}/txn_feed_lines.parquet') ORDER BY 1, 2").fetchall()
    headers = {f: next(csv.reader([line])) for f, n, line in rows if n == 1}
    valid, bad = {}, set()
    for f, n, line in rows:
        if n == 1 or line.strip() == "":
            continue
        head = [h.strip() for h in headers.get(f, [])]
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            bad.add((f, n))
            continue
        if sorted(head) != sorted(NAMES) or len(fields) != 27:
            bad.add((f, n))
            continue
        rec = {h: (v if v != "" else None) for h, v in zip(head, fields)}
        ok = all(_int_ok(rec[c]) for c in INTS) and all(_float_ok(rec[c]) for c in DOUBLES)
        ok = ok and rec["transaction_id"] not in (None, "") and _date_ok(rec["transaction_date"])
        try:
            dt.datetime.strptime(rec["received_at"] or "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ok = False
        if ok:
            valid[(f, n)] = rec
        else:
            bad.add((f, n))
    return valid, bad


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parse_matches_reference(spark, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    valid, bad = reference_parse(base)
    records, quarantine = feed.parse_feed_lines(feed.feed_lines(spark, base))
    got = {(r["file_name"], r["line_no"]): r for r in records.collect()}
    got_bad = {(r["file_name"], r["line_no"]) for r in quarantine.collect()}
    assert set(got) == set(valid)
    assert got_bad == bad
    for key, rec in list(valid.items())[:500]:
        row = got[key]
        assert row["transaction_id"] == rec["transaction_id"]
        assert row["city"] == rec["city"]
        if rec["transaction_amount"] is not None:
            assert row["transaction_amount"] == pytest.approx(float(rec["transaction_amount"]))


def test_upsert_keeps_latest_version(spark, sf001):
    valid, _ = reference_parse(sf001)
    stored = duckdb.sql(f"SELECT DISTINCT transaction_id, received_at, transaction_amount, is_fraud FROM read_parquet('{sf001}/card_txns.parquet')").fetchall()
    best = {}
    for tid, ts, amt, fraud in stored:
        best[tid] = ((ts.replace(tzinfo=None), 0, "", 0), amt, fraud)
    for (f, n), rec in valid.items():
        key = (dt.datetime.strptime(rec["received_at"], "%Y-%m-%d %H:%M:%S"), 1, f, n)
        amt = float(rec["transaction_amount"]) if rec["transaction_amount"] is not None else None
        cand = (key, amt, int(rec["is_fraud"]) if rec["is_fraud"] is not None else None)
        if rec["transaction_id"] not in best or cand[0] > best[rec["transaction_id"]][0]:
            best[rec["transaction_id"]] = cand
    out = feed.upsert_feed_into_transactions(spark, sf001)
    got = {r["transaction_id"]: r for r in out.select("transaction_id", "transaction_amount", "is_fraud").collect()}
    assert set(got) == set(best)
    for tid, (_, amt, fraud) in best.items():
        assert got[tid]["is_fraud"] == fraud
        if amt is None:
            assert got[tid]["transaction_amount"] is None
        else:
            assert got[tid]["transaction_amount"] == pytest.approx(amt)


def test_publish_and_rerun_is_idempotent(spark, sf001, tmp_path):
    root = str(tmp_path / "txns")
    first = feed.run_upsert_job(spark, sf001, root, str(tmp_path / "q1"))
    n1 = first.count()
    second = feed.run_upsert_job(spark, sf001, root, str(tmp_path / "q2"))
    assert second.count() == n1
    assert first.exceptAll(second).count() == 0
