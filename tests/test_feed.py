"""The feed parser against Python's csv module, and the streaming job against a pandas recomputation.

The stream runs over the feed cut into several files, one file per
micro-batch, and again with a stop and restart in the middle; either way the
stored tables must equal a single recomputation over the whole feed.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import shutil
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from shopsight.sources import feed as feed_parse
from shopsight.sources.tables import read_invoice_lines
from shopsight.streaming.feed import FeedJob, _current

WS = re.compile(r"[ \t\n\x0b\f\r]*")


def py_reason(payload):
    """First failed check of one record, written independently with the csv module."""
    if payload is None or WS.fullmatch(payload):
        return "empty", None
    fields = next(csv.reader([payload]))
    if len(fields) != 8:
        return "field_count", None
    inv, code, desc, qty, when, price, cust, country = fields
    if inv == "":
        return "invoice", None
    if not re.fullmatch(r"-?\d+", qty):
        return "quantity", None
    try:
        ts = dt.datetime.strptime(when, "%Y-%m-%d %H:%M:%S")
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", when):
            raise ValueError(when)
    except ValueError:
        return "timestamp", None
    if not re.fullmatch(r"-?\d+(\.\d{1,4})?", price):
        return "price", None
    if not re.fullmatch(r"\d*", cust):
        return "customer_id", None

    def text(v):
        return v if v != "" else None

    line = {
        "invoice": inv,
        "stock_code": text(code),
        "description": text(desc),
        "quantity": int(qty),
        "invoice_ts": ts,
        "price": Decimal(price),
        "customer_id": int(cust) if cust else None,
        "country": text(country),
    }
    return None, line


def brute_force(records: pd.DataFrame):
    """Rejects and first-delivered lines of a whole feed."""
    rejects, lines = [], []
    for r in records.itertuples(index=False):
        reason, line = py_reason(r.payload)
        if reason:
            rejects.append((r.feed_offset, reason))
        else:
            lines.append({"feed_offset": r.feed_offset, "arrived_at": r.arrived_at, "till": r.till,
                          "payload": r.payload, **line})
    acc = pd.DataFrame(lines)
    first = acc.sort_values("feed_offset").drop_duplicates(["till", "payload"], keep="first")
    return dict(rejects), first, len(acc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parser_matches_csv_module(spark, scale):
    path = os.path.join(data_dir(scale), "line_feed.parquet")
    records = pq.read_table(path).to_pandas()
    rejects, first, _ = brute_force(records)
    parsed = feed_parse.parse_records(spark.read.parquet(path)).collect()
    got_rejects = {r["feed_offset"]: r["reason"] for r in parsed if r["reason"] is not None}
    assert got_rejects == rejects
    by_offset = first.set_index("feed_offset")
    accepted = {r["feed_offset"]: r for r in parsed if r["reason"] is None}
    for off, want in by_offset.iterrows():
        got = accepted[off]
        for c in ("invoice", "stock_code", "description", "quantity", "price", "customer_id", "country"):
            w = want[c]
            w = None if (not isinstance(w, str) and pd.isna(w)) else w
            g = got[c]
            if c in ("quantity", "customer_id") and w is not None:
                w = int(w)
            assert g == w, (off, c, g, w)
        assert got["invoice_ts"] == want["invoice_ts"]


def _split_feed(src: str, parts: int, out_dir: str, reverse: bool = False) -> list[str]:
    table = pq.read_table(os.path.join(src, "line_feed.parquet")).sort_by("feed_offset")
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        p = os.path.join(out_dir, f"feed-{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), p)
        # The stream takes files in modification-time order, as a feed arrives.
        at = 1_700_000_000 + 60 * (parts - i if reverse else i)
        os.utime(p, (at, at))
        paths.append(p)
    return paths


def _valid(df: pd.DataFrame) -> pd.DataFrame:
    inv = df["invoice"].fillna("")
    cancelled = inv.str[:1].isin(["C", "c"])
    return df[df["customer_id"].notna() & (df["price"] > 0) & ~cancelled & (df["quantity"] > 0)].copy()


def _money(x) -> float:
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def _expected(history: pd.DataFrame, first: pd.DataFrame):
    feed_valid = _valid(first)
    feed_valid["amount"] = [Decimal(int(q)) * p for q, p in zip(feed_valid["quantity"], feed_valid["price"])]
    daily = {}
    for (day, country), g in feed_valid.groupby([feed_valid["invoice_ts"].dt.date, feed_valid["country"].fillna("\0")]):
        daily[(day, None if country == "\0" else country)] = (
            sum(g["amount"], Decimal(0)), g["invoice"].nunique(), g["customer_id"].nunique())
    totals = {}
    for cust, g in feed_valid.groupby("customer_id"):
        totals[int(cust)] = (g["invoice"].nunique(), sum(g["amount"], Decimal(0)),
                             g["invoice_ts"].min(), g["invoice_ts"].max(), g["arrived_at"].max())
    cols = ["invoice", "customer_id", "invoice_ts", "quantity", "price"]
    union = pd.concat([history[cols], first[cols]], ignore_index=True)
    valid = _valid(union)
    valid["month"] = valid["invoice_ts"].dt.to_period("M")
    cohort = valid.groupby("customer_id")["month"].transform("min")
    valid["cell"] = list(zip(cohort.astype(str), (valid["month"] - cohort).apply(lambda d: d.n)))
    cells = valid.groupby("cell")["customer_id"].nunique().to_dict()
    fact = union[union["customer_id"].notna() & (union["price"] > 0)]
    cutoff = pd.Timestamp(fact["invoice_ts"].max().date() - dt.timedelta(days=90))
    obs = valid[valid["invoice_ts"] < cutoff].copy()
    obs["amount"] = [Decimal(int(q)) * p for q, p in zip(obs["quantity"], obs["price"])]
    rfm = {}
    for cust, g in obs.groupby("customer_id"):
        rec = int((cutoff - g["invoice_ts"].max()) // pd.Timedelta(days=1))
        rfm[int(cust)] = (rec, g["invoice"].nunique(), _money(sum(g["amount"], Decimal(0))))
    return daily, totals, cells, rfm, len(fact)


def _check(job: FeedJob, records: pd.DataFrame, history: pd.DataFrame):
    rejects, first, accepted_records = brute_force(records)
    got_lines = job.accepted_lines().toPandas()
    assert sorted(got_lines["feed_offset"]) == sorted(first["feed_offset"])
    got_rejects = {r["feed_offset"]: r["reason"] for r in job.rejects().collect()}
    assert got_rejects == rejects
    audit = job.quality_audit().first()
    assert audit["records"] == len(records)
    assert audit["rejected"] == len(rejects)
    assert audit["redelivered"] == accepted_records - len(first)
    assert audit["records"] == audit["rejected"] + audit["redelivered"] + audit["accepted_lines"]
    daily, totals, cells, rfm, fact_rows = _expected(history, first)
    got_daily = {(r["sale_date"], r["country"]): (r["revenue"], r["invoices"], r["customers"])
                 for r in job.daily_sales().collect()}
    assert got_daily == daily
    got_totals = {r["customer_id"]: (r["orders"], r["spend"], r["first_purchase_ts"], r["last_purchase_ts"],
                                     r["updated_at"]) for r in job.customer_totals().collect()}
    assert got_totals == {k: (v[0], v[1], v[2].to_pydatetime(), v[3].to_pydatetime(), v[4].to_pydatetime())
                          for k, v in totals.items()}
    got_cells = {(str(r["cohort_month"])[:7], r["cohort_index"]): r["active_customers"]
                 for r in job.cohort_activity().collect()}
    assert got_cells == cells
    got_rfm = {r["customer_id"]: (r["recency"], r["frequency"], r["monetary"]) for r in job.rfm().collect()}
    assert got_rfm == rfm
    assert job.fact_table().count() == fact_rows
    kept = job.raw_lines().where("source = 'feed'").drop("source")
    assert sorted(map(str, kept.collect())) == sorted(map(str, job.accepted_lines().select(kept.columns).collect()))
    assert job.raw_lines().count() == len(history) + len(first)


@pytest.fixture(scope="module")
def small_feed():
    src = data_dir("sf0.001")
    records = pq.read_table(os.path.join(src, "line_feed.parquet")).to_pandas()
    history = pq.read_table(os.path.join(src, "invoice_lines.parquet")).to_pandas()
    history["price"] = history["price"].apply(Decimal)
    return src, records, history


def test_stream_in_batches_equals_recomputation(spark, small_feed, scratch_dir):
    src, records, history = small_feed
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    _split_feed(src, 4, feed_dir)
    job = FeedJob(spark, os.path.join(scratch_dir, "store"), history=read_invoice_lines(spark, src), buckets=5)
    job.run(feed_dir, files_per_trigger=1)
    assert job.rfm_cutoffs().count() == 5
    reopened = FeedJob(spark, os.path.join(scratch_dir, "store"), history=read_invoice_lines(spark, src))
    assert reopened.buckets == 5
    _check(job, records, history)


def test_files_in_reversed_order_give_the_same_tables(spark, small_feed, scratch_dir):
    src, records, history = small_feed
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(feed_dir)
    _split_feed(src, 3, feed_dir, reverse=True)
    job = FeedJob(spark, os.path.join(scratch_dir, "store"), history=read_invoice_lines(spark, src))
    job.run(feed_dir, files_per_trigger=1)
    stored = spark.read.parquet(job.path("accepted"))
    assert stored.where("replaces is not null").count() > 0
    _check(job, records, history)


def test_stream_restart_resumes_without_loss_or_duplicates(spark, small_feed, scratch_dir):
    src, records, history = small_feed
    staging = os.path.join(scratch_dir, "staging")
    feed_dir = os.path.join(scratch_dir, "feed")
    os.makedirs(staging)
    os.makedirs(feed_dir)
    parts = _split_feed(src, 3, staging)
    store = os.path.join(scratch_dir, "store")
    shutil.copy2(parts[0], feed_dir)
    FeedJob(spark, store, history=read_invoice_lines(spark, src)).run(feed_dir, files_per_trigger=1)
    for p in parts[1:]:
        shutil.copy2(p, feed_dir)
    job = FeedJob(spark, store, history=read_invoice_lines(spark, src))
    job.run(feed_dir, files_per_trigger=1)
    job.run(feed_dir, files_per_trigger=1)
    _check(job, records, history)


def test_reading_the_stored_fact_table_in_place_gives_the_same_tables(spark, small_feed, scratch_dir):
    from shopsight.plans import stages

    src, records, history = small_feed
    raw = read_invoice_lines(spark, src)
    warehouse = os.path.join(scratch_dir, "warehouse")
    stages.build_warehouse(raw, warehouse)
    in_place = FeedJob(spark, os.path.join(scratch_dir, "a"), history=raw,
                       history_fact=os.path.join(warehouse, "fact_orders"))
    in_place.run(src, file_glob="line_feed.parquet")
    _check(in_place, records, history)
    by_source = {r["source"]: r["count"] for r in in_place.fact_table().groupBy("source").count().collect()}
    assert by_source["history"] == wh_fact_rows(history)


def wh_fact_rows(history: pd.DataFrame) -> int:
    return int((history["customer_id"].notna() & (history["price"] > 0)).sum())


def test_numbers_too_long_for_their_column_are_rejected(spark):
    # Made-up feed records for the test.
    long = "9" * 30
    payloads = [
        f"1,10001,Mug,{long},2024-01-01 10:00:00,1.5,7,France",
        f"1,10001,Mug,1,2024-01-01 10:00:00,{long},7,France",
        f"1,10001,Mug,1,2024-01-01 10:00:00,1.5,{long},France",
        "1,10001,Mug,1,2024-01-01 10:00:00,1.5,,France",
    ]
    rows = [(k, None, "t", p) for k, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "feed_offset bigint, arrived_at timestamp_ntz, till string, payload string")
    got = {r["feed_offset"]: r["reason"] for r in feed_parse.parse_records(records).collect()}
    assert got == {0: "quantity", 1: "price", 2: "customer_id", 3: None}


def parsed(spark, payloads):
    rows = [(i, None, "till-01", p) for i, p in enumerate(payloads)]
    records = spark.createDataFrame(rows, "feed_offset long, arrived_at timestamp_ntz, till string, payload string")
    return feed_parse.parse_records(records).orderBy("feed_offset").collect()


# The payloads below are made up to be malformed in one place each.
def test_very_long_quoted_fields(spark):
    text = 'a,""b"" ' * 150_000
    long, open_end = parsed(spark, [f'1,22,"{text}",1,2024-01-01 10:00:00,1.5,7,France', f'1,22,"{text},1,2024-01-01 10:00:00,1.5,7,France'])
    assert long.reason is None and long.description == text.replace('""', '"')
    assert open_end.reason == "field_count"


def test_numbers_end_where_their_field_ends(spark):
    line = "1,22,Mug,{},{},{},{},France"
    good = ["5", "2024-01-01 10:00:00", "1.5", "7"]
    reasons = [r.reason for r in parsed(spark, [line.format(*[v + "\n" * (i == k) for i, v in enumerate(good)]) for k in range(5)])]
    assert reasons == ["quantity", "timestamp", "price", "customer_id", None]


def test_text_beside_quotes_is_kept(spark):
    line = "1,22,{},5,2024-01-01 10:00:00,1.5,7,France"
    texts = ['"ab"cd', '"ab"cd"', 'ab"c"', '"', '""', '"a""b"', '"a,b"', '"a,b"c']
    found = [(r.reason, r.description) for r in parsed(spark, [line.format(t) for t in texts])]
    kept = [(None, t) for t in ('"ab"cd', '"ab"cd"', 'ab"c"', '"', None, 'a"b', "a,b")]
    assert found == [*kept, ("field_count", '"a')]


def test_first_deliveries_are_sorted_out_by_the_given_number_of_tasks(spark):
    # Made up for the test: every digest comes three times.
    lines = spark.range(300).selectExpr("id as feed_offset", "id % 7 as quantity", "cast(id % 100 as string) as digest").coalesce(1)
    first = feed_parse.first_deliveries(lines, 5)
    assert first.rdd.getNumPartitions() == 5
    assert sorted(r["feed_offset"] for r in first.collect()) == list(range(100))


def test_records_in_order_are_not_joined_with_replaced_ones(spark):
    # Made up for the test: record 1 replaces record 3.
    records = spark.createDataFrame([(1, 3), (2, None), (3, None)], "feed_offset bigint, replaces bigint")
    assert sorted(r["feed_offset"] for r in _current(records).collect()) == [1, 2]
    in_order = records.where("replaces is null")
    assert _current(in_order) is in_order
