"""Operators made of DataFrame functions only, against plain Python versions."""

from __future__ import annotations

import re
from collections import defaultdict

from shopsight.llm.licenses import PHRASES, license_mentions, signatures
from shopsight.llm.lines import delete_repeated_lines
from shopsight.llm.sharding import assign_shards
from shopsight.llm.urls import RULES, filter_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_deletion(docs: list[tuple], least: int) -> dict:
    """Delete every line in a run of at least ``least`` words that occurred before, by comparing all runs."""
    docs = sorted(docs)
    lines = {d: [(i, x) for i, x in enumerate((t or "").split("\n")) if WORD.search(x)] for d, t in docs}
    seen, gone = set(), defaultdict(set)
    for doc, text in docs:
        own = lines[doc]
        for start in range(len(own)):
            words, run = 0, ()
            for end in range(start, len(own)):
                words += len(WORD.findall(own[end][1]))
                run += (own[end][1],)
                if words >= least:
                    if run in seen:
                        until = own[end + 1][0] if end + 1 < len(own) else len(text.split("\n"))
                        gone[doc] |= set(range(own[start][0], until))
                    seen.add(run)
    return {d: None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone[d]) for d, t in docs}


def test_later_copies_of_line_runs_go(spark):
    texts = ["a b\nc d\n\ne f\ng", "x\na b\nc d\ne f\ny", "c d\ne f", "a b\na b\na b\na b\na b", None, "", "e f\ng\nq", "one two three four five six", "z\none two three four five six\n", "a b\nc d\n\ne f\ng"]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text string, start int")
    for least in (1, 3, 5, 6):
        result = {r.doc_id: r.text for r in delete_repeated_lines(frame, least_words=least).collect()}
        assert result == plain_deletion(docs, least), least
    assert delete_repeated_lines(frame.limit(0)).count() == 0
    repeated = frame.union(frame)
    for least in (3, 5, 6):
        found = [(r.doc_id, r.text) for r in delete_repeated_lines(repeated, least_words=least).collect()]
        assert sorted(found, key=str) == sorted([*plain_deletion(docs, least).items()] * 2, key=str), least


def test_later_copies_of_passages_go_from_the_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = delete_repeated_lines(docs)
    expected = plain_deletion([(r.doc_id, r.text) for r in docs.collect()], 50)
    assert {r.doc_id: r.text for r in result.collect()} == expected
    assert result.where("deleted_lines > 0").count() > 0


def check_shards(rows, limit):
    size, docs = defaultdict(int), defaultdict(int)
    for r in rows:
        size[r.shard] += r.bytes
        docs[r.shard] += 1
    assert all(size[r.shard] == r.shard_bytes and docs[r.shard] == r.shard_docs for r in rows)
    assert all(size[s] <= limit or docs[s] == 1 for s in size)
    names = sorted(size)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # Only shards above the limit have split.
    for s in filter(None, names):
        assert sum(v for k, v in size.items() if k.startswith(s[:-1])) > limit


def test_shards_fit_and_split_only_where_needed(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for limit in (1 << 40, 100_000, 2_000):
        rows = assign_shards(docs, limit=limit).collect()
        assert len(rows) == docs.count()
        check_shards(rows, limit)
    hot = spark.createDataFrame([(None if i % 3 else 5, f"{i} " * 50, 0) for i in range(300)], "doc_id long, text string, bytes int")
    rows = assign_shards(hot, limit=1000).collect()
    assert len(rows) == 300
    check_shards(rows, 1000)
    assert assign_shards(hot.limit(0)).count() == 0


def plain_url(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r), r, a) for a, r in RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_url_rules_and_learned_verdicts(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    odd_urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x://y", "a://b.com?x/en/", "http://x.net/es/#a", "http://com/", "http://xcom/", "http://É.example.com/EN/"]
    more = spark.createDataFrame([(i, u, "") for i, u in enumerate(odd_urls)], "page_id long, url string, host string")
    for table in (pages, more):
        rows = filter_urls(table).collect()
        urls = sorted((r.page_id, *plain_url(r.url)) for r in table.collect())
        assert sorted((r.page_id, r.host, r.path) for r in rows) == [u[:3] for u in urls]
        assert {(r.page_id, r.rule) for r in rows} == {(u[0], u[3]) for u in urls}
        assert all(r.verdict == {u[0]: u[4] for u in urls}.get(r.page_id) for r in rows if r.rule)
    assert filter_urls(more.limit(0)).count() == 0


def test_trees_agree_with_the_rules_on_unseen_addresses(spark, odd):
    pages = spark.read.parquet(f"{odd.rsplit('/', 1)[0]}/sf0.1/pages.parquet")
    judged = filter_urls(pages, training_rows=800).where("rule is not null")
    right, total = judged.where("verdict = learned_verdict").count(), judged.count()
    most = max(judged.where(f"verdict = '{v}'").count() for v in ("allow", "block"))
    assert right > most and right > 0.7 * total


def test_few_blocked_addresses_among_many_are_learned(spark):
    urls = [f"http://a.com/{i:04}" for i in range(3000)] + [f"http://b.c.net/fr/{i}/2/3/4/5/6" for i in range(3)]
    pages = spark.createDataFrame([*enumerate(urls), (-1, "http://b.c.org/xx/7/2/3/4/5/6")], "page_id long, url string")
    judged = filter_urls(pages, training_rows=100)
    assert {r.page_id for r in judged.where("learned_verdict = 'block'").collect()} == {-1, 3000, 3001, 3002}


PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_phrases(text):
    words = PLAIN.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    found = []
    for phrase, label in PHRASES.items():
        own = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


LICENSE_LINES = {
    "Released under the GNU Lesser General Public License, version 2.1 or later.": "lgpl-2.1",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Under the MIT License. Under the MIT license under the mit license": "mit",
    "Apache License, Version 2.0": "apache-2",
    "This page is available under a CC BY-NC-SA 4.0 license": "cc-by-nc,cc-by-nc-sa",
    "Distributed under the terms of the Mozilla Public License 2.0": "mpl-2",
    "Released under the GPL v3": "gpl-3",
    "distributed under CC0": "cc0",
    "It is available under Creative Commons Attribution 4.0.": "cc-by",
    "Expat license": "mit",
    "We met the licensed driver mit dem Auto": "",
    "": "",
}


def test_license_mentions(spark, odd):
    made = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, *LICENSE_LINES])], "doc_id long, text string, labels string")
    rows = {r.doc_id: r for r in license_mentions(made).collect()}
    assert {t: rows[i + 1].labels for i, t in enumerate(LICENSE_LINES)} == LICENSE_LINES
    for docs in (made, spark.read.parquet(f"{odd}/documents.parquet")):
        found = license_mentions(docs).collect()
        expected = sorted((r.doc_id, *plain_phrases(r.text)) for r in docs.collect())
        assert sorted(tuple(r[:6]) for r in found) == expected
        assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found)
    assert license_mentions(made.limit(0)).count() == 0
    assert len(signatures()) >= 200
