"""The triple model against plain counts, and its tries against dictionaries."""

from __future__ import annotations

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopsight.llm import language_model
from shopsight.llm.language_model import PRIOR, document_scores, score_documents
from shopsight.llm.ngram_trie import Increasing, PairTrie, TripleTrie, from_code, to_code
from shopsight.session import SHUFFLE_CLEANUP_CONF, shuffles_dropped

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_scores(docs: list[tuple]) -> dict:
    """Key: held out, tokens, known tokens, learned tokens, scores by single words and by triples."""
    tokens = [(k, h, [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None]) for k, h, t in docs]
    single = Counter(w for _, h, ws in tokens if not h for w in ws)
    pairs = Counter(p for _, h, ws in tokens if not h for p in zip([None, *ws], ws))
    triples = Counter(t for _, h, ws in tokens if not h for t in zip(ws, ws[1:], ws[2:]))
    triples.update((None, *ws[:2]) for _, h, ws in tokens if not h and len(ws) > 1)
    n, v = single.total(), len(single)
    result = {}
    for key, held, ws in tokens:
        share = [(single[w] + 0.1) / (n + 0.1 * (v + 1)) for w in ws]
        after = [(pairs[u, w] + PRIOR * p) / (single[u] + PRIOR) for u, w, p in zip([None, *ws], ws, share)]
        for k in range(1, len(ws)):
            u, middle, w = [None, *ws][k - 1 : k + 2]
            after[k] = (triples[u, middle, w] + PRIOR * after[k]) / (pairs[u, middle] + PRIOR)
        result[key] = held, len(ws), sum(single[w] > 0 for w in ws), n, sum(map(math.log10, share)), sum(map(math.log10, after))
    return result


def compare(found, expected):
    assert len(found) == len(expected)
    for r in found:
        held, size, known, n, base, score = expected[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held, size, known, n)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        # A triple's probability is rounded to half a step of its logarithm.
        assert abs(r.score - score) <= 0.026 * size


def test_scores_of_the_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    expected = plain_scores([(r.doc_id, zlib.crc32(str(r.doc_id).encode()) % 10 == 0, r.text) for r in docs])
    found = document_scores(spark, odd).collect()
    compare(found, expected)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_chunks_and_shards_do_not_change_scores(spark):
    texts = [None, "", "a b a b", "A  B c\n" * 30, "unseen words", "b"] * 4
    rows = [(i, t, i % 5 == 4) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean")
    found = score_documents(docs, F.col("held"), chunk_tokens=20, shard_pairs=15).collect()
    compare(found, plain_scores([(k, h, t) for k, t, h in rows]))
    assert score_documents(docs.limit(0), F.col("held")).count() == 0
    assert score_documents(docs, F.lit(True)).where("n_known > 0").count() == 0


def test_trie_finds_what_it_holds(tmp_path):
    rng = np.random.RandomState(5)
    for values in ([], [0], [7], [0, 0, 3], np.sort(rng.randint(0, 2**62, 3000)), np.arange(200)):
        values = np.array(values, np.uint64)
        head, low, high = Increasing.pack(values)
        stored = Increasing(int(head[0]), int(head[1]), low, high)
        assert (stored[np.arange(len(values))] == values).all()
    pairs = np.unique((rng.zipf(1.5, 5000) % 900).astype(np.uint64) << np.uint64(32) | rng.randint(0, 2**32, 5000).astype(np.uint64))
    codes = rng.randint(1, 256, len(pairs))
    path = tmp_path / "pairs"
    path.write_bytes(PairTrie.pack(pairs, codes))
    trie = PairTrie.open(str(path))
    assert (trie.find(pairs) == codes).all()
    others = np.setdiff1d(np.concatenate([pairs + np.uint64(1), rng.randint(0, 2**45, 1000).astype(np.uint64)]), pairs)
    assert not trie.find(others).any()
    shares = 10.0 ** -rng.uniform(0, 12, 100)
    assert np.abs(np.log10(from_code(to_code(shares)) / shares)).max() < 0.026


def test_triples_are_found_below_their_pairs():
    rng = np.random.RandomState(6)
    triples = np.unique(rng.randint(0, 30, (4000, 3)), axis=0).astype(np.uint64)
    held = rng.rand(len(triples)) < 0.5
    pairs, words = (triples[:, 0] << np.uint64(32)) | triples[:, 1], triples[:, 2]
    codes = rng.randint(1, 256, len(triples)) * held
    trie = TripleTrie(TripleTrie.pack(pairs[held], words[held], codes[held]))
    assert (trie.find(pairs, words) == codes).all()
    assert not TripleTrie(TripleTrie.pack(pairs[:0], words[:0], codes[:0])).find(pairs, words).any()


def test_questions_take_few_bytes(spark):
    rng = np.random.RandomState(7)
    # Made-up texts with as few frequent and as many rare words as real ones.
    texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 2000) % 50_000) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").coalesce(1).withColumn("held", F.lit(False))
    chunks = language_model._chunks(docs.select("key", "held", "text"), 10**6).withColumn("chunk", F.lit(0).cast("long"))
    sizes = [sum(len(r[c]) for c in language_model._ASKED) for r in language_model._questions(chunks, 4).collect()]
    assert sum(sizes) < 10 * 50 * 2001
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    with shuffles_dropped(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == before


class _Asked:
    """Stands for grouped questions and hands back the function that answers one group."""

    def groupBy(self, _):
        return self

    def applyInArrow(self, answer, _):
        return answer


def test_a_shard_is_answered_in_little_memory(spark, monkeypatch):
    monkeypatch.setattr(language_model, "KEYS_AT_ONCE", 20_000, raising=False)
    rng = np.random.RandomState(8)
    # Made-up texts of mostly different triples.
    texts = [" ".join(f"w{n}" for n in rng.randint(0, 2000, 10_000)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").coalesce(1).withColumn("held", F.lit(False))
    chunks = language_model._chunks(docs.select("key", "held", "text"), 10**5).withColumn("chunk", F.monotonically_increasing_id())
    questions = language_model._questions(chunks, 1).toArrow()
    answer = language_model._answers(_Asked(), 300_030)
    tracemalloc.start()
    answers = answer(questions)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert answers["vocabulary"].to_pylist()[0] == 2001
    assert peak < 90 * 300_030
