"""Score documents with a language model of word triples learned from the corpus.

Neither the model nor the vocabulary has to fit into one machine:

1. Tasks put documents together in chunks of about ``CHUNK_TOKENS`` tokens and
   list each chunk's distinct words, pairs and triples of neighbouring words
   with how often the learning documents have them.
2. All of them are dealt to shards by hash.  A shard adds up the counts of all
   chunks, builds a trie of its triples, and answers each chunk in the order it
   asked: exact counts for words and pairs, one byte for the probability of a
   triple.
3. Every chunk scores its documents with the answers.

Pairs and triples are dealt one by one, so a frequent context spreads over all
shards, and a frequent pair arrives once from each chunk.

A word w after a word v has the probability
p(w | v) = (c(v, w) + m p(w)) / (c(v) + m), where c counts in the learning
documents, p(w) is the smoothed share of w among all tokens and m is ``PRIOR``.
After two words u and v it has the probability
(c(u, v, w) + m p(w | v)) / (c(u, v) + m), so the fewer times both were seen,
the more the pair decides.  The first word of a text has only p(w | v).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.ngram_trie import TripleTrie, from_code, to_code
from shopsight.llm.words import RollingHash, find_words, lower_table, mix, slices, spaced_words
from shopsight.session import freeze, shuffles_dropped
from shopsight.sources.tables import read_source

CHUNK_TOKENS = 1 << 21
SHARD_PAIRS = 3_000_000
# What a shard sorts at once, which bounds the memory of its task.
KEYS_AT_ONCE = 400_000
PRIOR = 200.0
FLOOR = 0.1
# Stands for the end of a text, and so for what precedes the first word.
END = np.uint64(0x1234567)


def _packed(values: np.ndarray) -> bytes:
    """Numbers, compressed with their bytes of equal weight together."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, count: int, kind) -> np.ndarray:
    if not count:
        return np.zeros(0, kind)
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).reshape(-1)


def _chunks(docs: DataFrame, chunk_tokens: int) -> DataFrame:
    """Documents put together: keys, roles and lengths, the distinct words, and every token as a place among them."""

    def gather(batches):
        keys, held, sizes, hashes, waiting = [], [], [], [], 0

        def row():
            words, tokens, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            # Frequent words come first, so that most places are small numbers.
            order = np.argsort(-counts)
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            words, packed = words[order], _packed(rank[tokens])
            columns = [pa.concat_arrays(keys)], [pa.concat_arrays(held)], [np.concatenate(sizes)], [words.tobytes()], [packed]
            kinds = pa.list_(keys[0].type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["keys", "held", "sizes", "words", "tokens"])

        for batch in batches:
            rolling = RollingHash()
            for first, last, data, offsets in slices(batch.column(2)):
                with np.errstate(over="ignore"):
                    words = find_words(lower_table()[data], offsets, spaced_words(), rolling)
                keys.append(batch.column(0).slice(first, last - first))
                held.append(batch.column(1).slice(first, last - first))
                sizes.append(np.diff(words.bounds) + 1)
                hashes.append(np.insert(words.hashes, words.bounds[1:], END))
                waiting += len(hashes[-1])
                if waiting >= chunk_tokens:
                    yield row()
                    keys, held, sizes, hashes, waiting = [], [], [], [], 0
        if keys:
            yield row()

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(gather, f"keys array<{kind}>, held array<boolean>, sizes array<bigint>, words binary, tokens binary")


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them."""
    distinct, place = np.unique(values, return_inverse=True)
    return distinct, place.astype(np.int32)


class _Chunk:
    """The tokens of a stored chunk, and the distinct words, pairs and triples it asks about."""

    def __init__(self, row: dict, shards: int) -> None:
        self.sizes = np.array(row["sizes"], np.int64)
        self.held = np.array(row["held"], bool)
        words = np.frombuffer(row["words"], np.uint64)
        self.words, place = np.unique(words, return_inverse=True)
        # A chunk has far fewer than 2**31 tokens; smaller numbers halve the memory of a task.
        self.tokens = place.astype(np.int32)[_unpacked(row["tokens"], int(self.sizes.sum()), "<u4")]
        end = np.searchsorted(self.words, END)
        # Every text ends with the end token, so the token before a text is one too.
        self.before = np.concatenate([np.array([end], np.int32), self.tokens[:-1]])
        self.short, short_of = np.unique((self.words >> np.uint64(32)).astype("<u4"), return_inverse=True)
        pairs, self.pair_of = _distinct(short_of[self.before] * len(self.short) + short_of[self.tokens])
        # The places of both words of a pair among the short hashes.
        self.pair_words = (pairs // max(len(self.short), 1)).astype(np.int32), (pairs % max(len(self.short), 1)).astype(np.int32)
        self.pairs = _joined(*(self.short[x] for x in self.pair_words))
        # The tokens with two words before them in their text.
        later = np.ones(len(self.tokens), bool)
        later[np.cumsum(self.sizes) - self.sizes] = False
        self.later = np.flatnonzero(later).astype(np.int32)
        triples, self.triple_of = _distinct(self.pair_of[self.later - 1] * np.int64(len(self.words)) + self.tokens[self.later])
        self.context_of, self.last = (triples // len(self.words)).astype(np.int32), short_of[triples % len(self.words)].astype(np.int32)
        with np.errstate(over="ignore"):
            self.word_shard, self.pair_shard, self.triple_shard = (
                (mix(x + np.uint64(1)) >> np.uint64(33)).astype(np.int32) % np.int32(shards)
                for x in (self.words, self.pairs, mix(self.pairs[self.context_of]) + self.short[self.last])
            )

    def asked(self, of_shard: np.ndarray):
        """Shards and the places of what is asked of each, in order."""
        order = np.argsort(of_shard, kind="stable")
        cuts = np.flatnonzero(np.diff(of_shard[order])) + 1
        groups = np.split(order, cuts) if len(order) else []
        return {int(of_shard[g[0]]): g for g in groups}


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first.astype(np.uint64) << np.uint64(32)) | second.astype(np.uint64)


def _small(values: np.ndarray) -> bytes:
    """How many numbers there are, and the numbers packed."""
    return len(values).to_bytes(4, "little") + _packed(values.astype("<u4"))


def _from_small(data: bytes) -> np.ndarray:
    return _unpacked(data[4:], int.from_bytes(data[:4], "little"), "<u4")


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_from_small(data), dtype=np.int64)


def _steps(values: np.ndarray) -> bytes:
    """Numbers below 2**32 that mostly increase, as steps modulo 2**32."""
    return _small(np.diff(values.astype(np.int64), prepend=0) & 0xFFFFFFFF)


# Pairs and triples are places in ``names``, the short hashes of their words; first words increase, and are places
# in the sorted names.
_ASKED = ["words", "word_counts", "names", "pair_first", "pair_second", "pair_counts", "first", "second", "last", "triple_counts"]


def _questions(chunks: DataFrame, shards: int) -> DataFrame:
    """For every chunk and shard: the words, pairs and triples asked about, with their counts in learning documents."""

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row, shards)
                learned = np.repeat(~chunk.held, chunk.sizes)
                word_counts = np.bincount(chunk.tokens[learned], minlength=len(chunk.words))
                pair_counts = np.bincount(chunk.pair_of[learned], minlength=len(chunk.pairs))
                triple_counts = np.bincount(chunk.triple_of[learned[chunk.later]], minlength=len(chunk.last))
                words, pairs, triples = (chunk.asked(x) for x in (chunk.word_shard, chunk.pair_shard, chunk.triple_shard))
                none, place = np.zeros(0, np.int64), np.zeros(len(chunk.short), np.int64)
                for shard in sorted({*words, *pairs, *triples}):
                    w, p, t = (x.get(shard, none) for x in (words, pairs, triples))
                    context = chunk.context_of[t]
                    used = [x[k] for k in (p, context) for x in chunk.pair_words] + [chunk.last[t]]
                    times = np.bincount(np.concatenate(used), minlength=len(chunk.short))
                    names = np.flatnonzero(times)
                    place[names] = np.arange(len(names))
                    pair_first, first = place[used[0]], place[used[2]]
                    # Words that occur about twice as often come earlier, so that most places are small numbers.
                    names = names[np.argsort(-np.log2(times[names]).astype(np.int64), kind="stable")]
                    place[names] = np.arange(len(names))
                    pair_second, second, last = (place[used[k]] for k in (1, 3, 4))
                    asked = [
                        chunk.words[w].tobytes(), _small(word_counts[w]), _steps(chunk.short[names]),
                        _steps(pair_first), _small(pair_second), _small(pair_counts[p]),
                        _steps(first), _small(second), _small(last), _small(triple_counts[t]),
                    ]
                    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * len(asked)]
                    yield pa.RecordBatch.from_arrays([pa.array([f], t) for f, t in zip([shard, row["chunk"], *asked], kinds, strict=True)], ["shard", "chunk", *_ASKED])

    return chunks.mapInArrow(ask, f"shard bigint, chunk bigint, {', '.join(f'{c} binary' for c in _ASKED)}")


def _parts(keys: np.ndarray):
    """The places of about ``KEYS_AT_ONCE`` keys at a time; equal keys come together."""
    parts = -(-len(keys) // KEYS_AT_ONCE)
    with np.errstate(over="ignore"):
        part = ((mix(keys) >> np.uint64(33)) % np.uint64(max(parts, 1))).astype(np.uint32)
    for k in range(parts):
        yield np.flatnonzero(part == k)


def _totals(keys: np.ndarray, packed_counts: list[bytes]) -> tuple[np.ndarray, int]:
    """For every key the sum of the counts of its equals, and how many distinct keys have any."""
    counts, found, known = np.concatenate([_from_small(c) for c in packed_counts]), np.zeros(len(keys), np.int64), 0
    for at in _parts(keys):
        distinct, back = np.unique(keys[at], return_inverse=True)
        totals = np.bincount(back, counts[at], len(distinct)).astype(np.int64)
        found[at] = totals[back]
        known += int((totals > 0).sum())
    return found, known


def _answers(questions: DataFrame, learned_tokens: int) -> DataFrame:
    """What the shards know about the words, pairs and triples of each chunk; ``vocabulary`` counts a shard's words once."""

    def pairs_of(rows: list[dict], names: list[np.ndarray], first: str, second: str) -> np.ndarray:
        return np.concatenate([_joined(np.sort(short)[_from_steps(r[first])], short[_from_small(r[second])]) for r, short in zip(rows, names, strict=True)])

    def triple_codes(rows: list[dict], names: list[np.ndarray]) -> np.ndarray:
        contexts = pairs_of(rows, names, "first", "second")
        last = np.concatenate([short[_from_small(r["last"])] for r, short in zip(rows, names, strict=True)])
        counts = np.concatenate([_from_small(r["triple_counts"]) for r in rows])
        codes = np.zeros(len(last), np.uint8)
        with np.errstate(over="ignore"):
            keys = mix(contexts) + last
        for at in _parts(keys):
            pairs, place = np.unique(contexts[at], return_inverse=True)
            triples, back = np.unique(_joined(place, last[at]), return_inverse=True)
            totals = np.bincount(back, counts[at], len(triples)).astype(np.int64)
            before, words = pairs[(triples >> np.uint64(32)).astype(np.int64)], triples & np.uint64(0xFFFFFFFF)
            learned = totals > 0
            trie = TripleTrie(TripleTrie.pack(before[learned], words[learned], to_code(totals[learned] / learned_tokens)))
            codes[at] = trie.find(before, words)[back]
        return codes

    def by_chunk(values: np.ndarray, rows: list[dict], counts: str) -> pa.Array:
        """The values of each chunk, packed; a chunk has as many as it sent ``counts``."""
        ends = np.cumsum([int.from_bytes(r[counts][:4], "little") for r in rows])
        return pa.array([_packed(x) for x in np.split(values, ends[:-1])], pa.binary())

    def answer(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        names = [_from_steps(r["names"]).astype(np.uint32) for r in rows]
        words, known = _totals(np.concatenate([np.frombuffer(r["words"], np.uint64) for r in rows]), [r["word_counts"] for r in rows])
        words = by_chunk(words, rows, "word_counts")
        pairs, _ = _totals(pairs_of(rows, names, "pair_first", "pair_second"), [r["pair_counts"] for r in rows])
        pairs = by_chunk(pairs, rows, "pair_counts")
        return pa.table(
            {
                "chunk": table["chunk"],
                "shard": table["shard"],
                "words": words,
                "pairs": pairs,
                "triples": by_chunk(triple_codes(rows, names), rows, "triple_counts"),
                "vocabulary": pa.array([known, *[0] * (len(rows) - 1)], pa.int64()),
            }
        )

    return questions.groupBy("shard").applyInArrow(answer, "chunk bigint, shard bigint, words binary, pairs binary, triples binary, vocabulary bigint")


def score_documents(
    docs: DataFrame,
    held_out,
    key: str = "doc_id",
    text: str = "text",
    chunk_tokens: int = CHUNK_TOKENS,
    shard_pairs: int = SHARD_PAIRS,
) -> DataFrame:
    """One row per row of ``docs`` with its log10 probability under the triple model and under single words.

    The model learns from the rows where the condition ``held_out`` isn't true.
    Null and empty texts are the end token alone; repeated rows count as often
    as they occur; other columns are not read.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(held_out, F.lit(False)).alias("held"), docs[text].alias("text"))
    chunks = freeze(_chunks(rows, chunk_tokens).withColumn("chunk", F.monotonically_increasing_id()))
    sizes = F.arrays_zip("held", "sizes")
    learned = F.aggregate(sizes, F.lit(0).cast("long"), lambda s, x: s + F.when(x["held"], 0).otherwise(x["sizes"]))
    everything = F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x)
    n, tokens = chunks.agg(F.sum(learned), F.sum(everything)).first()
    n, shards = n or 0, max(1, -(-(tokens or 0) // shard_pairs))
    with shuffles_dropped(docs.sparkSession):
        answers = _answers(_questions(chunks, shards), max(n, 1))
    answers = freeze(answers)
    vocabulary = answers.agg(F.sum("vocabulary")).first()[0] or 0
    all_tokens = n + FLOOR * (vocabulary + 1)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        chunk = _Chunk(row, shards)
        counts, together, codes = (np.zeros(len(x), t) for x, t in ((chunk.words, np.int64), (chunk.pairs, np.int64), (chunk.last, np.uint8)))
        words, pairs, triples = (chunk.asked(x) for x in (chunk.word_shard, chunk.pair_shard, chunk.triple_shard))
        for reply in right.to_pylist():
            if reply["shard"] in words:
                counts[words[reply["shard"]]] = _unpacked(reply["words"], len(words[reply["shard"]]), np.int64)
            if reply["shard"] in pairs:
                together[pairs[reply["shard"]]] = _unpacked(reply["pairs"], len(pairs[reply["shard"]]), np.int64)
            if reply["shard"] in triples:
                codes[triples[reply["shard"]]] = _unpacked(reply["triples"], len(triples[reply["shard"]]), np.uint8)
        share = (counts + FLOOR) / all_tokens
        together = together[chunk.pair_of]
        after = (together + PRIOR * share[chunk.tokens]) / (counts[chunk.before] + PRIOR)
        context = together[chunk.later - 1]
        # A rounded probability can stand for more triples than there are pairs.
        all_three = np.minimum(from_code(codes)[chunk.triple_of] * n, context)
        after[chunk.later] = (all_three + PRIOR * after[chunk.later]) / (context + PRIOR)
        begins = np.concatenate([[0], np.cumsum(chunk.sizes)[:-1]])
        return pa.table(
            {
                "key": left["keys"].combine_chunks().flatten() if isinstance(left["keys"], pa.ChunkedArray) else left["keys"].flatten(),
                "held_out": pa.array(chunk.held),
                "n_tokens": pa.array(chunk.sizes),
                "n_known": pa.array(np.add.reduceat((counts > 0)[chunk.tokens].astype(np.int64), begins)),
                "train_tokens": pa.array(np.full(len(begins), n)),
                "base_score": pa.array(np.add.reduceat(np.log10(share)[chunk.tokens], begins)),
                "score": pa.array(np.add.reduceat(np.log10(after), begins)),
            }
        )

    kind = rows.schema["key"].dataType.simpleString()
    schema = f"key {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, schema)
    return scored.withColumnRenamed("key", key)


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the corpus with a model that learns from nine tenths of it, chosen by a checksum of the id."""
    docs = read_source(spark, source_dir, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 10 == 0
    return score_documents(docs, held_out)
