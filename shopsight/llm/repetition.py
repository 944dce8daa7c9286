"""Quality rules that reject documents made of repeated text or of symbols.

For every document the rules measure which share of its word characters lies
in repeated lines, in its most frequent short word sequence, and in longer word
sequences that occur more than once.  Rolling hashes find the repeats: a
sequence of n words can only repeat where its first n - 1 words do, so each
length looks at the survivors of the length before.

Every document is judged on its own, so the work is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopsight.llm.words import (
    _BASE,
    RollingHash,
    Words,
    byte_table,
    find_words,
    mix,
    slices,
    spaced_words,
)
from shopsight.sources.tables import read_source


@dataclass(frozen=True)
class RepetitionRules:
    """Limits of a good document.

    Shares are of all word characters.  ``top`` limits what the most frequent
    sequence of n words may cover, ``repeated`` what all sequences of n words
    found twice or more may cover.  The limits leave room for one sentence said
    twice in a short document.  ``symbols`` is the most marks such as ``#`` or
    ``|`` for each word.
    """

    least_words: int = 50
    repeated_words_percent: int = 50
    symbols: float = 0.1
    lines: float = 0.3
    top: dict[int, float] = field(default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16})
    repeated: dict[int, float] = field(
        default_factory=lambda: {5: 0.35, 6: 0.34, 7: 0.33, 8: 0.32, 9: 0.31, 10: 0.30}
    )


MEASURES = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("word_chars", T.LongType()),
        T.StructField("n_symbols", T.LongType()),
        T.StructField("n_dup_lines", T.LongType()),
        T.StructField("n_repeat_words", T.LongType()),
        T.StructField("base_failed", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("line_share", T.DoubleType()),
        T.StructField("top_share", T.DoubleType()),
        T.StructField("repeated_share", T.DoubleType()),
    ]
)


def _repeats(words: Words, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For n = 2, 3, ...: first words of the n-word windows found twice or more in their text, and how often."""
    owner = words.text_of()
    limit = words.bounds[1:][owner]
    salt = mix(owner.astype(np.uint64) + np.uint64(1))
    at, rolled = np.arange(len(owner)), words.hashes
    for n in range(2, longest + 1):
        fits = at + n <= limit[at]
        at = at[fits]
        rolled = rolled[fits] * np.uint64(_BASE) + words.hashes[at + n - 1]
        keys = mix(rolled ^ salt[at])
        order = np.argsort(keys)
        keys = keys[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        runs = np.diff(np.append(heads, len(keys)))
        times = np.repeat(runs, runs)
        many = times > 1
        at, rolled = at[order][many], rolled[order][many]
        yield n, at, times[many]


def _covered(at: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``n`` words starting at one of ``at``."""
    edges = np.bincount(at, minlength=total + 1) - np.bincount(at + n, minlength=total + 1)
    return np.cumsum(edges[:total]) > 0


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: Words, rolling: RollingHash):
    """Lines with a word that equal an earlier line of their text: the text of each, and its first and last word."""
    lines = find_words(data, offsets, byte_table(b"\n"), rolling)
    first, last = np.searchsorted(words.starts, lines.starts), np.searchsorted(words.starts, lines.ends)
    filled = np.flatnonzero(last > first)
    owner = lines.text_of()[filled]
    keys = mix(lines.hashes[filled] ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    again = np.ones(len(filled), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return owner[again], first[filled][again], last[filled][again]


def measure(column: pa.Array, rules: RepetitionRules) -> dict[str, np.ndarray]:
    """The measures of every text of an Arrow string column."""
    rolling, table = RollingHash(), spaced_words()
    symbols = 1 - byte_table(b"#*$%&|<>")
    parts = []
    with np.errstate(over="ignore"):
        for first, last, data, offsets in slices(column):
            n, words = last - first, find_words(data, offsets, table, rolling)
            total, owner = len(words.hashes), words.text_of()
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            chars = points[words.ends] - points[words.starts]
            before = np.concatenate([[0], np.cumsum(chars)])
            marks = np.concatenate([[0], np.cumsum(symbols[data], dtype=np.int64)])
            out = {
                "n_words": np.diff(words.bounds),
                "word_chars": np.diff(before[words.bounds]),
                "n_symbols": np.diff(marks[offsets]),
            }
            all_chars = np.maximum(out["word_chars"], 1)
            of, start, end = _repeated_lines(data, offsets, words, rolling)
            out["n_dup_lines"] = np.bincount(of, minlength=n)
            out["line_share"] = np.bincount(of, before[end] - before[start], n) / all_chars
            bad = (out["line_share"] > rules.lines) | (out["n_symbols"] > rules.symbols * out["n_words"])
            out["top_share"], out["repeated_share"] = np.zeros(n), np.zeros(n)
            for size, at, times in _repeats(words, max([3, *rules.top, *rules.repeated])):
                if size == 3:
                    out["n_repeat_words"] = np.bincount(owner[_covered(at, size, total)], minlength=n)
                if size in rules.top:
                    share = np.zeros(n)
                    np.maximum.at(share, owner[at], times * (before[at + size] - before[at]))
                    share /= all_chars
                    out["top_share"] = np.maximum(out["top_share"], share)
                    bad |= share > rules.top[size]
                if size in rules.repeated:
                    inside = _covered(at, size, total)
                    share = np.bincount(owner[inside], chars[inside], n) / all_chars
                    out["repeated_share"] = np.maximum(out["repeated_share"], share)
                    bad |= share > rules.repeated[size]
            out["base_failed"] = (out["n_words"] < rules.least_words) | (
                100 * out["n_repeat_words"] > rules.repeated_words_percent * out["n_words"]
            )
            out["kept"] = ~(out["base_failed"] | bad)
            parts.append(out)
    kinds = {f.name: {"long": np.int64, "double": np.float64, "boolean": bool}[f.dataType.typeName()] for f in MEASURES}
    return {k: np.concatenate([np.zeros(0, t), *(p[k] for p in parts)]).astype(t) for k, t in kinds.items()}


def repetition_measures(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: RepetitionRules | None = None) -> DataFrame:
    """One row per row of ``docs``: its key, the measures and whether it is kept.

    Null and empty texts have no words and are rejected as too short; repeated
    rows and repeated or null keys are judged row by row; other columns are
    not read.  No rows give no rows.
    """
    rules = rules or RepetitionRules()

    def judge(batches):
        for batch in batches:
            found = measure(batch.column(1), rules)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], [key, *found])

    rows = docs.select(docs[key], docs[text])
    return rows.mapInArrow(judge, T.StructType([rows.schema[0], *MEASURES]))


def drop_repetitive(docs: DataFrame, text: str = "text", rules: RepetitionRules | None = None) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    rules, place = rules or RepetitionRules(), docs.columns.index(text)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(measure(batch.column(place), rules)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents of the corpus pass the repetition rules, with all measures."""
    return repetition_measures(read_source(spark, source_dir, "documents"))
