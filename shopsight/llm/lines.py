"""Delete passages that a corpus holds more than once, line by line.

The corpus is one long sequence of lines, each known by a hash.  Prefix
doubling names every stretch of 1, 2, 4, ... lines: the name of a stretch
combines the names of its two halves.  Any stretch is covered by two of these,
one from its start and one up to its end, so two stretches are equal when both
names are: they are suffixes of the sequence in one longest-common-prefix
interval.

A repeated run is deleted where it has at least ``LEAST_WORDS`` words, except
for its first occurrence.  Every such run is the union of the shortest
stretches with that many words that start or end at its lines, so only those
are compared.  They have at most ``LEAST_WORDS`` lines, which bounds the number
of doublings whatever the length of the runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.session import freeze
from shopsight.sources.tables import read_source

LEAST_WORDS = 50
_WORD = r"[^\x20\x09-\x0D]+"


def _borders(docs: DataFrame) -> DataFrame:
    """One row per border between lines with a word: the words and characters before it and the next line's name."""
    facts = F.transform(
        F.split("_text", "\n"),
        lambda line, k: F.struct(
            F.regexp_count(line, F.lit(_WORD)).cast("long").alias("words"),
            F.length(line).cast("long").alias("chars"),
            F.xxhash64(line).alias("name"),
            k.alias("line"),
        ),
    )
    filled = F.filter(facts, lambda fact: fact["words"] > 0)
    end = F.array(F.struct(*[F.lit(0).cast("long").alias(c) for c in ("words", "chars", "name")], F.size(F.split("_text", "\n")).alias("line")))
    texts = docs.where(F.col("_text").rlike(_WORD)).select("_id", "_hash", F.concat(filled, end).alias("facts"))
    # Repeated rows are one document: their borders would mix in the windows.
    rows = texts.dropDuplicates(["_id", "_hash"]).select("_id", "_hash", F.posexplode("facts").alias("at", "fact"))
    before = Window.partitionBy("_id", "_hash").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    totals = {c: F.coalesce(F.sum(f"fact.{c}").over(before), F.lit(0)) for c in ("words", "chars")}
    return rows.select("_id", "_hash", "at", "fact.line", F.col("fact.name").alias("from_0"), *[v.alias(k) for k, v in totals.items()])


def _stretches(docs: DataFrame, least_words: int) -> DataFrame:
    """The shortest stretches of ``least_words`` words that start or end at a line, with their two names."""
    text = Window.partitionBy("_id", "_hash")
    order, borders = text.orderBy("at"), _borders(docs)
    levels = range(least_words.bit_length())
    for k in levels[1:]:
        second_half = F.lead(f"from_{k - 1}", 1 << (k - 1)).over(order)
        borders = borders.withColumn(f"from_{k}", F.xxhash64(f"from_{k - 1}", second_half))
    borders = borders.select(
        "_id", "_hash", "at", "line", "words", "chars",
        F.array(*[f"from_{k}" for k in levels]).alias("starting"),
        F.array(*[F.lag(f"from_{k}", 1 << k).over(order) for k in levels]).alias("ending"),
        (-F.col("words")).alias("_back"),
    )
    here = F.struct("at", "line", "chars", "starting", "ending")
    enough = (Window.unboundedPreceding, -least_words)
    borders = borders.select(
        "_id", "_hash", here.alias("here"),
        F.min(here).over(text.orderBy("_back").rangeBetween(*enough)).alias("until"),
        F.max(here).over(text.orderBy("words").rangeBetween(*enough)).alias("since"),
    )
    pair = F.explode(F.array(F.struct(F.col("here").alias("a"), F.col("until").alias("b")), F.struct(F.col("since").alias("a"), F.col("here").alias("b"))))
    pairs = borders.select("_id", "_hash", pair.alias("run")).where("run.a is not null and run.b is not null").select("_id", "_hash", "run.*")
    lines = F.col("b.at") - F.col("a.at")
    level = F.floor(F.log2(lines.cast("double"))).cast("int")
    return pairs.select(
        "_id", "_hash", F.col("a.line").alias("start"), F.col("b.line").alias("end"),
        F.xxhash64(lines, F.col("b.chars") - F.col("a.chars"), F.get("a.starting", level)).alias("head"),
        F.get("b.ending", level).alias("tail"),
    )


def delete_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` without the later copies of repeated runs of lines, and ``deleted_lines`` with the number deleted.

    Copies are ordered by key, then by place in the text.  Lines without a
    word don't part a run; those in or right after a deleted run go with it.  Null texts stay null; rows equal in key and
    text count as one document and keep the same lines; a column
    ``deleted_lines`` of ``docs`` is replaced; no rows give no rows.
    """
    ids = docs.select(docs[key].alias("_id"), F.xxhash64(docs[text]).alias("_hash"), docs[text].alias("_text"))
    runs = freeze(_stretches(ids, least_words))
    place = F.struct("_id", "_hash", "start")
    first = runs.groupBy("head", "tail").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = runs.join(first.drop("last"), ["head", "tail"]).where(place > F.col("first"))
    gone = later.groupBy("_id", "_hash").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))).alias("_gone")
    )
    # Only columns are used inside the filter: an expression there would run again for every line.
    left = F.array_join(F.filter(F.split(docs[text], "\n"), lambda line, k: ~F.array_contains(gone["_gone"], k)), "\n")
    joined = docs.join(gone, docs[key].eqNullSafe(gone["_id"]) & (F.xxhash64(docs[text]) == gone["_hash"]), "left")
    kept = [F.when(gone["_gone"].isNull(), docs[c]).otherwise(left).alias(c) if c == text else docs[c] for c in docs.columns if c != "deleted_lines"]
    return joined.select(*kept, F.coalesce(F.size("_gone"), F.lit(0)).alias("deleted_lines"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document of the corpus with later copies of repeated passages deleted."""
    docs = read_source(spark, source_dir, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs)
