"""The hash tree of a dataset against a plain one."""

from __future__ import annotations

import hashlib

from shopsight.llm.merkle import DOCUMENT_FIELDS, dataset_proofs, proof_hash
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part string, leaf int, digest string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: dict) -> str:
    values = [None if row[f] is None else str(row[f]) for f in DOCUMENT_FIELDS]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some nodes and, for each, its siblings on the way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i // 16 * 16
            proofs[leaf] += nodes[run:i] + nodes[i + 1 : run + 16]
            at[leaf] = i // 16
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def plain_proofs(rows: list[dict]) -> list[tuple]:
    parts: dict = {}
    for row in rows:
        parts.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, plain_leaf(row)))
    names = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    climbed = {s: climb([leaf for *_, leaf in sorted(parts[s])]) for s in names}
    root, upper = climb([climbed[s][0] for s in names])
    out = []
    for s, above in zip(names, upper, strict=True):
        for (known, key, leaf), proof in zip(sorted(parts[s]), climbed[s][1], strict=True):
            out.append((key if known else None, leaf, climbed[s][0], root, sha("".join(proof + above))))
    return sorted(out, key=str)


def made_rows(sizes: dict) -> list[dict]:
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            text = [None, "", "Ünïcode Text", f"text {i} " * (i % 5), "x" * 5000][i % 5]
            rows.append({"doc_id": len(rows) * 7 % 1009, "text": text, "lang": "en" if i % 3 else None, "source": source, "n_chars": i})
    return rows


def frame_of(spark, rows):
    return spark.createDataFrame([(*(r[f] for f in ("doc_id", "text", "lang", "source", "n_chars")), "x", 1, "y") for r in rows], SCHEMA).repartition(5)


def found_proofs(frame):
    got = dataset_proofs(frame).select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")), "verified").collect()
    assert all(r.verified for r in got)
    return sorted((tuple(r)[:-1] for r in got), key=str)


def test_proofs_of_parts_of_all_sizes(spark):
    # Runs that are full, short and of one node, at every level; more than 16 parts.
    rows = made_rows({None: 17, "": 1, "b": 300, "a": 16, "é": 257, "z": 33, **{f"s{k}": 1 + k % 2 for k in range(14)}})
    assert found_proofs(frame_of(spark, rows)) == plain_proofs(rows)


def test_missing_and_repeated_rows(spark):
    rows = made_rows({"one": 40})
    rows += rows[:5] + [{**rows[0], "doc_id": None}] * 2 + [{**rows[3], "text": "another text"}]
    assert found_proofs(frame_of(spark, rows)) == plain_proofs(rows)
    assert found_proofs(frame_of(spark, rows[:1])) == plain_proofs(rows[:1])
    assert dataset_proofs(frame_of(spark, rows).limit(0)).count() == 0


def test_altered_copies_are_found(spark):
    rows = made_rows({"a": 50, "b": 20})
    frame = frame_of(spark, rows).withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    found = {r.doc_id: r.verified for r in dataset_proofs(frame, received={"text": "copy"}).collect()}
    assert found == {r["doc_id"]: r["doc_id"] % 2 == 1 or r["text"] is None for r in rows}
