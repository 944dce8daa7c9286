"""Pack documents into training sequences of fixed length with little padding.

Documents are encoded and cut where they are longer than a sequence.  The
pieces are dealt at random into groups of limited size, and every group is
packed by itself: a best-fit pass gives a first packing, then a local search
works on the sequences that have room left.  It takes the emptiest one and
moves its pieces into fuller ones, or exchanges one or two of them for a
shorter piece there.  Each step makes a full sequence fuller and an empty one
emptier, so the sum of squared fills rises until sequences become empty and go.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.tokens import read_tokenizer, text_encoder, text_slices
from shopsight.session import freeze
from shopsight.sources.tables import read_source

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000


def best_fit(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of every size, from the largest on into the fullest bin that still has room for it."""
    bins = np.zeros(len(sizes), np.int64)
    free: dict[int, list[int]] = {}
    spaces, count = 0, 0
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        wide = spaces >> size
        if wide:
            space = size + (wide & -wide).bit_length() - 1
            place = free[space].pop()
            if not free[space]:
                spaces ^= 1 << space
        else:
            space, place, count = room, count, count + 1
        bins[k] = place
        if left := space - size:
            free.setdefault(left, []).append(place)
            spaces |= 1 << left
    return bins


def _improve(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, room: int, target: int) -> bool:
    """One step that takes tokens out of bin ``target`` into a bin at least as full; False if there is none."""
    own = np.flatnonzero(bins == target)
    own = own[np.argsort(-sizes[own])]
    free = room - fill
    others = np.flatnonzero((fill >= fill[target]) & (free > 0) & (np.arange(len(fill)) != target))
    if not len(others):
        return False
    for k in own:
        fits = others[free[others] >= sizes[k]]
        if len(fits):
            to = fits[np.argmin(free[fits])]
            bins[k] = to
            fill[to] += sizes[k]
            fill[target] -= sizes[k]
            return True
    there = np.flatnonzero(np.isin(bins, others))
    limit = sizes[there] + free[bins[there]]
    # Pieces of one size are interchangeable, so two of each are enough.  A sequence has room
    # for few different sizes (63 of them fill 2048 tokens), which bounds the pairs.
    some = own[np.r_[[True] * min(2, len(own)), sizes[own[2:]] != sizes[own[:-2]]].astype(bool)]
    for group in [*((k,) for k in some), *combinations(some, 2)]:
        size = sizes[list(group)].sum()
        gain = np.where((sizes[there] < size) & (limit >= size), size - sizes[there], 0)
        if gain.any():
            back = there[np.argmax(gain)]
            to, moved = bins[back], gain.max()
            bins[list(group)], bins[back] = to, target
            fill[to] += moved
            fill[target] -= moved
            return True
    return False


def local_search(sizes: np.ndarray, bins: np.ndarray, room: int) -> np.ndarray:
    """A packing with at most as many bins as ``bins``, numbered from 0."""
    bins = bins.copy()
    fill = np.bincount(bins, sizes).astype(np.int64)
    # With fewer tokens of free room than a sequence holds, no bin can become empty.
    open_bins = np.flatnonzero(fill < room)
    while len(open_bins) > 1 and (room - fill[open_bins]).sum() >= room:
        inside = np.flatnonzero(np.isin(bins, open_bins))
        names, local = np.unique(bins[inside], return_inverse=True)
        local_fill = fill[names]
        target = int(np.argmin(local_fill))
        while local_fill[target] and _improve(sizes[inside], local, local_fill, room, target):
            pass
        bins[inside], fill[names] = names[local], local_fill
        # A bin that can't be emptied further is done.
        open_bins = np.flatnonzero((fill < room) & (fill > 0) & np.isin(np.arange(len(fill)), open_bins) & (np.arange(len(fill)) != names[target]))
    return np.unique(bins, return_inverse=True)[1]


def token_pieces(docs: DataFrame, definition: str, end_id: int, length: int) -> DataFrame:
    """One row for each piece of a document: its key, number, first token, length and checksum.

    The first piece takes what the others, which are full, leave.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches):
        encode = text_encoder(shared.value)
        for batch in batches:
            rows, pieces = [], []
            for first, texts in text_slices(batch.column(1).to_pylist()):
                ids, begins = encode(texts, end_id)
                ids = ids.astype("<u4")
                for k, (begin, end) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)):
                    cuts = [begin, *range(begin + ((end - begin - 1) % length + 1), end + 1, length)]
                    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(first + k)
                        pieces.append((n, a - begin, b - a, zlib.crc32(ids[a:b])))
            columns = list(zip(*pieces, strict=True)) or [[]] * 4
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *arrays], [key, *names])

    key, names = docs.columns[0], ["piece", "start", "length", "ids_crc32"]
    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(
    docs: DataFrame,
    definition: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Every piece of every row of ``docs`` with its sequence and its place there.

    Null and empty texts are the end token alone; repeated rows and null keys
    are packed row by row; other columns are not read.
    """
    pieces = freeze(token_pieces(docs.select(docs[key], docs[text]), definition, end_id, length))
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    dealt = freeze(dealt)

    def place(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        bins = local_search(sizes, best_fit(sizes, length), length)
        order = np.argsort(bins, kind="stable")
        before = np.concatenate([[0], np.cumsum(sizes[order])])[:-1]
        heads = np.concatenate([[True], np.diff(bins[order]) > 0])
        offsets = np.empty(len(sizes), np.int64)
        offsets[order] = before - before[heads][np.cumsum(heads) - 1]
        names = (table["_group"].to_numpy() << 32) + bins
        return table.drop(["_group"]).append_column("sequence_id", pa.array(names)).append_column("offset", pa.array(offsets))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInArrow(place, f"{fields}, sequence_id bigint, offset bigint")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus packed into sequences of 2048 tokens of a byte-level vocabulary; id 0 ends a document."""
    return pack_documents(read_source(spark, source_dir, "documents"), read_tokenizer("byte_bpe_50k.json"), end_id=0)
