"""Encoding and packing against the tokenizers library and the packing's own promises."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopsight.llm.packing import _improve, best_fit, local_search, pack_documents, packed_sequences
from shopsight.llm.range_coder import decode, encode
from shopsight.llm.token_files import read_token_files, stored_documents, write_token_files, written_tokens
from shopsight.llm.tokens import PieceEncoder, read_tokenizer, text_encoder

ODD_TEXTS = ["", None, " ", "a  b\n\n c\td", "don't we'LL I'm x's", "É é Å ÎÏ Σας ΟΔΟΣ İi", "a\x1cb \x85 \xa0 c", "<|endoftext|> x<|startoftext|>", "123abc4.5 x,y;z", "日本語 text ½ ² _a_ emoji 🙂🙂", "  lead", "trail  ", "x" * 5000, "ªº µm ß ÿ Ÿ ŉ"]


@pytest.mark.parametrize(("name", "make"), [("word_bpe_49k.json", text_encoder), ("byte_bpe_50k.json", text_encoder), ("byte_bpe_50k.json", lambda d: PieceEncoder(d, False))])
def test_encoders_give_the_ids_of_the_library(spark, odd, name, make):
    definition = read_tokenizer(name)
    library, encode = Tokenizer.from_str(definition), make(definition)
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    ids, begins = encode(texts, 7)
    for text, a, b in zip(texts, begins, begins[1:], strict=False):
        assert ids[a:b].tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 7], text


def check_packing(rows, length):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length
    return len(sequences)


def test_packing_loses_nothing_and_wastes_little(spark, odd):
    rows = packed_sequences(spark, odd).collect()
    library = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for doc in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = sorted(pieces.pop(doc.doc_id))
        assert [p[0] for p in own] == list(range(len(own)))
        assert all(p[2] == 2048 for p in own[1:]) and sum(p[2] for p in own) == len(ids)
        assert all(zlib.crc32(ids[s : s + n]) == c for _, s, n, c in own)
    assert not pieces
    used = check_packing(rows, 2048)
    assert used <= 1.02 * sum(r.length for r in rows) / 2048 + 1


def test_packing_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, "a b c " * 9, 3), (1, "a b c " * 9, 3)], "doc_id long, text string, piece int")
    definition = read_tokenizer("byte_bpe_50k.json")
    rows = pack_documents(docs, definition, 0, length=8, group_pieces=3).collect()
    assert sum(r.start == 0 for r in rows) == 4
    check_packing(rows, 8)
    assert pack_documents(docs.limit(0), definition, 0).count() == 0


def test_local_search_empties_bins():
    for seed in range(5):
        sizes = np.random.RandomState(seed).randint(50, 700, 200)
        best = best_fit(sizes, 1000)
        for start, most in ((np.arange(200), 1.25 * sizes.sum() / 1000), (best, best.max() + 1)):
            fill = np.bincount(local_search(sizes, start, 1000), sizes)
            assert fill.max() <= 1000 and fill.all()
            assert len(fill) <= most


def test_range_coder_round_trip():
    rng = np.random.RandomState(1)
    cases = [np.zeros(0), [5], rng.randint(0, 49408, 10_000), rng.randint(0, 2**32, 9000), np.zeros(20_000), rng.zipf(1.3, 30_000) % 60_000, np.full(4096, 65535)]
    for ids in cases:
        ids = np.array(ids).astype(np.uint32)
        file = encode(ids)
        assert (decode(file) == ids).all()
    assert len(encode(np.tile(np.arange(50, dtype=np.uint32), 400))) < 20_000 / 4
    damaged = bytearray(encode(np.arange(9000, dtype=np.uint32)))
    damaged[len(damaged) // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode(bytes(damaged))


def test_written_tokens_are_those_of_the_library(spark, odd, scratch_dir):
    library = Tokenizer.from_str(read_tokenizer("word_bpe_49k.json"))
    start, expected = 0, []
    for doc in sorted(spark.read.parquet(f"{odd}/documents.parquet").collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in written_tokens(spark, odd).collect()) == expected
    docs = spark.createDataFrame([(None, "b a", 0), (2, None, 0), (1, "", 0), (2, "a", 0)], "doc_id long, text string, part int")
    files = write_token_files(docs, f"{scratch_dir}/made", read_tokenizer("word_bpe_49k.json"), 1)
    assert sorted((r.key or 0, len(r.ids)) for r in read_token_files(files).collect()) == [(0, 3), (1, 1), (2, 1), (2, 2)]
    assert stored_documents(write_token_files(docs.limit(0), f"{scratch_dir}/none", read_tokenizer("word_bpe_49k.json"), 1)).count() == 0


def test_exchanges_reach_small_pieces():
    # Only the two pieces of 2, behind eight larger ones, can make the other sequence fuller: in exchange for its 3.
    sizes, bins, fill = np.array([10] * 8 + [2, 2, 96, 3]), np.array([0] * 10 + [1, 1]), np.array([84, 99])
    assert _improve(sizes, bins, fill, 100, 0)
    assert fill.tolist() == np.bincount(bins, sizes).tolist() == [83, 100]
