"""Token ids of many texts, by a tokenizer definition of the tokenizers library.

A plain byte-level BPE definition runs on tiktoken, which merges the same
vocabulary several times faster.  For all others, texts are cut into pieces
that the tokenizer encodes independently: each distinct piece goes through the
tokenizers library once, and texts are put together from the ids of theirs.
Both give exactly the ids that the library gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Ids kept in memory before the table of pieces starts afresh.
TABLE_IDS = 3_000_000

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# A run of letters ends a piece before white space and ASCII marks other than
# the apostrophe, which can join the letters behind it.
_RUN = rf"[{_LETTERS}]++(?=[\s!-&(-@\[-`{{-~]|\Z)"
SPACED_PIECES = re.compile(rf" ?{_RUN}| ?\S+|\s+(?!\S)|\s+")
WORD_PIECES = re.compile(rf"{_RUN}|\S+")

# Texts with these go through the library whole: names of special tokens,
# separators that only Python takes for white space, and the capital sigma,
# whose lower case depends on its place.
_WHOLE = re.compile("<\\||[\x1c-\x1f]|Σ")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer, to travel with the tasks; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


# How byte-level vocabularies of this kind split a text.
_BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ByteEncoder:
    """Encodes texts by a byte-level definition without normalisation."""

    def __init__(self, definition: dict) -> None:
        named, of = {t["content"]: t["id"] for t in definition["added_tokens"]}, _byte_characters()
        ranks = {bytes(of[c] for c in token): n for token, n in definition["model"]["vocab"].items() if token not in named}
        self.encoding = tiktoken.Encoding("corpus", pat_str=_BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=named)
        self.named = re.compile("|".join(map(re.escape, named)) or r"(?!)")

    def __call__(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        parts, ends = [], [0]
        for text in texts:
            named = self.named.search(text or "")
            ids = self.encoding.encode(text, allowed_special="all") if named else self.encoding.encode_ordinary(text or "")
            ids.append(end_id)
            parts.append(np.array(ids, np.uint32))
            ends.append(ends[-1] + len(ids))
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.array(ends)


class EndedWordEncoder:
    """Encodes texts by a byte-level definition that drops case and white space and marks the ends of words.

    No word holds a blank, so a blank stands for the mark and tiktoken can
    merge the vocabulary.  Texts beyond ``PLAIN`` characters take the way of
    ``PieceEncoder``.
    """

    PLAIN = re.compile(r"[\x00-\x7fÀ-ÖØ-öø-ÿ‐-‧]*+")
    WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^ \t-\ra-zß-öø-ÿ0-9]+")

    def __init__(self, definition: str, parsed: dict) -> None:
        named, of = {t["content"] for t in parsed["added_tokens"]}, _byte_characters()
        mark = parsed["model"]["end_of_word_suffix"]
        ranks = {
            bytes(of[c] for c in token.removesuffix(mark)) + b" " * token.endswith(mark): n
            for token, n in parsed["model"]["vocab"].items() if token not in named
        }
        self.encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.definition = definition

    @cached_property
    def others(self) -> PieceEncoder:
        return PieceEncoder(self.definition, lower=True)

    def __call__(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        parts, others, end = [], [], np.array([end_id], np.uint32)
        for k, text in enumerate(texts):
            text = text or ""
            if "<|" not in text and self.PLAIN.fullmatch(text):
                words = " ".join([*self.WORDS.findall(text.lower()), ""])
                parts.append(np.array([*self.encoding.encode_ordinary(words), end_id], np.uint32))
            else:
                parts.append(end)
                others.append(k)
        ids, begins = self.others([texts[k] for k in others], end_id) if others else (end, np.zeros(1, np.int64))
        for k, a, b in zip(others, begins.tolist(), begins[1:].tolist(), strict=False):
            parts[k] = ids[a:b]
        return np.concatenate([np.zeros(0, np.uint32), *parts]), np.cumsum([0, *map(len, parts)])


def text_encoder(definition: str) -> ByteEncoder | EndedWordEncoder | PieceEncoder:
    """The encoder of a definition.

    Called with texts and an end token, it returns all ids back to back, each
    text's followed by the end token, and where each text begins; the last
    entry is the end.
    """
    parsed = json.loads(definition)
    steps = (parsed["normalizer"] or {}).get("normalizers", [])
    if not parsed["normalizer"] and parsed["pre_tokenizer"]["type"] == "ByteLevel" and not parsed["pre_tokenizer"]["add_prefix_space"]:
        return ByteEncoder(parsed)
    lower = any(s["type"] == "Lowercase" for s in steps)
    return EndedWordEncoder(definition, parsed) if lower and parsed["model"]["end_of_word_suffix"] else PieceEncoder(definition, lower)


class PieceEncoder:
    """Encodes texts piece by piece; ``lower`` says that the tokenizer drops case and white space."""

    def __init__(self, definition: str, lower: bool) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.lower = Tokenizer.from_str(definition), lower
        self.pieces = WORD_PIECES if lower else SPACED_PIECES
        self._reset()

    def _reset(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), [0]

    def _learn(self, pieces: list[str]) -> None:
        for k in range(0, len(pieces), 10_000):
            some = pieces[k : k + 10_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            self.place.update(zip(some, range(len(self.place), len(self.place) + len(some)), strict=True))
            start = self.ends[-1]
            self.ends.extend((start + np.cumsum([len(x) for x in found])).tolist())
            if self.ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), self.ends[-1]), np.uint32)])
            self.ids[start : self.ends[-1]] = list(chain.from_iterable(found))

    def __call__(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if self.ends[-1] > TABLE_IDS:
            self._reset()
        cut = [[t] if _WHOLE.search(t) else self.pieces.findall(t.lower() if self.lower else t) for t in (x or "" for x in texts)]
        if new := set(chain.from_iterable(cut)).difference(self.place):
            self._learn(list(new))
        counts = np.array([len(c) for c in cut], np.int64)
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum()))
        ends = np.array(self.ends)
        sizes = ends[places + 1] - ends[places]
        before = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.repeat(ends[places] - before[:-1], sizes) + np.arange(before[-1])]
        stops = before[np.cumsum(counts)]
        ids = np.insert(flat, stops, np.uint32(end_id)) if len(texts) else flat
        return ids, np.concatenate([[0], stops + np.arange(1, len(texts) + 1)])


def text_slices(texts: list[str | None], chars: int = 1 << 21):
    """Runs of texts of about ``chars`` characters, with their first row."""
    first = total = 0
    for row, text in enumerate(texts):
        total += len(text or "")
        if total >= chars:
            yield first, texts[first : row + 1]
            first, total = row + 1, 0
    if first < len(texts):
        yield first, texts[first:]
