"""Exact byte-pair encoding by backtracking, and decoding by an offset table.

The encoder never replays merges. An Aho-Corasick automaton gives the longest
token at every byte of a piece. The encoder takes the longest one that is
compatible with the token before it, tries shorter ones if it isn't, and steps
back if none fits; positions that led nowhere are not tried again. Two tokens
are compatible if no merge across their border comes before the merges that
build them. A sequence of tokens is what merging would give exactly if all
its neighbours are compatible.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Words whose ids a task remembers; all are dropped when there are more.
REMEMBERED = 1_000_000


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write the 256 bytes: printable
    Latin-1 characters stand for themselves, the others for U+0100 and following."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe:
    """Byte-level BPE from the text of a ``tokenizer.json`` file whose pieces are
    split by ``SPLIT``; strings of its added tokens are found in texts first."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        letters, vocab = byte_letters(), spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        raw = {t: t.encode() if t in added else bytes(letters[c] for c in t) for t in vocab}
        self.size = max([*vocab.values(), *added.values()]) + 1
        self.tokens = [b""] * self.size
        for token, i in (vocab | added).items():
            self.tokens[i] = raw.get(token, token.encode())
        self.length = list(map(len, self.tokens))
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank = dict.fromkeys(vocab.values(), -1)
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            a, b, ab = vocab[left], vocab[right], vocab[left + right]
            self.merged[a, b], self.parts[ab], self.rank[ab] = ab, (a, b), rank
        usable = {self.tokens[i]: i for i in self.rank if i in self.parts or len(self.tokens[i]) == 1}
        self.longest = ahocorasick.Automaton()
        for token, i in usable.items():
            self.longest.add_word(token.decode("latin-1"), (len(token) - 1, i))
        self.longest.make_automaton()
        self.shorter = {i: next((usable[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in usable), None) for t, i in usable.items()}
        self.special = added
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.compatible = lru_cache(REMEMBERED // 2)(self._compatible)
        self.words: dict[str, bytes] = {}
        self.flat = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.offsets = np.cumsum([0, *self.length])

    def _compatible(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first; at each moment, a merge of
        the two that stand at the border must not come before the next of theirs.
        Equal merges apply from the left."""
        never = len(self.rank)
        next_left = next_right = never
        while True:
            both = self.merged.get((left, right))
            if both is not None and self.rank[both] < next_left and self.rank[both] <= next_right:
                return False
            if self.rank[left] > self.rank[right]:
                next_left, left = self.rank[left], self.parts[left][1]
            elif right in self.parts:
                next_right, right = self.rank[right], self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of text, within which merges apply."""
        data = piece.encode().decode("latin-1")
        longest = [0] * len(data)
        for end, (before, i) in self.longest.iter(data):
            longest[end - before] = i  # ends ascend, so the longest comes last
        length, shorter, compatible = self.length, self.shorter, self.compatible
        out, at, dead = [], 0, set()
        token = longest[0]
        while True:
            while token is not None:
                end = at + length[token]
                if end not in dead and (not out or compatible(out[-1], token)):
                    break
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = out.pop()
                at -= length[token]
                continue
            out.append(token)
            if end == len(data):
                return out
            at, token = end, longest[end]

    def _pieces(self, text: str) -> bytes:
        return array("I", chain.from_iterable(map(self.encode_piece, SPLIT.findall(text)))).tobytes()

    def _plain(self, text: str) -> bytes:
        """A piece begins at every space between two words, so words are encoded one by one and remembered."""
        first, *words = text.split(" ")
        ids = list(map(self.words.get, words))
        if None in ids:
            for n, word in enumerate(words):
                if ids[n] is None:
                    if not word or word[0].isspace() or word[-1].isspace():
                        return self._pieces(text)  # white space of several characters
                    ids[n] = self._pieces(" " + word)
                    if len(self.words) >= REMEMBERED:
                        self.words.clear()
                    if len(word) <= 64:
                        self.words[word] = ids[n]
        if first and first[-1].isspace():
            return self._pieces(text)
        return self._pieces(first) + b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not self.find_special or not self.find_special.search(text):
            return self._plain(text)
        return b"".join(self.special[p].to_bytes(4, "little") if p in self.special else self._plain(p)
                        for p in self.find_special.split(text))

    def decode(self, ids: bytes) -> str:
        i = np.frombuffer(ids, "<u4")
        starts, lengths = self.offsets[i], self.offsets[i + 1] - self.offsets[i]
        ends = np.cumsum(lengths)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return self.flat[take].tobytes().decode("utf-8", "replace")


@lru_cache(2)
def bpe(spec: str) -> Bpe:
    """The encoder of a vocabulary, kept in the Python worker for its next tasks."""
    return Bpe(spec)


def round_trip(docs: DataFrame, spec: str) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode it again.

    ``spec`` is the text of a ``tokenizer.json`` file. Null counts as empty, an
    empty text has no ids. Returns doc_id, n_tokens, ids (little-endian unsigned
    32-bit integers), ids_sha256, decoded, decoded_sha256, row by row.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = bpe(spec)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # a few texts at a time bound the memory
                part = batch.slice(at, 256)
                ids = [coder.encode(t or "") for t in part["text"].to_pylist()]
                texts = [coder.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([hashlib.sha256(i).hexdigest() for i in ids]), pa.array(texts, pa.string()),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]),
                ], names=["doc_id", "n_tokens", "ids", "ids_sha256", "decoded", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids binary, ids_sha256 string, decoded string, decoded_sha256 string")
