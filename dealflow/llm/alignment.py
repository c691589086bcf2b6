"""Token sequences of two vocabularies aligned by the bytes at which tokens end.

One sequence comes from a byte-level vocabulary (A), the other from a
SentencePiece model (B). Both sort their tokens by the byte at which these end,
so aligning them is a merge of two sorted lists. Diagonals across the merge path,
found by binary search, cut the merge into pieces of equal work whatever the
lengths of texts and tokens. Each piece finds the ends that both lists have; an
end whose two tokens lie on either side of a cut is stitched to the piece before.

The ends in common cut a text into groups of tokens that cover the same bytes,
and link the two tokens that end there. How often a link occurs in the whole
corpus tells usual counterparts from chance ones.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dealflow.llm.bpe import Bpe
from dealflow.llm.tables import broadcast_if_small, saved
from dealflow.llm.word_hashes import slices

#: Steps of the merge path in one piece, which bound the memory of a merge.
PIECE_STEPS = 1 << 16
#: Words whose ids a task remembers; all are dropped when there are more.
REMEMBERED = 200_000


class PieceModel:
    """A SentencePiece model with the bytes that each of its tokens stands for."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(name[3:-1], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                       for i, name in enumerate(names)]
        # If no token goes on beyond a blank that follows a word, words can be encoded one by one.
        self.by_word = all("▁" not in name.lstrip("▁") for name in names)
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; the model puts a blank before the text."""
        words = text.split(" ")
        if not self.by_word or "" in words:
            return array("I", self.model.encode(text)).tobytes()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        ids = list(map(self.words.get, words))
        if None in ids:
            new = {word: b"" for word, known in zip(words, ids, strict=True) if known is None}
            for word in new:
                new[word] = array("I", self.model.encode(word)).tobytes()
            self.words |= {word: known for word, known in new.items() if len(word) <= 64}
            ids = [new[word] if known is None else known for word, known in zip(words, ids, strict=True)]
        return b"".join(ids)


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut the merge of two sorted arrays into pieces of ``steps`` values.

    Returns how many values of each array lie before every cut, both ends
    included. Where equal values meet, that of ``a`` comes first.
    """
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, steps), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        further = a[middle] <= b[diagonal[open_] - middle - 1]
        low[open_[further]] = middle[further] + 1
        high[open_[~further]] = middle[~further]
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Places in two strictly rising arrays at which both hold the same value."""
    in_a, in_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    cuts_a, cuts_b = diagonal_cuts(a, b, steps)
    for a0, a1, b0, b1 in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:], strict=False):
        # A cut may part equal values: that of b is then the first one after the cut.
        b1 += a1 > a0 and b1 < len(b) and a[a1 - 1] == b[b1]
        if b1 > b0:
            near = np.searchsorted(b[b0:b1], a[a0:a1]).clip(max=b1 - b0 - 1) + b0
            same = np.flatnonzero(b[near] == a[a0:a1])
            in_a.append(same + a0)
            in_b.append(near[same])
    return np.concatenate(in_a), np.concatenate(in_b)


class Side:
    """One vocabulary's tokens: their bytes and lengths."""

    def __init__(self, tokens: list[bytes]):
        self.size = len(tokens)
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array(list(map(len, tokens)), np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def covers(self, ids: np.ndarray, data: bytes) -> bool:
        """Whether the tokens joined are ``data``."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids) or ends[-1] != len(data):
            return False
        take = np.arange(len(data)) + np.repeat(self.offsets[ids] - ends + lengths, lengths)
        return self.flat[take].tobytes() == data


class Aligner:
    """Encodes texts both ways and aligns the tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        spec = json.loads(vocabulary)
        spec["added_tokens"] = []  # their strings are plain text here
        self.bytewise, self.pieces = Bpe(json.dumps(spec)), PieceModel(model)
        self.a, self.b = Side(self.bytewise.tokens), Side(self.pieces.tokens)
        #: Ids as text: inside and at the end of a group's tokens of A, then of B.
        self.written = [b"%d%s" % (i, sign) for side, last in ((self.a, b"|"), (self.b, b";")) for sign in (b",", last) for i in range(side.size)]

    def align(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, bytes, np.ndarray, np.ndarray]]:
        """For each text: tokens in A and in B, groups, the groups written out,
        the different links (id in A times B's size plus id in B) and how often each occurs."""
        found_a, found_b, kept = [], [], np.zeros(len(texts), bool)
        for n, data in enumerate(texts):
            if data:
                text = data.decode()
                a, b = (np.frombuffer(ids, "<u4").astype(np.int64) for ids in (self.bytewise.encode(" " + text), self.pieces.encode(text)))
                if self.a.covers(a, b" " + data) and self.b.covers(b, b" " + data):
                    kept[n] = True
                    found_a.append(a)
                    found_b.append(b)
        # Both cover the same bytes of every text, so all texts are merged as one.
        none = [np.zeros(0, np.int64)]
        a, b = np.concatenate(none + found_a), np.concatenate(none + found_b)
        in_a, in_b = common_ends(np.cumsum(self.a.lengths[a]), np.cumsum(self.b.lengths[b]))
        stops_a, stops_b = np.cumsum([0, *map(len, found_a)]), np.cumsum([0, *map(len, found_b)])
        groups = np.searchsorted(in_a, stops_a)
        links = a[in_a] * self.b.size + b[in_b]

        # A group is written as its tokens of A, then those of B.
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[in_a] = ends_b[in_b] = 1
        place_a = np.arange(len(a)) + np.append(0, in_b + 1)[np.cumsum(ends_a) - ends_a]
        place_b = np.arange(len(b)) + np.append(in_a + 1, len(a))[np.cumsum(ends_b) - ends_b]
        signs = np.empty(len(a) + len(b), np.int64)
        signs[place_a] = a + ends_a * self.a.size
        signs[place_b] = b + ends_b * self.b.size + 2 * self.a.size

        at = 0
        for known in kept:
            if not known:
                yield 0, 0, 0, b"", links[:0], links[:0]
                continue
            (a0, a1), (b0, b1), (g0, g1) = stops_a[at : at + 2], stops_b[at : at + 2], groups[at : at + 2]
            yield a1 - a0, b1 - b0, g1 - g0, b"".join(map(self.written.__getitem__, signs[a0 + b0 : a1 + b1].tolist()))[:-1], *np.unique(links[g0:g1], return_counts=True)
            at += 1


@lru_cache(1)
def aligner(vocabulary: str, model: bytes) -> Aligner:
    """Kept in the Python worker for its next tasks."""
    return Aligner(vocabulary, model)


def align(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """Align the tokens of every text of ``docs`` (doc_id, text) in two vocabularies.

    ``vocabulary`` is the text of a byte-level ``tokenizer.json`` file, which
    encodes a blank and the text; ``model`` holds the bytes of a SentencePiece
    model, which puts the blank there itself. Strings of special tokens are plain
    text. Returns, row by row, doc_id, n_a, n_b, n_groups, groups (ids like
    ``a1,a2|b1;a3|b2,b3``), links (id in A times ``pieces`` plus id in B, each
    once), times (how often each link occurs) and pieces (the size of B).

    Null and empty texts have no tokens, nor have texts that one of the
    vocabularies can't give back byte by byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(vocabulary, model)
        for batch in batches:
            for first, texts in slices(batch["text"]):
                n_a, n_b, groups, written, links, times = zip(*both.align(texts), strict=True)
                stops = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(first, len(texts)), *(pa.array(n, pa.int64()) for n in (n_a, n_b, groups)),
                    pa.array(written, pa.binary()).cast(pa.string()),
                    pa.ListArray.from_arrays(stops, pa.array(np.concatenate(links), pa.int64())),
                    pa.ListArray.from_arrays(stops, pa.array(np.concatenate(times), pa.int64())),
                    pa.array([both.b.size] * len(texts), pa.int64()),
                ], names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times", "pieces"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<long>, times array<long>, pieces long")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each link of ``aligned`` (links, times, pieces) occurs in all texts,
    and whether no other link of its token of B occurs more often: link, count, best."""
    each = aligned.select("pieces", F.inline(F.arrays_zip("links", "times")))
    counts = saved(each.groupBy((F.col("links") % F.col("pieces")).alias("b"), F.col("links").alias("link"))
                   .agg(F.sum("times").alias("count")), "link-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("link", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add to each row of ``aligned`` how usual its links are in the corpus.

    The table is written first. New columns: n_links, n_best (links that are the
    most frequent ones of their token of B, ties included) and count_sum (the
    counts of all links added up); links, times and pieces go. Rows without
    links have zeros.
    """
    rows = saved(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    each = rows.select("row", F.inline(F.arrays_zip("links", "times"))).withColumnRenamed("links", "link")
    sums = (each.join(broadcast_if_small(link_counts(rows)), "link").groupBy("row")
            .agg(F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    return rows.join(sums, "row", "left").drop("row", "links", "times", "pieces").fillna(0, ["n_links", "n_best", "count_sum"])
