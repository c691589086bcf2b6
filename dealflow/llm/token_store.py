"""Token ids of a corpus as binary segments with Elias-Fano coded boundaries.

A segment holds the concatenated ids of consecutive documents. Where each one
ends is a rising sequence of numbers, stored in about two bits and the logarithm
of the mean length for each document: the low bits of every number as they are,
the high bits in unary, with the place of every 256th one so that a single
boundary is found without reading the others.

The table has one row per segment, in the order of doc_id: part and segment
(its place), first (ids before it in its part), doc_ids, n_ids, width (bytes of
an id), boundaries and ids. Spark's writer commits it, so a lost executor
leaves no half-written file.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.tables import saved

#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 1 << 16
#: Words whose ids a task remembers; all are dropped when there are more.
REMEMBERED = 1_000_000
SAMPLE = 256


class EliasFano:
    """A rising sequence of whole numbers from 0, in near-minimal space."""

    HEAD = struct.Struct("<QQB")

    def __init__(self, data: bytes):
        self.n, self.top, self.low_bits = self.HEAD.unpack_from(data)
        at = self.HEAD.size
        n_samples, n_low = -(-self.n // SAMPLE), -(-self.n * self.low_bits // 8)
        self.samples = np.frombuffer(data, "<u4", n_samples, at)
        self.low = np.frombuffer(data, np.uint8, n_low, at + 4 * n_samples)
        self.high = np.frombuffer(data, np.uint8, offset=at + 4 * n_samples + n_low)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max((top // max(n, 1)).bit_length() - 1, 0)
        ones = (values >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros((top >> bits) + n + 1, np.uint8)
        high[ones] = 1
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        return b"".join([cls.HEAD.pack(n, top, bits), ones[::SAMPLE].astype("<u4").tobytes(),
                         np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes()])

    def select(self, i: int) -> int:
        """The i-th number, counting from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        at = int(self.samples[i // SAMPLE])
        byte, left = at // 8, i % SAMPLE + at_ones(self.high[at // 8], at % 8)
        while (ones := int(self.high[byte]).bit_count()) <= left:
            left -= ones
            byte += 1
        place = byte * 8 + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1]))[left])
        first = i * self.low_bits
        span = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8])[first % 8 :][: self.low_bits]
        return (place - i << self.low_bits) + sum(int(b) << k for k, b in enumerate(span))

    def values(self) -> np.ndarray:
        """All numbers at once."""
        high = np.flatnonzero(np.unpackbits(self.high))[: self.n] - np.arange(self.n)
        low = np.unpackbits(self.low)[: self.n * self.low_bits].reshape(self.n, self.low_bits)
        return (high << self.low_bits) + low @ (1 << np.arange(self.low_bits, dtype=np.int64))


def at_ones(byte: int, bit: int) -> int:
    """Ones among the first ``bit`` bits of a byte."""
    return (int(byte) >> (8 - bit)).bit_count()


class Encoder:
    """Ids of whole texts by the tokenizers library.

    Under a byte-level vocabulary, a new piece begins at every space between two
    words, so each word is encoded once and remembered. Other kinds of
    vocabulary encode each text as a whole.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        from tokenizers import Tokenizer

        described = json.loads(spec)
        pre = described["pre_tokenizer"] or {}
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = (pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"]
                        and not described["normalizer"]
                        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in described["added_tokens"]))
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        ids = list(map(self.words.get, words))
        if None in ids or not self.by_word:
            new = list({w for w, i in zip(words, ids, strict=True) if i is None})
            if not self.by_word or any(not w or w[0].isspace() or w[-1].isspace() for w in new):
                return self._ids([text])[0]
            if len(self.words) + len(new) > REMEMBERED:
                self.words.clear()
            found = dict(zip(new, self._ids([" " + w for w in new]), strict=True))
            ids = [found[w] if i is None else i for w, i in zip(words, ids, strict=True)]
            self.words |= {w: i for w, i in found.items() if len(w) <= 64}
        if first[-1:].isspace():
            return self._ids([text])[0]
        return self._ids([first])[0] + b"".join(ids)


@lru_cache(2)
def encoder(spec: str) -> Encoder:
    """The encoder of a vocabulary, kept in the Python worker for its next tasks."""
    return Encoder(spec)


def write_tokens(docs: DataFrame, spec: str, end_id: int = 0) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text), end it with ``end_id`` and write
    the segments in ascending order of doc_id.

    ``spec`` is the text of a ``tokenizer.json`` file. A null text counts as
    empty; a null doc_id comes first; rows with one doc_id are all written, in
    no set order. Returns the written table.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = encoder(spec), TaskContext.get().partitionId()
        end = np.array([end_id], coder.kind).tobytes()
        segment, first, names, ids, ends = 0, 0, [], [], [0]

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int64()), pa.array([first], pa.int64()),
                pa.array([names]).cast(pa.list_(doc_type)), pa.array([ends[-1]], pa.int64()), pa.array([coder.kind.itemsize], pa.int32()),
                pa.array([EliasFano.encode(np.array(ends[1:]))]), pa.array([b"".join(ids)], pa.binary()),
            ], names=["part", "segment", "first", "doc_ids", "n_ids", "width", "boundaries", "ids"])

        for batch in batches:
            doc_type = batch["doc_id"].type
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                names.append(doc_id.as_py())
                ids += coder.encode(text.as_py() or ""), end
                ends.append(ends[-1] + (len(ids[-2]) + len(end)) // coder.kind.itemsize)
                if ends[-1] >= SEGMENT_IDS:
                    yield row()
                    segment, first, names, ids, ends = segment + 1, first + ends[-1], [], [], [0]
        if names:
            yield row()

    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return saved(in_order.mapInArrow(
        write, f"part int, segment long, first long, doc_ids array<{kind}>, n_ids long, width int, boundaries binary, ids binary",
    ), "token-ids")


def read_tokens(table: DataFrame) -> DataFrame:
    """Read a table of ``write_tokens`` back, one row per document.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32, the checksum of the ids as little-endian unsigned
    32-bit integers.
    """
    kind = table.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote; small enough for one window and a broadcast.
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, start = batch["width"][row].as_py(), batch["start"][row].as_py()
                ids = np.frombuffer(batch["ids"][row].as_buffer(), f"<u{width}").astype("<u4")
                ends = EliasFano(batch["boundaries"][row].as_py()).values()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][row].values, pa.array(start + starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return table.join(F.broadcast(parts), "part").select(
        "doc_ids", "width", "boundaries", "ids", (F.col("before") + F.col("first")).alias("start"),
    ).mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
