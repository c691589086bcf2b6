"""Documents that hold passages of a benchmark, also with small changes.

An item that is held with k edits is cut into k + 1 pieces. The edits cannot
reach them all, so at least one piece stands in the document unchanged; looking
up all pieces therefore misses no passage, however its changes are scattered.

Most places where a single piece stands are chance. One edit changes no more
than four of an item's runs of four characters, so a place where too few of these
runs stand near the piece is dropped. At the others, the exact number of edits
decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dealflow.llm.word_hashes import mix, slices

#: Characters of the longest pieces.
LONGEST_PIECE = 16
#: Characters of the runs that are counted around a piece.
RUN = 4
#: Items that one pass over the documents looks for.
ITEMS_AT_ONCE = 20_000
#: Characters around pieces that one round of array operations works on.
AROUND_AT_ONCE = 1 << 21


class Pieces:
    """Hashes of the pieces of a text, of any length up to ``LONGEST_PIECE``, that begin at each of its characters."""

    def __init__(self, text: str):
        hashes = mix(np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64) + np.uint64(1))
        self.size, self.doubled = len(hashes), [hashes]

    def of(self, length: int) -> np.ndarray:
        """Two pieces whose lengths are a power of two cover any longer one."""
        level = length.bit_length() - 1
        while len(self.doubled) <= level:
            half = 1 << len(self.doubled) - 1
            self.doubled.append(self._pair(self.doubled[-1], half))
        hashes, rest = self.doubled[level], length - (1 << level)
        return self._pair(hashes, rest) if rest else hashes

    @staticmethod
    def _pair(hashes: np.ndarray, apart: int) -> np.ndarray:
        return mix(hashes[:-apart] * np.uint64(0x9E3779B97F4A7C15) + hashes[apart:])


def fewest_edits(item: str, text: str) -> int:
    """Edits that turn ``item`` into some part of ``text``: Myers' bit-parallel search."""
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    everything, last = (1 << len(item)) - 1, 1 << len(item) >> 1
    plus, minus, edits = everything, 0, len(item)
    best = edits
    for letter in text:
        same = places.get(letter, 0)
        down = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        more, less = minus | (everything & ~(across | plus)), plus & across
        edits += bool(more & last) - bool(less & last)
        best = min(best, edits)
        more, less = more << 1, less << 1
        plus, minus = everything & (less | ~(down | more)), more & down & everything
    return best


def plain(text: str) -> str:
    return " ".join(text.lower().split())


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each of ``starts`` on, as many as ``sizes`` says, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class Finder:
    """Finds a set of items, (item_id, text), in documents."""

    def __init__(self, items: list[tuple[object, str]], max_edits: float, least_bytes: int):
        known = [(i, plain(text or "")) for i, text in items]
        self.items = [(i, text) for i, text in known if len(text) >= RUN and len(text.encode()) >= least_bytes]
        self.length = np.array([len(text) for _, text in self.items], np.int64)
        self.most = (max_edits * self.length).astype(np.int64)
        #: Runs that an item shares with every passage that is near enough.
        self.shared = self.length - RUN + 1 - RUN * self.most
        # Each item marks its runs in a part of ``runs`` of its own, eight or more cells for each.
        self.cells = np.array([8 << int(n).bit_length() for n in self.length], np.int64)
        self.first_cell = np.cumsum(self.cells) - self.cells
        self.runs = np.zeros(int(self.cells.sum()), bool)
        pieces: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for n, (_, text) in enumerate(self.items):
            own, parts = Pieces(text), int(self.most[n]) + 1
            self.runs[self.first_cell[n] + (own.of(RUN) & np.uint64(self.cells[n] - 1)).astype(np.int64)] = True
            length = min(len(text) // parts, LONGEST_PIECE)
            offsets = np.arange(parts) * len(text) // parts
            pieces.setdefault(length, []).append((own.of(length)[offsets], np.full(parts, n), offsets))
        self.indexes = []
        for length, found in pieces.items():
            keys, numbers, offsets = map(np.concatenate, zip(*found, strict=True))
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << max(20, len(keys).bit_length() + 4), bool)
            seen[keys & np.uint64(seen.size - 1)] = True
            self.indexes.append((length, keys[order], numbers[order], offsets[order], seen))

    def candidates(self, text: Pieces, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Rows, items and the parts of the text, from and to, in which these may stand; ``begins`` has the rows' first characters."""
        for length, keys, numbers, offsets, seen in self.indexes:
            if text.size < length:
                continue
            own = text.of(length)
            at = np.flatnonzero(seen[own & np.uint64(seen.size - 1)])
            first, end = np.searchsorted(keys, own[at]), np.searchsorted(keys, own[at], "right")
            entry, at = ranges(first, end - first), np.repeat(at, end - first)
            n, row = numbers[entry], np.searchsorted(begins, at, "right") - 1
            # Places of an item that are few characters apart are looked at together.
            step = self.most[n] + 1
            near = (at - begins[row] - offsets[entry] + self.length[n]) // step
            _, one = np.unique((row * len(self.items) + n) * (text.size + int(self.length.max()) + 1) + near, return_index=True)
            n, row, near, step = n[one], row[one], near[one], step[one]
            start = begins[row] + near * step - self.length[n]
            a = np.maximum(start - self.most[n], begins[row])
            b = np.minimum(start + step + self.length[n] + self.most[n], begins[row + 1] - 1)
            fits = b - a >= self.length[n] - self.most[n]
            n, row, a, b = n[fits], row[fits], a[fits], b[fits]
            cuts = np.searchsorted(np.cumsum(b - a), np.arange(0, int((b - a).sum()) + AROUND_AT_ONCE, AROUND_AT_ONCE), "right")
            for i, j in zip(cuts, cuts[1:], strict=False):
                some = slice(i, j)
                enough = self.count_runs(text, n[some], a[some], b[some]) >= self.shared[n[some]]
                yield from zip(*(x[some][enough].tolist() for x in (row, n, a, b)), strict=True)

    def count_runs(self, text: Pieces, n: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many runs from ``a`` to ``b`` are runs of item ``n``, or share a cell with one."""
        if not len(n):
            return np.zeros(0, np.int64)
        sizes = np.maximum(b - a - RUN + 1, 0)
        run = text.of(RUN)[ranges(a, sizes)].astype(np.int64)
        known = self.runs[np.repeat(self.first_cell[n], sizes) + (run & np.repeat(self.cells[n] - 1, sizes))]
        total = np.concatenate([[0], np.cumsum(known)])
        ends = np.cumsum(sizes)
        return total[ends] - total[ends - sizes]

    def find(self, texts: list[bytes]) -> Iterator[tuple[int, object, int]]:
        """Rows of ``texts`` that hold an item, the item's id and the fewest edits found."""
        documents = [plain(t.decode("utf-8", "replace")) for t in texts]
        # No plain text has a line break, so no piece reaches into the next document.
        joined = "\n".join(documents)
        begins = np.cumsum([0, *(len(t) + 1 for t in documents)])
        best: dict[tuple[int, int], int] = {}
        for row, n, a, b in self.candidates(Pieces(joined), begins):
            if best.get((row, n)) == 0:
                continue
            item, part = self.items[n][1], joined[a:b]
            edits = 0 if item in part else fewest_edits(item, part)
            if edits <= self.most[n]:
                best[row, n] = min(edits, best.get((row, n), edits))
        for (row, n), edits in best.items():
            yield row, self.items[n][0], edits


def _at_once(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Items in lists of ``ITEMS_AT_ONCE``; one list, perhaps an empty one, comes in any case."""
    rows = ((r["item_id"], r["text"]) for r in items.select("item_id", "text").toLocalIterator())
    yield list(islice(rows, ITEMS_AT_ONCE))
    while more := list(islice(rows, ITEMS_AT_ONCE)):
        yield more


def leaked_items(docs: DataFrame, items: DataFrame, max_edits: float = 0.1, least_bytes: int = 16) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it holds.

    An item is held if at most ``max_edits`` edits per character of it turn it
    into a part of the whole document, case and white space aside. Items of fewer
    than ``least_bytes`` bytes or four characters can't be told from ordinary text
    and match nothing, as do null and empty texts. Repeated rows of either table
    give repeated pairs. Items are looked for ``ITEMS_AT_ONCE`` at a time, each
    time in all documents. Returns doc_id, item_id and edits.
    """
    doc_kind, item_kind = (f.schema[c].dataType.simpleString() for f, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {doc_kind}, item_id {item_kind}, edits int"
    arrow_type = pa.int64() if item_kind == "bigint" else None

    def search(some: list[tuple[object, str]]) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(some, max_edits, least_bytes)
            for batch in batches:
                for first, texts in slices(batch["text"]):
                    if hits := list(finder.find(texts)):
                        rows, ids, edits = zip(*hits, strict=True)
                        yield pa.RecordBatch.from_arrays([
                            batch["doc_id"].take(pa.array([first + r for r in rows])), pa.array(ids, arrow_type), pa.array(edits, pa.int32()),
                        ], names=["doc_id", "item_id", "edits"])
        return docs.select("doc_id", "text").mapInArrow(run, schema)

    return reduce(DataFrame.unionAll, map(search, _at_once(items)))


def without_leaks(docs: DataFrame, items: DataFrame, max_edits: float = 0.1, least_bytes: int = 16) -> DataFrame:
    """The rows of ``docs`` that hold no item, as ``leaked_items`` finds them, with all their columns.

    Each row is judged by its own text, whatever its doc_id.
    """
    def clean(some: list[tuple[object, str]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = Finder(some, max_edits, least_bytes)
            for batch in batches:
                for first, texts in slices(batch["text"]):
                    stays = np.ones(len(texts), bool)
                    stays[[row for row, *_ in finder.find(texts)]] = False
                    yield batch.slice(first, len(texts)).filter(pa.array(stays))
        return run

    return reduce(lambda left, some: left.mapInArrow(clean(some), docs.schema), _at_once(items), docs)
