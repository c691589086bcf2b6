"""Near duplicates by the exact Jaccard similarity of word n-grams.

A size-aware join with a heavy and a light way. Two similar small sets are equal
once each leaves out at most one n-gram, so every small set is filed under all
its subsets of that kind. A large set would have too many. It is cut into parts
by a hash of its n-grams, more parts than two similar sets can differ in, and is
filed in an inverted list for each part; similar sets share one list at least.
The size at which one way takes over is where its keys cost more than scanning
the lists of the other.

There are some parts to spare, so similar sets share several lists. Each set may
therefore leave its longest lists, as many as it has parts to spare, and still
meets every similar one in another: what many texts have in common, such as a
stock passage, costs nothing.

Nothing is expanded into all pairs. Equal sets are one node of the graph. In
every list, members are compared with one centre first, the member that shares
most lists with others: among many versions of one text it is close to the text
that all of them come from. Only members that are still in different components
afterwards are compared with each other. In a long list, those are compared only if
they share one of their rarest n-grams: similar sets lack few of each other's, so
versions with more changes of their own than that meet nobody. So no link that would
join two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealflow.llm.components import components
from dealflow.llm.tables import broadcast_if_small, keyed, saved, without
from dealflow.llm.word_hashes import FACTOR, hash_words, mix, slices

#: Cost of one entry of an inverted list, in keys of subsets.
SCAN_COST = 8
#: A key that occurs so often in one batch is settled there, and one of its nodes stands for it elsewhere.
OFTEN = 64
#: In lists with more members, only those that share a rare n-gram are compared with each other.
LONG = 32
#: Counters by which n-grams are ordered from rare to frequent; n-grams that share one only cost time.
COUNTERS = 1 << 20


def shingles(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of words (hashes) of all texts, and the text each belongs to; sorted by both.
    A text of fewer words is one n-gram as a whole."""
    data = b"\n".join(texts)
    words, starts = hash_words(data)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    sizes = np.bincount(text, minlength=len(texts))
    first = np.cumsum(sizes) - sizes
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    factor, hashes = FACTOR | 1, np.zeros(len(words), np.uint64)
    for i in range(n):
        inside = np.arange(len(words)) + i < (first + sizes)[text]
        hashes += np.where(inside, padded[i : len(words) + i], 0) * np.uint64(pow(factor, i + 1, 1 << 64))
    keep = np.arange(len(words)) - first[text] <= np.maximum(sizes - n, 0)[text]
    hashes, text = mix(hashes[keep]), text[keep]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def sums(group: np.ndarray, hashes: np.ndarray, n_groups: int) -> np.ndarray:
    """A hash of the set of ``hashes`` in each group; 0 for an empty one."""
    low = np.bincount(group, (hashes & np.uint64(0xFFFFFFFF)).astype(np.float64), n_groups).astype(np.uint64)
    high = np.bincount(group, (hashes >> np.uint64(32)).astype(np.float64), n_groups).astype(np.uint64)
    return low + (high << np.uint64(32))


class Filing:
    """The keys under which sets are filed for a similarity of ``part`` / ``whole``."""

    def __init__(self, part: int, whole: int):
        self.part, self.whole = part, whole
        # The largest size at which a similar set leaves at most one n-gram out and subsets are the cheaper way.
        self.small = max(n for n in range(1, 2 * whole) if self._left_out(n) <= 1 and n + 1 <= SCAN_COST * (self._differences(n) + 1))

    def _left_out(self, n: int) -> int:
        """N-grams of a set of ``n`` that a similar set may lack."""
        return n * (self.whole - self.part) // self.whole

    def _differences(self, n: int) -> int:
        """N-grams that are in one of two similar sets only, if neither has more than ``n``."""
        return 2 * n * (self.whole - self.part) // (self.whole + self.part)

    def classes(self, largest: int) -> list[tuple[int, int, int]]:
        """Smallest and largest size of each class of large sets, and its number of differences."""
        out, low = [], self.small + 1
        while low <= largest * self.whole // self.part + 1:
            out.append((low, low * 8 // 5, self._differences(low * 8 // 5)))
            low = low * 8 // 5 + 1
        return out

    def keys(self, hashes: np.ndarray, text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of all sets, the text that each is for, and its class of sizes with the number of lists
        that the text may leave there (``class << 32 | spare``)."""
        total = sums(text, hashes, len(sizes))
        small = (sizes > 0) & (sizes <= self.small)
        one = (small & (self._left_out(sizes) == 1))[text]
        keys, owners = [mix(total[small]), mix(total[text[one]] - hashes[one])], [np.flatnonzero(small), text[one]]
        groups = [np.zeros(len(keys[0]) + len(keys[1]), np.int64)]
        for k, (low, high, most) in zip(count(1), self.classes(int(sizes.max(initial=0)))):
            # A set meets those of up to its size / similarity; the larger one's class counts.
            member = (sizes <= high) & (sizes * self.whole >= low * self.part)
            if not member.any():
                continue
            n_parts = (most + 1) * 5 // 4 + 1
            index = np.cumsum(member) - 1
            chosen = member[text]
            salt = np.uint64(k * FACTOR & (1 << 64) - 1)
            spread = mix(hashes[chosen] + salt)
            group = index[text[chosen]] * n_parts + (spread % np.uint64(n_parts)).astype(np.int64)
            content = sums(group, spread, int(member.sum()) * n_parts).reshape(-1, n_parts)
            # Empty parts tell nothing and aren't needed if more parts have n-grams than can differ.
            filled = (content != 0).sum(1)
            row, part = np.nonzero((content != 0) | (filled <= most)[:, None])
            keys.append(mix(content[row, part] + mix(part.astype(np.uint64) + salt))), owners.append(np.flatnonzero(member)[row])
            groups.append((k << 32) + np.maximum(filled - most - 1, 0)[row])
        return tuple(np.concatenate(x or [np.zeros(0, kind)]) for x, kind in ((keys, np.uint64), (owners, np.int64), (groups, np.int64)))


def longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def _members(docs: DataFrame, n: int) -> DataFrame:
    """doc_id, n_shingles and node, the number that documents with equal sets share (null without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"]):
                hashes, text = shingles(texts, n)
                sizes = np.bincount(text, minlength=len(texts))
                node = mix(sums(text, hashes, len(texts))).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), longs(sizes), pa.array(node, mask=sizes == 0)],
                                                 names=["doc_id", "n_shingles", "node"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles long, node long")


def _filed(texts: DataFrame, n: int, filing: Filing) -> DataFrame:
    """Entries (key, node, class) of inverted lists for ``texts`` (text), each list spread by itself.

    Where a key is frequent in a batch, its nodes get the first of them as
    ``centre`` at once and are spread one by one; only the first stays with the key.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, some in slices(batch["text"]):
                hashes, text = shingles(some, n)
                sizes = np.bincount(text, minlength=len(some))
                node = mix(sums(text, hashes, len(some)))
                key, owner, group = filing.keys(hashes, text, sizes)
                found.append((key, node[owner].view(np.int64), group))
            key, node, group = map(np.concatenate, zip(*found, strict=True)) if found else [np.zeros(0, np.uint64)] * 3
            order = np.lexsort((node, key))
            key, node, group = key[order], node[order], group[order]
            new = np.ones(len(key), bool)
            new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
            key, node, group = key[new], node[new], group[new]
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
            lengths = np.diff([*starts, len(key)])
            first, often = np.repeat(starts, lengths), np.repeat(lengths, lengths) >= OFTEN
            alone = often & (np.arange(len(key)) != first)
            yield pa.RecordBatch.from_arrays([
                longs(np.where(alone, mix(key + node.view(np.uint64)), key)), pa.array(key.view(np.int64), mask=~alone),
                longs(node), pa.array(node[first], mask=~often), longs(group),
            ], names=["spread", "key", "node", "centre", "group"])
    return texts.select("text").mapInArrow(run, "spread long, key long, node long, centre long, group long")


def _linked(pairs: DataFrame, texts: DataFrame, n: int, part: int, whole: int) -> DataFrame:
    """The ``pairs`` of nodes (a, b) whose sets are similar enough, by their texts (node, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, left in slices(batch["text_a"]):
                right = [t.as_buffer().to_pybytes() for t in batch["text_b"].slice(first, len(left))]
                (x, i), (y, j) = shingles(left, n), shingles(right, n)
                hashes, pair = np.concatenate([x, y]), np.concatenate([i, j])
                order = np.lexsort((hashes, pair))
                hashes, pair = hashes[order], pair[order]
                again = (hashes[1:] == hashes[:-1]) & (pair[1:] == pair[:-1])
                common = np.bincount(pair[1:][again], minlength=len(left))
                union = np.bincount(pair, minlength=len(left)) - common
                yield pa.RecordBatch.from_arrays(
                    [batch[c].slice(first, len(left)).filter(pa.array(common * whole >= union * part)) for c in ("a", "b")], names=["a", "b"])
    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5, part: int = 80, whole: int = 100) -> DataFrame:
    """Group the documents of ``docs`` (doc_id, text) that are linked by similar texts.

    A text's set holds its distinct runs of ``n`` words, A-Z in lower case, words
    divided by space or U+0009 to U+000D; with fewer words, the whole text is
    the one member. Two documents are linked if ``whole`` times the intersection
    is at least ``part`` times the union. Texts without words, null ones too,
    link with nothing. Sets are compared by 64-bit hashes of their members.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to. Rows that repeat a doc_id are returned one by one; they are expected to repeat its text. A null doc_id
    belongs to its group but never names it while another is there.
    """
    filing = Filing(part, whole)
    members = saved(_members(docs, n), "shingle-sets")
    alike = Window.partitionBy("spread")
    first = F.min("node").over(alike)
    shared = _filed(docs, n, filing).withColumn("first", first).withColumn("last", F.max("node").over(alike)).filter(
        "centre IS NOT NULL OR first != last")
    entries = saved(shared.select(F.coalesce("key", "spread").alias("key"), "node", "group"), "inverted-lists")
    longest = Window.partitionBy("node", F.shiftright("group", 32)).orderBy(F.desc("length"), "key")
    company = F.sum("length").over(Window.partitionBy("node"))
    lengths = saved(entries.groupBy("key").agg(F.count("*").alias("length")), "list-lengths")
    entries = entries.join(lengths, "key").withColumn("company", company).withColumn("nth", F.row_number().over(longest)).filter(
        F.col("nth") > F.col("group").bitwiseAND((1 << 32) - 1)).select("key", "node", "company")
    lists = saved(entries, "short-lists")
    centres = saved(lists.groupBy("key").agg(F.max(F.struct("company", "node")).alias("centre"), F.min("node").alias("first"), F.max("node").alias("last"))
                    .filter("first != last").select("key", "centre"), "list-centres")
    lists = lists.join(centres, "key")

    # One document for each node that shares a list with another.
    named = saved(members.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
                  .join(lists.select("node").distinct(), "node", "left_semi"), "nodes")
    texts = saved(docs.select("doc_id", "text").join(broadcast_if_small(named), "doc_id").select("node", "text"), "node-texts")

    best = lists.filter("node != centre.node").groupBy("node").agg(F.max("centre").alias("b")).select(F.col("node").alias("a"), F.col("b.node").alias("b"))
    links = saved(_linked(best, texts, n, part, whole), "near-links")
    roots = saved(components(links), "near-groups")

    # What is still apart although it shares a list.
    rooted = lists.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    apart = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("length"))
    left = saved(rooted.join(apart.filter("low != high").select("key", "length"), "key"), "lists-apart")
    crowd = saved(left.filter(F.col("length") > LONG).select("node", "root").distinct(), "crowd")
    rare = _rarest(texts.join(crowd, "node"), n, part, whole)
    alone = rare.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low = high")
    rare = saved(rare.join(alone, "gram", "left_anti"), "rare-grams")
    a, b = (rare.select("gram", *(F.col(c).alias(f"{c}_{x}") for c in ("node", "root", "size", "after"))) for x in "ab")
    # The first n-gram that two sets share bounds how many they can share in all.
    enough = f"least(after_a, after_b) * {whole + part} >= (size_a + size_b) * {part}"
    rarely = a.join(b, "gram").filter("root_a < root_b").filter(enough)
    left = left.filter(F.col("length") <= LONG).select("key", "node", "root")
    one, other = (left.select("key", F.col("node").alias(f"node_{x}"), F.col("root").alias(f"root_{x}")) for x in "ab")
    rest = one.join(other, "key").filter("root_a < root_b").select("node_a", "node_b").unionAll(rarely.select("node_a", "node_b"))
    rest = saved(rest.distinct().toDF("a", "b"), "pairs-apart")
    more = saved(_linked(rest, texts, n, part, whole), "near-links")
    groups = components(links.unionAll(more))

    grouped = members.join(saved(groups, "near-groups"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = saved(grouped.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id")), "group-names")
    return grouped.join(names, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _rarest(texts: DataFrame, n: int, part: int, whole: int) -> DataFrame:
    """The rarest n-grams of ``texts`` (node, text, root), as many as similar sets must share one of.

    Returns gram, node, root, size (of the whole set) and after, the number of
    n-grams from this one on in the order from rare to frequent.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, some in slices(batch["text"]):
                np.add.at(counts, (shingles(some, n)[0] % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "times"])

    # At most COUNTERS rows, whatever the size of the corpus.
    found = texts.select("text").mapInArrow(counted, "counter long, times long").groupBy("counter").agg(
        F.sum("times").alias("times")).filter("times > 1").toArrow()
    frequent = np.zeros(COUNTERS, np.uint8)
    frequent[found["counter"].to_numpy()] = np.log2(found["times"].to_numpy()) * 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, some in slices(batch["text"]):
                hashes, text = shingles(some, n)
                order = np.lexsort((hashes, frequent[(hashes % np.uint64(COUNTERS)).astype(np.int64)], text))
                hashes, sizes = hashes[order], np.bincount(text, minlength=len(some))
                nth = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
                # A similar set has at least part / whole of this one, so it may lack so many.
                keep = nth <= (sizes * (whole - part) // whole)[text]
                owner = pa.array(first + text[keep])
                yield pa.RecordBatch.from_arrays(
                    [longs(hashes[keep]), batch["node"].take(owner), batch["root"].take(owner), longs(sizes[text[keep]]), longs((sizes[text] - nth)[keep])],
                    names=["gram", "node", "root", "size", "after"])
    return saved(texts.select("node", "text", "root").mapInArrow(run, "gram long, node long, root long, size long, after long"), "rarest-grams")


def without_near_duplicates(docs: DataFrame, n: int = 5, part: int = 80, whole: int = 100) -> DataFrame:
    """One row of ``docs`` for each group of ``near_duplicates``, with all its columns.

    That is the row with the smallest doc_id. If a doc_id is missing or repeated,
    it is the first row. Texts without words all stay.
    """
    rows, key = keyed(docs)
    groups = near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), n, part, whole)
    return without(rows, key, groups.filter("doc_id != component_id").select("doc_id")).select(docs.columns)
