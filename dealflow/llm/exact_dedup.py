"""Exact copies by deterministic block naming.

A document without its white space is cut into blocks of fixed size. Every
block gets an integer name; then adjacent names are named in pairs, level by
level, until one name is left. Equal texts get equal names because a name
depends on the content alone. Different texts get different names because each
level is checked: contents are sorted together by name, and if one name stands
for two contents, the level is named anew with the next seed.

Only names travel with the documents. Block contents are shuffled once, after
copies within a task have been merged, to check the names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import keyed, saved, without

BLANKS = r"[\x20\x09-\x0D]+"


def _name(content: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), content).alias("a"), F.xxhash64(content, F.lit(seed)).alias("b"))


def _blocks(data: Column, size: int) -> Column:
    last = F.greatest(F.ceil(F.octet_length(data) / size), F.lit(1)) - 1
    return F.transform(F.sequence(F.lit(0).cast("long"), last),
                       lambda i: F.substring(data, (i * size + 1).cast("int"), F.lit(size)))


def _pairs(names: Column) -> Column:
    """Adjacent names, two by two; a name left over at the end stands alone."""
    firsts = F.filter(names, lambda _, i: i % 2 == 0)
    return F.transform(firsts, lambda x, i: F.struct(x.alias("left"), F.get(names, 2 * i + 1).alias("right")))


def _named_apart(contents: DataFrame, seed: int) -> bool:
    """Whether no name stands for two contents of the one column of ``contents``."""
    content = F.col(contents.columns[0])
    named = contents.select(_name(content, seed).alias("name"), content.alias("content")).distinct()
    return named.groupBy("name").count().filter("count > 1").isEmpty()


def _seed_for(contents: DataFrame) -> int:
    seed = 0
    while not _named_apart(contents, seed):
        seed += 1
    return seed


def name_texts(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """One row per row of ``docs``: row, doc_id, chars, text_sha256 and ``identity``,
    which two rows share exactly if their texts are equal without white space.
    A null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    squeezed = docs.select("doc_id", F.length(text).alias("chars"),
                           F.regexp_replace(text, BLANKS, "").cast("binary").alias("data"))
    seed = _seed_for(squeezed.select(F.explode(_blocks(F.col("data"), block_bytes)).alias("block")))
    level = saved(squeezed.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "chars",
        F.sha2("data", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("data"), block_bytes), lambda b: _name(b, seed)).alias("names"),
    ), "block-names")

    done, depth = [], 0
    while True:
        done.append(level.filter(F.size("names") == 1).select(
            "row", "doc_id", "chars", "text_sha256",
            F.struct(F.lit(depth).alias("depth"), F.get("names", F.lit(0)).alias("name")).alias("identity")))
        longer = level.filter(F.size("names") > 1)
        if longer.isEmpty():
            return reduce(DataFrame.unionAll, done)
        seed = _seed_for(longer.select(F.explode(_pairs(F.col("names"))).alias("pair")))
        level = saved(longer.withColumn("names", F.transform(_pairs(F.col("names")), lambda p: _name(p, seed))),
                      "block-names")
        depth += 1


def exact_copies(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the group of equal texts it is in.

    Texts are equal if they are identical once the characters space and U+0009
    to U+000D are deleted; null counts as empty. Of a group, the row with the
    most characters stays, then the smallest doc_id (null last), then the first
    row. Returns doc_id, keep_id, group_size, kept, text_sha256; other columns
    of ``docs`` are not read. An empty table gives an empty result.
    """
    rows = name_texts(docs, block_bytes)
    best = F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id"), (-F.col("row")).alias("minus_row")))
    # Written, so that the join below reads two plain shuffles, of which Spark can split a large group.
    groups = saved(rows.groupBy("identity").agg(F.count("*").alias("group_size"), best.alias("best"))
                   .filter("group_size > 1"), "copy-groups")
    return rows.join(groups, "identity", "left").select(
        "doc_id",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(-F.col("best.minus_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("best").isNull() | (F.col("row") == -F.col("best.minus_row"))).alias("kept"),
        "text_sha256",
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each different text, with all its columns.

    Which row stays is told by ``exact_copies``. If a doc_id is missing or
    repeated, the order of rows decides in its place.
    """
    rows, key = keyed(docs)
    copies = exact_copies(rows.select(F.col(key).alias("doc_id"), "text"))
    return without(rows, key, copies.filter(~F.col("kept")).select("doc_id")).select(docs.columns)
