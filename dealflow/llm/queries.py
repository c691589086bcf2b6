"""Jobs over the tables of a data folder, each (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm import (alignment, bpe, decontamination, exact_dedup, ngram_join, quality, secret_scan, sharding, token_store, toxicity,
                          url_filter)

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: Common suffixes of two labels under which anyone can register a domain.
SUFFIXES = ["ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.za", "co.in", "co.jp", "ne.jp", "or.jp",
            "co.kr", "com.ar", "com.br", "com.cn", "com.hk", "com.mx", "com.sg", "com.tr", "com.tw", "com.ua", "co.il", "co.id"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """Text of the byte-level vocabulary in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, by default that named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_dedup.exact_copies(table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, copies together."""
    placed = sharding.balanced_shards(table(spark, data_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url allowed or blocked, by rules or the reputation of its host.

    A page's path ends with the number of the document that it shows; a label
    of that document is the page's outcome: good if of high quality and not toxic.
    """
    labels = table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("shown"), ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", F.expr("try_cast(regexp_extract(url, '://[^?#]*/([0-9]+)', 1) AS bigint)").alias("shown"))
    return url_filter.judge_urls(pages.join(labels, "shown", "left"), URL_RULES, suffixes=SUFFIXES)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded to token ids and decoded again, as digests."""
    return bpe.round_trip(table(spark, data_dir, "documents"), vocabulary()).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus written as token ids and read back, with each document's place."""
    return token_store.read_tokens(token_store.write_tokens(table(spark, data_dir, "documents"), vocabulary()))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside the held-out quarter."""
    labels = table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    return toxicity.toxicity(table(spark, data_dir, "documents"), labels).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, and which."""
    return decontamination.leaked_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of at least 0.85 between runs of four words."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents"), n=4, part=85, whole=100)


def judged_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document kept or not by its perplexity under a model of those labelled good."""
    good = table(spark, data_dir, "labels").filter("quality = 1")
    return quality.judge_quality(table(spark, data_dir, "documents"), good)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and where all of them stand."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = (F.size(F.filter("spans.kind", lambda k: k == kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KNOWN)
    return found.select("doc_id", *counts, F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's tokens in two vocabularies, aligned, and how usual the links between them are."""
    aligned = alignment.align(table(spark, data_dir, "documents"), vocabulary(), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
