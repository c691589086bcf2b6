"""A training corpus from raw documents: toxic texts, copies, near copies and
benchmark leaks go, and what stays is encoded to token ids.

Every stage takes (spark, docs, data_dir) and judges all rows that the stage
before it kept. ``run`` writes each stage's rows as Parquet below the shared
folder and reads them back, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealflow.llm import bpe, decontamination, exact_dedup, ngram_join, toxicity
from dealflow.llm.queries import table, vocabulary
from dealflow.llm.tables import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't read as toxic, judged as the labelled ones teach."""
    return toxicity.without_toxic(docs, table(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts: four fifths of their runs of five words in common."""
    return ngram_join.without_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark, not even a slightly changed one."""
    return decontamination.without_leaks(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids: doc_id, n_tokens, ids."""
    return bpe.round_trip(docs, vocabulary()).select("doc_id", "n_tokens", "ids")


STAGES = [("toxicity", drop_toxic), ("exact copies", drop_copies), ("near duplicates", drop_near_duplicates),
          ("benchmark leaks", drop_leaks), ("token ids", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the documents that pass all stages: doc_id, n_tokens, ids."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
