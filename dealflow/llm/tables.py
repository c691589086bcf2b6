"""Tables that a job writes to the shared folder and reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return a frame reading it.

    Later jobs start from these files, so neither a lost executor nor a second
    use repeats the work above them, and values such as row numbers stay fixed.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows of a few numbers up to which one side of a join is broadcast; it then stays within some tens of MB.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``BROADCAST_ROWS`` rows, else as it is, to be shuffled."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` and the name of a whole-number column that tells all its rows apart.

    That is doc_id if no row lacks or repeats it. Otherwise the rows are written
    with a number of their own.
    """
    if docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1").isEmpty():
        return docs, "doc_id"
    key = "row"
    while key in docs.columns:
        key += "_"
    return saved(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-rows"), key


def without(docs: DataFrame, key: str, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``key`` is not in ``gone`` (doc_id)."""
    return docs.join(broadcast_if_small(gone.withColumnRenamed("doc_id", key)), key, "left_anti").select(docs.columns)
