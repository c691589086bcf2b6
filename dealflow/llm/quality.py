"""Text quality by perplexity under a model of trusted text.

The model is an interpolated Kneser-Ney model with three discounts for each
order, over runs of up to five characters, which are taken as they stand. So it
serves languages with and without blanks between words, and grows with the
trusted text. Counts, contexts and costs are Spark tables.

The cost of a run splits into terms that belong to one shorter run each. A task
adds those of the most frequent runs itself, from a table of bounded size. The
others are joined with the documents' counts of them and summed per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from dealflow.llm.tables import broadcast_if_small, saved
from dealflow.llm.word_hashes import FACTOR, mix, slices

ORDER = 5
#: Stands before the first character of a text.
START = 2
#: Told apart from a run itself, its number as the context of another character.
CONTEXT = 0x5851F42D4C957F2D
#: Characters that one round of array operations works on.
BLOCK = 1 << 20
#: Runs whose costs every task holds, at some 60 bytes each.
FREQUENT = 1_000_000
#: Characters of usual text with which every text is judged, so that a few odd ones don't condemn a short text.
USUAL = 100
#: Bits, in words of 64, that mark which other runs the model may hold: 8 MB.
MARKS = 1 << 20


def blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Characters of the texts of ``column``, the row of each, and the places where a run of ORDER ends."""
    pad = np.full(ORDER - 1, START, np.uint32)
    for first, texts in slices(column):
        parts = [np.frombuffer(t.decode("utf-8", "replace").encode("utf-32-le"), "<u4") for t in texts]
        codes = np.maximum(np.concatenate([x for part in parts for x in (pad, part)]), 1)
        row = np.repeat(np.arange(first, first + len(parts)), [len(pad) + len(part) for part in parts])
        ends = np.ones(len(codes), bool)
        begins = np.cumsum([0, *(len(pad) + len(part) for part in parts[:-1])])
        ends[(begins[:, None] + np.arange(len(pad))).ravel()] = False
        for at in range(len(pad), len(codes), BLOCK):
            part = slice(at - len(pad), at + BLOCK)
            places = np.flatnonzero(ends[part])
            yield codes[part], row[part], places[places >= len(pad)]


def run_numbers(codes: np.ndarray) -> list[np.ndarray]:
    """For each length up to ORDER, a number for the run of characters that ends at each place."""
    numbers, power = [np.zeros(len(codes), np.uint64)], 1
    for length in range(1, ORDER + 1):
        number = numbers[-1].copy()
        number[length - 1 :] += codes[: len(codes) - length + 1] * np.uint64(power)
        numbers.append(number)
        power = power * FACTOR % (1 << 64)
    return numbers


@F.pandas_udf(LongType())
def number_of(run: pd.Series) -> pd.Series:
    """The number that ``run_numbers`` gives a run."""
    codes = run.to_numpy().astype(f"<U{ORDER}").view(np.uint32).reshape(len(run), ORDER)
    number = np.zeros(len(run), np.uint64)
    for code in codes.T:
        number = np.where(code > 0, number * np.uint64(FACTOR) + code, number)
    return pd.Series(number.view(np.int64))


def run_counts(docs: DataFrame) -> DataFrame:
    """Counts of all runs of ORDER characters in ``docs`` (text): run, n."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes, _, ends in blocks(batch["text"]):
                _, at, n = np.unique(run_numbers(codes)[ORDER][ends], return_index=True, return_counts=True)
                runs = codes[ends[at][:, None] + np.arange(1 - ORDER, 1)].astype("<u4")
                yield pa.RecordBatch.from_arrays([pa.array(runs.view(f"<U{ORDER}").ravel(), pa.string()), pa.array(n)], names=["run", "n"])
    return docs.select("text").mapInArrow(tally, "run string, n long").groupBy("run").agg(F.sum("n").alias("n"))


def learn(trusted: DataFrame) -> tuple[DataFrame, float]:
    """The model of ``trusted`` (text), and the log probability of a character that it lacks.

    Rows are number, n, whole and part. For a run, ``whole`` is the log probability
    of its last character after the others, and ``part`` what that adds to the
    estimate from the shorter run. For a context both are the log weight of the shorter run.
    """
    orders, counts = [], saved(run_counts(trusted), "run-counts")
    for length in range(ORDER, 0, -1):
        n1, n2, n3, n4 = (max(x or 0, 1) for x in counts.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first())
        y = n1 / (n1 + 2 * n2)
        less = [max(0.05, min(i + 0.95, i + 1 - (i + 1) * y * b / a)) for i, (a, b) in enumerate([(n1, n2), (n2, n3), (n3, n4)])]
        discount = F.when(F.col("n") == 1, less[0]).when(F.col("n") == 2, less[1]).otherwise(less[2])
        table = counts.withColumns({"context": F.substring("run", 1, length - 1), "less": F.least(discount, F.col("n"))})
        totals = table.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("less") / F.sum("n")).alias("weight"))
        orders.append((table, totals))
        # A shorter run counts once for each character that comes before it.
        if length > 1:
            counts = saved(counts.groupBy(F.expr("substring(run, 2)").alias("run")).agg(F.count("*").alias("n")), "run-counts")

    weight = orders[-1][1].first()
    unseen = float(np.log((weight["weight"] if weight else 1.0) / (counts.count() + 1)))
    shorter, rows = None, []
    for table, totals in reversed(orders):
        joined = table.join(totals, "context")
        if shorter is None:
            joined = joined.withColumn("estimate", F.lit(unseen))
        else:
            joined = joined.withColumn("rest", F.expr("substring(run, 2)")).join(
                shorter.select(F.col("run").alias("rest"), F.col("whole").alias("below")), "rest").withColumn("estimate", F.ln("weight") + F.col("below"))
            rows.append(totals.select(number_of("context").bitwiseXOR(F.lit(CONTEXT)).alias("number"), F.col("total").alias("n"),
                                      F.ln("weight").alias("whole"), F.ln("weight").alias("part")))
        whole = F.ln((F.col("n") - F.col("less")) / F.col("total") + F.exp("estimate"))
        shorter = saved(joined.select("run", "n", whole.alias("whole"), (whole - F.col("estimate")).alias("part")), "run-costs")
        rows.append(shorter.select(number_of("run").alias("number"), "n", "whole", "part"))
    model = rows[0]
    for more in rows[1:]:
        model = model.unionByName(more)
    return saved(model, "model"), unseen


def places(numbers: np.ndarray, bits: int) -> np.ndarray:
    """A random place below 2 ** ``bits`` for each number."""
    return mix(numbers + np.uint64(bits)) >> np.uint64(64 - bits)


class Costs:
    """Values by number, each in a place of its own in one of a few tables."""

    def __init__(self, numbers: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(numbers):
            bits = max((4 * len(numbers)).bit_length(), 4)
            place, first = np.unique(places(numbers, bits), return_index=True)
            held, value = np.zeros(1 << bits, np.uint64), np.full(1 << bits, np.nan, np.float32)
            held[place], value[place] = numbers[first], values[first]
            self.tables.append((bits, held, value))
            numbers, values = np.delete(numbers, first), np.delete(values, first)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The value of each number, NaN for those not held."""
        found, left = np.full(len(numbers), np.nan, np.float32), np.arange(len(numbers))
        for bits, held, value in self.tables:
            place = places(numbers[left], bits)
            hit = held[place] == numbers[left]
            found[left[hit]] = value[place[hit]]
            left = left[~hit]
        return found


def split_by_use(model: DataFrame, frequent: int) -> tuple[pa.Table, DataFrame]:
    """The ``frequent`` most frequent rows of ``model`` at most, and the table of the others."""
    size = F.floor(F.log2("n") * 8)
    # One row for each size, of which there are some hundreds.
    sizes = model.groupBy(size.alias("size")).count().orderBy(F.desc("size")).toPandas()
    fits = sizes["size"][sizes["count"].cumsum() <= frequent]
    least = int(fits.min()) if len(fits) else 1 << 20
    return model.filter(size >= least).select("number", "whole").toArrow(), model.filter(size < least)


def marks(rare: DataFrame) -> np.ndarray:
    """Bits of which those of the numbers in ``rare`` are set."""
    place = F.pmod("number", F.lit(MARKS * 64))
    words = rare.groupBy(F.floor(place / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(pmod(number, 64)))")).alias("bits")).toArrow()
    table = np.zeros(MARKS, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint64)


class Scores(NamedTuple):
    """Log probabilities of a batch's texts, and the numbers still to be looked up for each."""

    length: np.ndarray
    log_p: np.ndarray
    wanted: pa.Array


def score(texts: pa.Array, costs: Costs, marked: np.ndarray, unseen: float) -> Scores:
    length, log_p = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    rows, wanted = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]

    def add(row: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Add what is known of ``numbers`` to their rows, note the others that the model may hold; true where known."""
        value = costs.find(numbers)
        known = ~np.isnan(value)
        log_p[:] += np.bincount(row[known], value[known], len(log_p))
        row, numbers = row[~known], numbers[~known]
        place = numbers % np.uint64(MARKS * 64)
        maybe = marked[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
        rows.append(row[maybe])
        wanted.append(numbers[maybe])
        return known

    for codes, row, left in blocks(texts):
        length += np.bincount(row[left], minlength=len(length))
        numbers = run_numbers(codes)
        for n in range(ORDER, 0, -1):
            left = left[~add(row[left], numbers[n][left])]
            if n > 1:
                add(row[left], numbers[n - 1][left - 1] ^ np.uint64(CONTEXT))
        log_p += unseen * np.bincount(row[left], minlength=len(log_p))

    pairs = pd.DataFrame({"row": np.concatenate(rows), "number": np.concatenate(wanted).view(np.int64)}).groupby(["row", "number"]).size()
    ends = np.searchsorted(pairs.index.get_level_values(0), np.arange(len(texts) + 1))
    looked_up = pa.StructArray.from_arrays([pa.array(pairs.index.get_level_values(1), pa.int64()), pa.array(pairs.to_numpy(), pa.int64())], ["number", "times"])
    return Scores(length, log_p, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), looked_up))


def perplexities(docs: DataFrame, trusted: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Add ``length`` and ``perplexity`` per character to (doc_id, lang) of every text of ``docs``; null for null and empty texts.

    Tasks hold the costs of the ``frequent`` most frequent runs of ``trusted``; the result doesn't depend on how many.
    """
    model, unseen = learn(trusted)
    held, rare = split_by_use(model, frequent)
    shared = docs.sparkSession.sparkContext.broadcast((held["number"].to_numpy().view(np.uint64), held["whole"].to_numpy().astype(np.float32), marks(rare)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, values, marked = shared.value
        costs = Costs(numbers, values)
        for batch in batches:
            s = score(batch["text"], costs, marked, unseen)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["lang"], pa.array(s.length), pa.array(s.log_p), s.wanted],
                                             names=["row", "doc_id", "lang", "length", "log_p", "wanted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = saved(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "text").mapInArrow(
        run, f"row long, doc_id {kind}, lang string, length long, log_p double, wanted array<struct<number: long, times: long>>"), "scored")
    more = scored.select("row", F.inline("wanted")).join(rare, "number").groupBy("row").agg(F.sum(F.col("times") * F.col("part")).alias("more"))
    log_p = F.col("log_p") + F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select("doc_id", "lang", "length", F.when(F.col("length") > 0, F.exp(-log_p / F.col("length"))).alias("perplexity"))


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, slack: float = 1.1) -> DataFrame:
    """Keep the documents of ``docs`` (doc_id, lang, text) that read like trusted text.

    ``trusted_ids`` (doc_id) names the trusted documents. A hash of doc_id sets a
    fifth of them apart: the model counts the others, and a language's limit is the
    ``quantile`` of the perplexities of those it has not seen, times ``slack``,
    since clean text beyond the quantile reads only a little worse. Texts are
    compared with ``USUAL`` characters of usual text added; ``limit`` is what that
    leaves for a text of its length.

    A language with none set apart has the limit over all languages, or that of its
    own counted documents if higher. Null is a language. Documents of a language
    without trusted text are kept, as are null and empty texts, which have no
    perplexity. Rows that repeat a doc_id are judged one by one. Returns doc_id,
    lang, perplexity, limit and kept.
    """
    trusted = saved(trusted_ids.select("doc_id").distinct(), "trusted")
    # The first by hash is always set apart, so that there is a limit however few are trusted.
    order = F.xxhash64("doc_id")
    apart = (F.pmod(order, F.lit(5)) == 0) | (order == F.lit(trusted.agg(F.min(order)).first()[0]).cast("long"))
    counted = broadcast_if_small(trusted.filter(~apart))
    scored = saved(perplexities(docs, docs.join(counted, "doc_id", "left_semi")), "perplexities")

    usual = scored.join(trusted.filter(apart), "doc_id").agg(F.avg(F.ln("perplexity"))).first()[0] or 0.0
    judged = F.exp((F.col("length") * F.ln("perplexity") + USUAL * usual) / (F.col("length") + USUAL))

    def limit(perplexity: Column) -> Column:
        return slack * F.percentile_approx(perplexity, F.lit(quantile), F.lit(10_000))

    known = scored.join(trusted.withColumn("unseen", apart), "doc_id").withColumn("judged", judged).withColumn("new", F.when(F.col("unseen"), F.col("judged")))
    # One row for each language.
    limits = known.groupBy(F.col("lang").alias("of")).agg(limit(F.col("new")).alias("own"), limit(F.col("judged")).alias("counted")).crossJoin(
        F.broadcast(known.agg(limit(F.col("new")).alias("overall")))).select("of", F.coalesce("own", F.greatest("overall", "counted")).alias("most"))
    own_limit = F.when(F.col("length") > 0, F.exp(F.ln("most") + USUAL / F.col("length") * (F.ln("most") - usual)))
    return scored.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("of")), "left").withColumn("limit", own_limit).select(
        "doc_id", "lang", "perplexity", "limit", F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("kept"))
