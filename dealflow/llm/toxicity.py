"""Toxicity of texts whose words may be disguised.

A disguised word is treated as the output of a noisy channel: letters became
look-alike signs, were repeated, or were spaced out. Viterbi decoding over the
lattice of letters that may have stood there finds the most likely original
under a character trigram model of the corpus. Letters spaced out over several
words are parted where known words make the reading most likely. The restored
words are scored with a lexicon learnt from labelled documents.

A word's weight is the logarithm of how much more often it stands in toxic texts
than in others, by a lower bound. Places in toxic texts count by the word
before, so a passage copied into many documents counts once. Beginnings of words
are weighed as well, which covers forms that no labelled document has. A text's
score adds the weights of all its words and takes off what a toxic text of its
length would be expected to hold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import broadcast_if_small, saved

#: Letters that a sign may stand for.
LOOKALIKES = {"4": "a", "@": "a", "8": "b", "(": "c", "3": "e", "6": "g", "9": "g", "1": "il", "!": "il", "|": "il",
              "0": "o", "5": "s", "$": "s", "7": "t", "+": "t", "2": "z"}
SEPARATORS = set("-._*~'")
#: Cost in nats of reading a sign as a letter, and of dropping a repeated letter or a separator.
SWAP, DROP = 1.0, 1.0
#: Symbols of the character model: 0 ends words, 1 to 26 are a to z, other letters share the rest.
SYMBOLS = 64
DISGUISED = re.compile(r"(.)\1\1|[^\W\d_][\W\d_]+[^\W\d_]|[\d@$!|(+][^\W\d_]|[^\W\d_][\d@$|+]")
#: Three or more letters standing alone in a row, each perhaps with signs around it.
SPACED = re.compile(r"""(?<!\S)["'(\[{<*_~-]*+\S[.,;:?!"')\]}>*_~-]*+(?:\s+\S[.,;:?!"')\]}>*_~-]*+){2,}(?!\S)""")
#: Signs repeated at the end of a word, which are decoration.
SIGN_RUN = re.compile(r"(\W)\1+$")
EDGES = ".,;:?\"'()[]{}<>&%#*-_/\\"
#: Words whose scores a task remembers, some 50 MB of them; all are dropped when there are more.
REMEMBERED = 300_000
#: A word that makes up less than one in so many words isn't known by its own count.
RARE = 1_000_000


def symbols(text: str) -> np.ndarray:
    code = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    return np.where((code >= 97) & (code <= 122), code - 96, np.where(code >= 0xC0, 27 + code % (SYMBOLS - 27), 0))


@lru_cache(4096)
def symbol(letter: str) -> int:
    return int(symbols(letter)[0])


def trigram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of all character trigrams in all texts of ``docs``; SYMBOLS ** 3 cells."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                s = symbols(f"  {(text.as_py() or '').lower()} ")
                np.add.at(total, (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])

    counts = np.zeros(SYMBOLS**3)
    for row in docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row["cell"]] = row["n"]
    return counts


def word_counts(docs: DataFrame) -> dict[str, int]:
    """How often the words of two or more letters stand in all texts of ``docs``.

    Words found fewer than five times, or less than once in ``RARE`` words, are
    left to the character model, so the result has at most ``RARE`` words.
    """
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}]+")).alias("word")).filter("length(word) > 1")
    counted = saved(words.groupBy("word").count().filter("count >= 5"), "word-counts")
    total = counted.agg(F.sum("count")).first()[0] or 0
    return {r["word"]: r["count"] for r in counted.filter(F.col("count") >= total / RARE).collect()}


class Restorer:
    """Reads disguised words under a character trigram model, and tells spaced-out words apart by ``words``, their counts."""

    def __init__(self, counts: np.ndarray, words: dict[str, int] | None = None):
        abc = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
        bc = abc.sum(0)
        c = (bc.sum(0) + 1) / (bc.sum() + SYMBOLS)
        p_bc = (bc + 5 * c) / (bc.sum(1, keepdims=True) + 5)
        p = (abc + 5 * p_bc) / (abc.sum(2, keepdims=True) + 5)
        self.cost = (-np.log(p)).tolist()
        total = sum((words or {}).values())
        self.words = {word: log(total / n) for word, n in (words or {}).items()}
        self.lengths = sorted(set(map(len, self.words)))

    def restore(self, word: str) -> str:
        """The most likely original of a lower-case word, or of the words in a row of single letters with blanks between."""
        # A path is its last letter and the path before.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        for i, sign in enumerate(word):
            options = [(sign, 0.0)] if sign not in SEPARATORS else [("", 0.1)]
            options += [(letter, SWAP) for letter in LOOKALIKES.get(sign, "")]
            if sign == " " or i and word[i - 1] == sign:
                options.append(("", 0.0 if sign == " " else DROP))
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, path) in paths.items():
                for letter, extra in options:
                    if letter:
                        c = symbol(letter)
                        state, total = (b, c), cost + extra + self.cost[a][b][c] + 8.0 * (c == 0 and letter != " ")
                    else:
                        state, total = (a, b), cost + extra
                    if state not in following or total < following[state][0]:
                        following[state] = total, (letter, path) if letter else path
            paths = following
        path = min(((cost + self.cost[a][b][0], path) for (a, b), (cost, path) in paths.items()), key=lambda end: end[0])[1]
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))


    def part(self, letters: str) -> list[str]:
        """The most likely words that ``letters`` make up: known words by their counts, others by their trigrams."""
        codes = [0, 0, *map(symbol, letters)]
        never = (float("inf"), 0)
        # Least cost up to each letter, and where its word began: at a word's end, after its first letter, and further in.
        ended, first, inside = [(0.0, 0)], never, never
        for i in range(1, len(letters) + 1):
            a, b, c = codes[i - 1 : i + 2]
            first, inside = (ended[-1][0] + self.cost[b][0][c], i - 1), min(
                (first[0] + self.cost[0][b][c], first[1]), (inside[0] + self.cost[a][b][c], inside[1]))
            known = ((ended[i - n][0] + self.words[word], i - n) for n in self.lengths if n <= i and (word := letters[i - n : i]) in self.words)
            ended.append(min((first[0] + self.cost[0][c][0], first[1]), (inside[0] + self.cost[b][c][0], inside[1]), *known))
        found, end = [], len(letters)
        while end:
            found.append(letters[ended[end][1] : end])
            end = ended[end][1]
        return found[::-1]


def words_of(text: str, restorer: Restorer) -> list[str]:
    """Words in lower case, and those that letters standing alone in a row make up."""
    text = text.lower()
    words = text.split()
    for row in SPACED.finditer(text):
        letters = (sign.strip(EDGES).rstrip("!") or (sign if sign in LOOKALIKES else "") for sign in row[0].split())
        words += restorer.part(restorer.restore(" ".join(filter(None, letters))).replace(" ", ""))
    return words


def plain_word(word: str, restorer: Restorer) -> str:
    """A word without the signs around it, restored if it looks disguised."""
    bare = SIGN_RUN.sub("", word).strip(EDGES).rstrip("!")
    return restorer.restore(bare) if DISGUISED.search(bare) else bare


def forms(word: str) -> list[str]:
    """A word and its beginnings of three to eight letters, written ``^abc``."""
    return [word, *("^" + word[:n] for n in range(3, min(len(word), 9)))]


def labelled_words(texts: DataFrame, restorer: Restorer) -> DataFrame:
    """How often each word, as it is written, stands in the toxic and in the other ``texts``: toxic, word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((toxic, word) for toxic, text in zip(batch["toxic"].to_pylist(), batch["text"], strict=True)
                             for word in words_of(text.as_py() or "", restorer))
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in counts], pa.int32()), pa.array([w for _, w in counts], pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], names=["toxic", "word", "n"])

    return texts.select("toxic", "text").mapInArrow(count, "toxic int, word string, n long").groupBy("toxic", "word").agg(F.sum("n").alias("n"))


def learn_lexicon(texts: DataFrame, words: DataFrame, restorer: Restorer, least: float = 2.0, z: float = 3.5) -> dict[str, float]:
    """Weights of words and beginnings from ``texts`` (text, toxic) and their ``labelled_words``, those of ``least`` or more.

    A weight is taken at the lower Wilson bound, at ``z``, of the toxic share of places.
    """
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = lru_cache(REMEMBERED // 4)(lambda word: plain_word(word, restorer))
        for batch in batches:
            seen = set()
            for text in batch["text"]:
                seen.update(pairwise(["", *map(plain, words_of(text.as_py() or "", restorer))]))
            found = [place for place in seen if len(place[1]) > 2]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in range(2)], names=["before", "word"])

    # Places are only told apart, so their hashes will do. The form "" counts them all.
    beginnings = F.expr("if(length(word) > 3, transform(sequence(3, least(length(word) - 1, 8)), n -> '^' || left(word, n)), array())")
    toxic = {r["form"]: r["n"] for r in texts.filter("toxic = 1").select("text").mapInArrow(places, "before string, word string")
             .select("word", F.xxhash64("before", "word").alias("place")).distinct()
             .select(F.explode(F.concat(F.array(F.lit(""), "word"), beginnings)).alias("form")).groupBy("form").agg(F.count("*").alias("n"))
             .filter("n >= 5 OR form = ''").collect()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
                plain = plain_word(word, restorer)
                if len(plain) > 2:
                    for form in ["", *forms(plain)]:
                        if form in toxic:
                            counts[form] += n
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["form", "n"])

    clean = {r["form"]: r["n"] for r in words.filter("toxic = 0").select("word", "n").mapInArrow(count, "form string, n long")
             .groupBy("form").agg(F.sum("n").alias("n")).collect()}
    # A beginning whose toxic places are mostly those of one longer beginning says nothing of its own.
    longer = {form[:-1] for form, t in toxic.items() if len(form) > 4 and form[0] == "^" and t >= 0.8 * toxic.get(form[:-1], t + t)}
    weights = {}
    for form, t in toxic.items():
        if form in longer:
            continue
        n = t + clean.get(form, 0)
        p = t / n
        bound = (p + z * z / (2 * n) - z * (p * (1 - p) / n + z * z / (4 * n * n)) ** 0.5) / (1 + z * z / n)
        weight = log(max(bound, 1e-9) / (1 - bound) * (clean.get("", 0) + 1) / toxic[""])
        if form and weight >= least:
            weights[form] = weight
    return weights


class Scorer:
    """Adds up word weights of texts, remembering those of words it has met."""

    def __init__(self, lexicon: dict[str, float], restorer: Restorer):
        self.lexicon, self.restorer, self.known = lexicon, restorer, {}

    def weigh(self, word: str) -> float:
        plain = plain_word(word, self.restorer)
        spelt = {plain, re.sub(r"(.)\1+", r"\1", plain)} if re.search(r"(.)\1", plain) else {plain}
        return max(self.lexicon.get(form, 0.0) for word in spelt for form in forms(word))

    def weights(self, text: str) -> list[float]:
        words = words_of(text, self.restorer)
        weights = list(map(self.known.get, words))
        if None in weights:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new = {w: self.weigh(w) for w in {w for w, x in zip(words, weights, strict=True) if x is None}}
            self.known |= {w: x for w, x in new.items() if len(w) <= 64}
            weights = [new[w] if x is None else x for w, x in zip(words, weights, strict=True)]
        return weights


class Judge:
    """Scores texts by what was learnt from labelled ones; without a toxic label, every text scores 0."""

    def __init__(self, restorer: Restorer | None = None, lexicon: dict[str, float] | None = None, prior: float = 0.0, expected: float = 0.0):
        self.restorer, self.lexicon, self.prior, self.expected = restorer, lexicon or {}, prior, expected

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Rows with the scores of their column text, some hundred at a time, which bounds what waits in memory."""
        scorer = Scorer(self.lexicon, self.restorer) if self.restorer else None
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
            scores = np.zeros(batch.num_rows)
            for row, text in enumerate(batch["text"] if scorer else ()):
                weights = scorer.weights(text.as_py() or "")
                odds = self.prior + sum(weights) - self.expected * len(weights)
                scores[row] = 1 / (1 + exp(-min(max(odds, -30.0), 30.0)))
            yield batch, scores


def learn(docs: DataFrame, labelled: DataFrame) -> Judge:
    """Learn from all texts of ``docs`` how letters follow each other and which words there are, and from all labelled ones which are toxic."""
    labels = labelled.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = saved(docs.select("doc_id", "text").join(broadcast_if_small(labels.dropDuplicates(["doc_id"])), "doc_id").select("toxic", "text"), "labelled-texts")
    totals = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if 1 not in totals:
        return Judge()
    restorer = Restorer(trigram_counts(docs), word_counts(docs))
    words = saved(labelled_words(texts, restorer), "labelled-words")
    lexicon = learn_lexicon(texts, words, restorer)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon, restorer)
        for batch in batches:
            found = [n if scorer.weigh(word) else 0 for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(found, pa.int64()), batch["n"]], names=["toxic", "hits", "words"])

    rate = {r["toxic"]: r["hits"] / max(r["words"], 1) for r in words.mapInArrow(hits, "toxic int, hits long, words long")
            .groupBy("toxic").agg(F.sum("hits").alias("hits"), F.sum("words").alias("words")).collect()}
    return Judge(restorer, lexicon, log(totals[1] / totals.get(0, 1)), rate.get(1, 0.0) - rate.get(0, 0.0))


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) from 0 to 1; higher is more likely toxic.

    ``labelled`` (doc_id, toxic) names the documents to learn from, all of which
    are read. The character model and the known words count all texts. Null and
    empty texts score as the share of toxic labels has it. If no label is toxic,
    all texts score 0. Rows that repeat a doc_id are scored one by one. Returns
    doc_id and score.
    """
    judge = learn(docs, labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in judge.scores(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that ``toxicity`` scores below ``threshold``, with all their columns.

    Each row is judged by its own text, whatever its doc_id.
    """
    judge = learn(docs, labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in judge.scores(batches):
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
