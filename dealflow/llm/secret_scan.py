"""Secrets in texts: known forms, and strings too random to be ordinary text.

Known forms are assignments to telling names, access keys and long hexadecimal
strings. Other long runs of letters, digits and joining signs are put to three
tests of randomness under the smallest alphabet that holds them: is each sign
equally frequent (chi-squared), do signs of the alphabet's two halves alternate
by chance (runs), and are neighbours independent (serial correlation)?

What ordinary text scores is learnt from the corpus itself: all its words are
strung together, as names, slugs and paths are, cut into strings of several
lengths, and put to the same tests. A run's p-value is the share of such strings
of its length that use its alphabet and look as random. Runs of each length are
then accepted as secrets by the Benjamini-Hochberg procedure, so that only a set
share of what is found may be ordinary text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.llm.tables import saved

#: Known forms: the group that must be long enough, and its least length.
KNOWN = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*KNOWN, "random"]
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
WORD = re.compile(rb"[A-Za-z0-9]+")
#: Alphabets of encodings, smallest first; the last one holds every sign of a run.
ALPHABETS = [digits, digits + "abcdef", digits + "ABCDEF", ascii_lowercase, ascii_uppercase, ascii_uppercase + "234567",
             digits + ascii_lowercase, digits + ascii_uppercase, ascii_uppercase + ascii_lowercase, digits + ascii_uppercase + ascii_lowercase,
             ascii_uppercase + ascii_lowercase + digits + "+/", ascii_uppercase + ascii_lowercase + digits + "-_",
             ascii_uppercase + ascii_lowercase + digits + "+/-_"]
SIZES = np.array(list(map(len, ALPHABETS)))
CODES = np.zeros((len(ALPHABETS), 128), np.int64)
HELD_BY = np.zeros(128, np.int64)
for _n, _signs in enumerate(ALPHABETS):
    CODES[_n, list(_signs.encode())] = np.arange(len(_signs))
    HELD_BY[list(_signs.encode())] |= 1 << _n
#: Lengths from which runs are judged apart, and signs that string words together.
LENGTHS = np.array([16, 20, 28, 40, 56, 80])
JOINTS = [b"", b"-", b"_", b"/"]
#: Steps of the randomness score, four for each doubling.
STEPS = 64
#: Runs that hold less information than this could be guessed, and are too short to judge.
LEAST_BITS = 64
SPANS, TRIED = (pa.list_(pa.struct([(c, pa.int32()) for c in names])) for names in (("start", "rank", "end"), ("start", "end", "cell")))
USUAL = pa.list_(pa.struct([("cell", pa.int32()), ("n", pa.int64())]))


def battery(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Alphabet and score of the strings that begin at ``starts`` and together make up ``data``.

    The score adds the squares of three standard scores; it is near 3 for random strings.
    """
    raw = np.frombuffer(data, np.uint8)
    n = np.diff(np.append(starts, len(raw)))
    held = np.bitwise_and.reduceat(HELD_BY[raw], starts)
    alphabet = np.log2(held & -held).astype(np.int64)
    owner = np.repeat(np.arange(len(starts)), n)
    codes, k = CODES[alphabet[owner], raw], SIZES[alphabet]

    counts = np.bincount(owner * SIZES[-1] + codes, minlength=len(starts) * SIZES[-1]).reshape(len(starts), -1)
    uniformity = ((counts**2).sum(1) * k / n - n - (k - 1)) / np.sqrt(2 * (k - 1) * (n - 1) / n)

    inside = np.append(owner[1:] == owner[:-1], False)
    upper = 2 * codes >= k[owner]
    changes = np.add.reduceat(inside & (upper != np.roll(upper, -1)), starts, dtype=np.int64)
    runs = (2 * changes - (n - 1)) / np.sqrt(n - 1)

    centred = codes - (k[owner] - 1) / 2
    serial = np.add.reduceat(inside * centred * np.roll(centred, -1), starts) / ((k * k - 1) / 12 * np.sqrt(n - 1))
    return alphabet, uniformity**2 + runs**2 + serial**2


def cells(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Class of length, alphabet and step of the score of each string, as one number."""
    alphabet, score = battery(data, starts)
    length = np.searchsorted(LENGTHS, np.diff(np.append(starts, len(data))), "right") - 1
    step = np.minimum(4 * np.log2(1 + score), STEPS - 1).astype(np.int64)
    return (length * len(ALPHABETS) + alphabet) * STEPS + step


def ordinary(texts: list[bytes]) -> Counter:
    """Cells of strings made of all words of ``texts``, a quarter with each joining sign."""
    words = [w for w in WORD.findall(b"\n".join(texts)) if len(w) < LENGTHS[0]]
    found: Counter = Counter()
    for i, joint in enumerate(JOINTS):
        strung = joint.join(words[i * len(words) // 4 : (i + 1) * len(words) // 4])
        stops = np.cumsum(np.tile(LENGTHS, len(strung) // LENGTHS.sum() + 1))
        stops = stops[stops <= len(strung)]
        if len(stops):
            found.update(cells(strung[: stops[-1]], np.append(0, stops[:-1])).tolist())
    return found


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the known forms, in this order."""
    return sorted((m.start(), kind, m.end()) for kind, (form, group, least) in enumerate(KNOWN.values())
                  for m in form.finditer(text) if len(m[group]) >= least)


def random_runs(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Runs that share nothing with ``spans`` and hold enough information to be judged."""
    for m in RUN.finditer(text):
        held = int(np.bitwise_and.reduce(HELD_BY[list(m[0].encode())]))
        if len(m[0]) * log2(SIZES[(held & -held).bit_length() - 1]) >= LEAST_BITS and not any(a < m.end() and m.start() < b for a, _, b in spans):
            yield m.span()


def accepted_cells(tried: Counter, usual: Counter, share: float) -> list[int]:
    """Cells whose runs are secrets, so that at most about ``share`` of them are ordinary text.

    ``tried`` counts the runs of each cell, ``usual`` the strings of ordinary words.
    """
    accepted = []
    for length in range(len(LENGTHS)):
        ours = range(length * len(ALPHABETS) * STEPS, (length + 1) * len(ALPHABETS) * STEPS)
        total, all_usual = sum(tried[c] for c in ours), sum(usual[c] for c in ours)
        ranked, as_random = [], 0
        for cell in ours:
            as_random = usual[cell] + (as_random if cell % STEPS else 0)
            # Each alphabet is a test of its own, so the p-value is that of the best of them.
            ranked.append((len(ALPHABETS) * (as_random + 1) / (all_usual + 1), cell))
        found, last, ranked = 0, 0, sorted(c for c in ranked if tried[c[1]])
        for i, (p, cell) in enumerate(ranked, 1):
            found += tried[cell]
            if p * total <= share * found:
                last = i
        accepted += [cell for _, cell in ranked[:last]]
    return accepted


def find_secrets(docs: DataFrame, share: float = 0.01) -> DataFrame:
    """Find secrets in every whole text of ``docs`` (doc_id, text).

    ``share`` bounds the part of ordinary text among random strings that are
    reported. Returns, row by row, doc_id and spans: start, rank (of the kind, in
    the order of ``KINDS``), end and kind, sorted; positions count code points
    and the end is exclusive. Null and empty texts have none. In a small corpus
    ordinary text is known too little for random strings to be reported.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # a few texts at a time bound the memory
                part = batch.slice(at, 256)
                texts = [t or "" for t in part["text"].to_pylist()]
                known = [known_spans(t) for t in texts]
                runs = [list(random_runs(*pair)) for pair in zip(texts, known, strict=True)]
                strings = [t[a:b].encode() for t, spans in zip(texts, runs, strict=True) for a, b in spans]
                found = iter(cells(b"".join(strings), np.cumsum([0, *map(len, strings[:-1])])).tolist() if strings else ())
                usual = [list(ordinary([t.encode() for t in texts]).items()), *[[]] * (len(texts) - 1)]
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"],
                    pa.array([[{"start": a, "rank": k, "end": b} for a, k, b in spans] for spans in known], SPANS),
                    pa.array([[{"start": a, "end": b, "cell": next(found)} for a, b in spans] for spans in runs], TRIED),
                    pa.array([[{"cell": c, "n": n} for c, n in some] for some in usual], USUAL),
                ], names=["doc_id", "known", "runs", "usual"])

    def counted(column: str, n: str) -> Counter:
        rows = scanned.select(F.inline(column)).groupBy("cell").agg(F.expr(n).alias("n")).collect()  # at most a few thousand cells
        return Counter({r["cell"]: r["n"] for r in rows})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = saved(docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, known array<struct<start: int, rank: int, end: int>>, runs array<struct<start: int, end: int, cell: int>>, "
              "usual array<struct<cell: int, n: long>>"), "secret-candidates")
    good = F.array(*map(F.lit, accepted_cells(counted("runs", "count(*)"), counted("usual", "sum(n)"), share))).cast("array<int>")
    added = F.transform(F.filter("runs", lambda r: F.array_contains(good, r["cell"])),
                        lambda r: F.struct(r["start"], F.lit(len(KNOWN)).alias("rank"), r["end"]))
    names = F.array(*map(F.lit, KINDS))
    return scanned.select("doc_id", F.transform(F.array_sort(F.concat("known", added)), lambda s: s.withField("kind", F.get(names, s["rank"]))).alias("spans"))
