"""Secret scans, conversation repair and token alignment against plain versions, on small made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.llm import alignment, queries, secret_scan, turn_repair
from dealflow.llm.bpe import byte_letters

from .test_operators import ODD, random_texts, rows


# --- secrets ---------------------------------------------------------------

def test_known_secret_forms(spark):
    # Made up: none of these strings opens anything.
    texts = ["é password = 'hunter22' Token:abcdef", "PASSWD=short", "token=token:abcdefgh", 'api_key": "x.y+z/0=" apikey=_-_-_-', "toKen: abcdefg",
             "AKIA" + "Z9" * 8 + "a AKIA" + "A" * 15, "0f" * 12 + " " + "0f" * 11, "0F" * 12, None, ""]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in secret_scan.find_secrets(rows(spark, texts)).collect()}
    assert got == {0: [("assign", 2, 22), ("assign", 24, 36)], 1: [], 2: [], 3: [("assign", 0, 19), ("assign", 21, 34)], 4: [("assign", 0, 14)],
                   5: [("access", 0, 20)], 6: [("hex", 0, 24)], 7: [], 8: [], 9: []}
    assert secret_scan.find_secrets(rows(spark, [])).count() == 0


def test_random_strings_are_told_from_ordinary_ones(spark, data_root):
    rng = random.Random(1)
    prose = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Made-up keys, and names that ordinary words make up.
    keys = ["".join(rng.choice(signs) for _ in range(rng.choice([32, 40, 64, 200]))) for _ in range(60)]
    names = ["/".join(["home", "report", "quarterly", "figures", str(n)]) for n in range(30)] + ["this-is-the-title-of-a-long-page"] * 30 + ["a" * 40, "0" * 40]
    made = spark.createDataFrame([(-1 - i, f"see {s}, ok") for i, s in enumerate(keys + names)], "doc_id long, text string")
    found = secret_scan.find_secrets(prose.unionAll(made)).select("doc_id", F.inline("spans")).filter("kind = 'random'").collect()
    ids = Counter(-1 - r["doc_id"] for r in found)
    assert sum(i in ids for i in range(len(keys))) >= 0.9 * len(keys)
    assert sum(n for i, n in ids.items() if not 0 <= i < len(keys)) <= 2
    assert all((r["start"], r["end"]) == (4, 4 + len(keys[-1 - r["doc_id"]])) for r in found if -len(keys) <= r["doc_id"] < 0)


def test_randomness_scores():
    rng = np.random.default_rng(2)
    for alphabet, signs in enumerate(secret_scan.ALPHABETS):
        strings = ["".join(rng.choice(list(signs), 60)) for _ in range(300)]
        found, scores = secret_scan.battery("".join(strings).encode(), np.arange(300) * 60)
        assert (found <= alphabet).all() and 2.3 < scores[found == alphabet].mean() < 4
    assert secret_scan.battery(b"ab" * 30, np.array([0]))[1][0] > 50


# --- conversations ---------------------------------------------------------

def plain_repair(turns):
    """Edits by relaxing all edges until nothing changes, after sorting and faults as stated."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1:]))
    seen, faults = set(), ""
    for _, role, text in turns:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults += "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    best, queue = {(0, ""): (0, "", ())}, deque([(0, "")])
    while queue:
        i, last = queue.popleft()
        cost, audit, out = best[i, last]
        due = "assistant" if last == "u" else "user"
        edges = [(i, due[0], 3, "I", (f"{due}:",))]
        if i < len(turns):
            _, role, text = turns[i]
            edges.append((i + 1, last, 4, "D", ()))
            if faults[i] in ".t":
                more = 3 * (faults[i] == "t")
                edges.append((i + 1, due[0], 3 + more, "R", (f"{due}:{text}",)))
                if role[:1] == due[0] or (role[:1], last) == ("s", ""):
                    edges.append((i + 1, role[0], more, "K", (f"{role}:{text}",)))
        for *node, more, edit, lines in edges:
            way = cost + more, audit + edit, out + lines
            if tuple(node) not in best or way[:2] < best[tuple(node)][:2]:
                best[tuple(node)] = way
                queue.append(tuple(node))
    cost, audit, out = min((best[len(turns), end] for end in ("", "a") if (len(turns), end) in best), key=lambda way: way[:2])
    numbers = {t for t, *_ in turns if t is not None}
    roles = [r[:1] for _, r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("b"), faults.count("d"), faults.count("t"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False)), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("bits", [10, 1])
def test_repair_equals_relaxation(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "PIECE_BITS", bits)
    rng = random.Random(3)
    # Made-up turns with every fault, among them repeated rows and numbers, nulls and unknown roles.
    said = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "so. \t", "a\nb."]
    chats = {conv: [(rng.choice([None, *range(12)]), rng.choice(["user", "user", "assistant", "assistant", "system", "tool", None]), rng.choice(said))
                    for _ in range(rng.choice([1, 2, 4, 7, 12]))] for conv in [None, *range(60)]}
    turns = spark.createDataFrame([(c, *t, "clash", 1) for c, ts in chats.items() for t in ts],
                                  "conv_id long, turn long, role string, text string, place string, fault int").repartition(5)
    asked = spark.createDataFrame([(c,) for c in [*chats, 99]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_digests(turns, asked).collect()}
    assert got == {c: plain_repair(ts) for c, ts in chats.items()} | {99: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_repair_of_a_long_conversation(spark):
    roles = ["system", *["user", "assistant"] * 2500]
    turns = spark.createDataFrame([(1, i, r, f"turn {i}.") for i, r in enumerate(roles) if i not in (700, 701, 3000)],
                                  "conv_id long, turn long, role string, text string")
    report, repaired = turn_repair.repair_conversations(turns)
    assert report.collect()[0].asDict() == {"conv_id": 1, "gaps": 3, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 1, "cost": 3,
                                            "audit": "K" * 2998 + "I" + "K" * 2000}
    assert [r["role"] for r in repaired.orderBy("first", "nth").collect()] == roles[:-2]
    assert [df.count() for df in turn_repair.repair_conversations(turns.limit(0))] == [0, 0]


# --- token alignment -------------------------------------------------------

def test_common_ends():
    rng = np.random.default_rng(4)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 40))) for _ in range(2))
        steps = int(rng.integers(1, 9))
        cuts = alignment.diagonal_cuts(a, b, steps)
        assert set(np.diff(cuts[0] + cuts[1])[:-1]) <= {steps}
        in_a, in_b = alignment.common_ends(a, b, steps)
        assert a[in_a].tolist() == b[in_b].tolist() == np.intersect1d(a, b).tolist()


def test_alignment_equals_the_libraries(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    spec, model = queries.vocabulary(), queries.piece_model()
    library, pieces = Tokenizer.from_str(spec), SentencePieceProcessor(model_proto=model)
    library.encode_special_tokens = True
    letters, rng = {c: bytes([b]) for c, b in byte_letters().items()}, random.Random(5)
    texts = [*ODD, " ", "a▁b", "<s> <0x41> é</s>", "tail ", *random_texts(5, 30),
             *("".join(rng.choice(" \nabethion'stré1!.日-") for _ in range(rng.randint(1, 40))) for _ in range(200))]
    want, counts = {}, Counter()
    for i, text in enumerate(texts):
        a = library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [b"".join(map(letters.get, library.id_to_token(t))) for t in a]
        b_bytes = [bytes([int(pieces.id_to_piece(t)[3:-1], 16)]) if pieces.is_byte(t) else pieces.id_to_piece(t).replace("▁", " ").encode() for t in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            want[i] = 0, 0, "", []
            continue
        ends_a, ends_b = ({sum(map(len, side[: n + 1])): t for n, t in enumerate(ids)} for side, ids in ((a_bytes, a), (b_bytes, b)))
        links = [(ends_a[e], ends_b[e]) for e in ends_a if e in ends_b]
        groups, left = defaultdict(lambda: ([], [])), sorted(e for e in ends_a if e in ends_b)
        for n, side in enumerate((ends_a, ends_b)):
            for end, token in side.items():
                groups[next(e for e in left if e >= end)][n].append(str(token))
        want[i] = len(a), len(b), ";".join("|".join(map(",".join, groups[e])) for e in left), links
        counts.update(links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = alignment.weigh_links(alignment.align(rows(spark, texts), spec, model)).collect()
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["groups"], r["n_groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in got} == {
        i: (a, b, groups, len(links), len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links))
        for i, (a, b, groups, links) in want.items()}
    assert alignment.weigh_links(alignment.align(rows(spark, []), spec, model)).count() == 0
