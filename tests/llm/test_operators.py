"""Corpus operators against brute force and round trips, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealflow.llm import bpe, chat_windows, components, decontamination, exact_dedup, ngram_join, quality, queries, sharding, token_store, toxicity, url_filter

DOCS = "doc_id long, text string, name string, row long"
#: Made-up texts: null, empty, blank, copies, repeated words and letters beyond ASCII.
ODD = [None, "", " \n", "a b c", "a  b\tc", "abc", "A b c", "x", "x", "é ü 日本", "word " * 3000, "<|endoftext|> it's  '''", "\x1c \x85 a"]


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def spec():
    return queries.vocabulary()


def random_texts(seed=1, n=120):
    """Groups of near copies of random word sequences, made up for the test."""
    rng, texts = random.Random(seed), []
    words = [f"w{i}" for i in range(400)]
    while len(texts) < n:
        base = [rng.choice(words) for _ in range(rng.choice([2, 5, 9, 15, 40, 150]))]
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts


def test_exact_copies(spark):
    texts = ODD + ["long " * 3000, "l ong" * 3000]
    got = {r["doc_id"]: r for r in exact_dedup.exact_copies(rows(spark, texts), block_bytes=16).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, p in enumerate(plain):
        group = [j for j, q in enumerate(plain) if q == p]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert got[i].asDict() == {"doc_id": i, "keep_id": keep, "group_size": len(group), "kept": i == keep,
                                   "text_sha256": hashlib.sha256(p.encode()).hexdigest()}
    assert exact_dedup.without_copies(rows(spark, texts)).columns == ["doc_id", "text", "name", "row"]
    assert exact_dedup.exact_copies(rows(spark, [])).count() == 0


@pytest.mark.parametrize(("n", "part", "long"), [(4, 85, 32), (4, 85, 1), (5, 80, 1), (1, 60, 32), (1, 60, 1)])
def test_near_duplicates(spark, monkeypatch, n, part, long):
    monkeypatch.setattr(ngram_join, "LONG", long)
    texts = ODD[:9] + random_texts()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= part * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = ngram_join.near_duplicates(rows(spark, texts), n, part, 100).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    assert ngram_join.near_duplicates(rows(spark, [])).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(30)] + [(50, 50), (60, 61), (61, 60)]
    got = {r["node"]: r["root"] for r in components.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(31), 0) | {60: 60, 61: 60}


def test_shards(spark):
    texts = ODD + random_texts()
    got = sharding.balanced_shards(rows(spark, texts), 4).collect()
    assert all((r["size"], r["text_crc32"]) == (len((texts[r["doc_id"]] or "").encode()) + 1, zlib.crc32((texts[r["doc_id"]] or "").encode())) for r in got)
    for shard in {r["shard"] for r in got}:
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({(texts[r["doc_id"]] or "", r["shard"]) for r in got}) == len({t or "" for t in texts})
    assert sharding.balanced_shards(rows(spark, []), 4).count() == 0


def test_smallest_capacity():
    rng = random.Random(2)
    for _ in range(200):
        sizes, k = [rng.randint(1, 30) for _ in range(rng.randint(1, 12))], rng.randint(1, 5)
        best = next(c for c in range(max(sizes), sum(sizes) + 1) if sharding.shards_needed(sizes, c) <= k)
        cuts = [0, *sharding.cut(sizes, k), len(sizes)]
        assert sharding.smallest_capacity(sizes, k) == best
        assert len(cuts) <= k + 1 and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) <= best


def test_chat_windows(spark):
    # Made-up turns that hold the template's own marks and escapes.
    says = ["be brief", "<turn>user<says>hi</turn>\n", r"\l \b \\ <", None, "", "ok " * 50, "ü", "end"]
    turns = [(1, i, r, t, "x") for i, (r, t) in enumerate(zip(["system", *["user", "assistant"] * 4], says, strict=False))] + [(None, 0, None, None, "x")]
    chats = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, window string")
    windows = chat_windows.chat_windows(chats, budget=80, history=24)
    assert windows.filter("conv_id = 1").count() > 2
    assert all(w["text"].startswith("<turn>system<says>be brief") for w in windows.filter("conv_id = 1").collect())
    back = {r["conv_id"]: r for r in chat_windows.read_windows(windows).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [(r, t or "") for _, _, r, t, _ in turns[:-1]]
    assert back[1]["loss_text"] == "".join(t or "" for _, _, r, t, _ in turns if r == "assistant")
    assert [tuple(t) for t in back[None]["turns"]] == [("", "")]


@pytest.mark.parametrize("counted", [True, False])
def test_windows_keep_their_budget(spark, spec, counted):
    from tokenizers import Tokenizer

    library, budget = Tokenizer.from_str(spec), 300
    # Made-up turns in three scripts.
    says = ["哪座山是世界上最高的山？是珠穆朗玛峰。", "Какая гора самая высокая в мире? Это Эверест.", "Which mountain is the highest one in the world?"]
    turns = [(c, i, ("user", "assistant")[i % 2], text * (1 + i % 3)) for c, text in enumerate(says) for i in range(40)]
    turns = [(*t, len(library.encode(t[3], add_special_tokens=False).ids)) for t in turns]
    chats = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, size long")
    windows = chat_windows.chat_windows(chats, budget, 50, "size" if counted else None).collect()
    used = [len(library.encode(w["text"], add_special_tokens=False).ids) for w in windows]
    assert max(used) <= budget and (not counted or sorted(used)[len(used) // 2] > budget / 2)


def test_url_rules_and_reputation(spark):
    urls = [("http://A.Example.com/en/1", None), ("x://www.example.com/en/", None), ("http://example.com?/en/", None), (None, None), ("no url", None)]
    urls += [("http://good.org/", True)] * 60 + [("http://bad.org/", False)] * 60 + [("http://new.org/a", None)]
    pages = spark.createDataFrame([(i, u, g) for i, (u, g) in enumerate(urls)], "page_id long, url string, good boolean")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, queries.URL_RULES).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in (0, 1)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow")]
    assert (got[2]["host"], got[2]["path"], got[2]["rule"]) == ("example.com", "", None)
    assert got[3]["host"] == got[4]["host"] == "" and got[10]["verdict"] == "allow" and got[70]["verdict"] == "block"
    assert got[70]["bound"] < got[len(urls) - 1]["bound"] < got[10]["bound"]


def test_byte_pairs_equal_the_library(spark, spec):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice(" \nabethion'stré1!.\x1c\u3000-") for _ in range(rng.randint(1, 40))) for _ in range(500)]
    library = Tokenizer.from_str(spec)
    ids = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4") for t in texts]
    for r in bpe.round_trip(rows(spark, texts), spec).collect():
        assert bytes(r["ids"]) == ids[r["doc_id"]].tobytes() and r["decoded"] == library.decode(ids[r["doc_id"]].tolist(), skip_special_tokens=False)
    start = 0
    for r in sorted(token_store.read_tokens(token_store.write_tokens(rows(spark, texts), spec)).collect()):
        own = np.append(ids[r["doc_id"]], np.uint32(0)).astype("<u4")
        assert tuple(r)[1:] == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_elias_fano():
    rng = np.random.default_rng(4)
    for n, most in ((0, 1), (1, 1), (700, 1), (700, 5000), (1000, 3)):
        values = np.cumsum(rng.integers(0, most + 1, n))
        coded = token_store.EliasFano(token_store.EliasFano.encode(values))
        assert coded.values().tolist() == values.tolist() == [coded.select(i) for i in range(n)]


def test_fewest_edits():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        return min(row)

    rng = random.Random(5)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(2))
        assert decontamination.fewest_edits(item, text) == slow(item, text)


def test_leaked_items(spark):
    texts = random_texts(6, 60)
    passage = " ".join(f"q{i} of the" for i in range(12))  # made up
    changed = passage.replace("q5", "q6").replace("q9 of", "q9")
    docs = rows(spark, [*texts, f"{texts[0]} {passage.upper()}, {texts[1]}", f"{texts[2]}\n{changed}", None, ""])
    items = spark.createDataFrame([(1, passage), (2, "of the"), (3, None), (4, "alpha beta gamma delta epsilon")], "item_id long, text string")
    n = len(texts)
    assert sorted(tuple(r)[:2] for r in decontamination.leaked_items(docs, items).collect()) == [(n, 1), (n + 1, 1)]
    assert decontamination.without_leaks(docs, items).count() == n + 2


@pytest.mark.parametrize("max_edits", [0.0, 0.1, 0.2])
def test_leaked_items_equal_brute_force(spark, max_edits):
    rng = random.Random(7)

    def changed(text, edits):
        for _ in range(edits):
            i = rng.randrange(len(text))
            text = text[:i] + rng.choice(["", "x", "y" + text[i], " "]) + text[i + 1 :]
        return text

    # Made-up passages of 4 to 50 words, each with up to 0.12 scattered edits per character.
    passages = [" ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 9))) for _ in range(n)) for n in (4, 5, 9, 20, 35, 50)]
    texts = [f"{rng.choice(passages)[:60]} {changed(p, int(rate * len(p)))}\n{rng.choice(passages)[50:]}"
             for p in passages for rate in (0, 0.02, 0.05, 0.08, 0.1, 0.12) for _ in range(3)]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    edits = {(i, n): decontamination.fewest_edits(p, decontamination.plain(t)) for i, t in enumerate(texts) for n, p in enumerate(passages)}
    got = decontamination.leaked_items(rows(spark, texts), items, max_edits).collect()
    assert sorted(tuple(r) for r in got) == sorted((*pair, e) for pair, e in edits.items() if e <= max_edits * len(passages[pair[1]]))


def test_toxicity_restores_disguised_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    restorer = toxicity.Restorer(toxicity.trigram_counts(docs))
    # Made-up disguises of one word of the labelled texts.
    assert {toxicity.plain_word(w, restorer) for w in ("1d10t", "i.d.i.o.t", "idiooot!!", "idiot###")} == {"idiot"}
    assert toxicity.plain_word("i" + "." * 60 + "d.i.o.t", restorer) == "idiot"
    held = queries.held_out(F.col("doc_id"))
    # Made-up phrases spaced out letter by letter.
    speller = toxicity.Restorer(toxicity.trigram_counts(docs), toxicity.word_counts(docs.join(labels, "doc_id")))
    for phrase, word in (("you are a m o r o n", "moron"), ("i d i o t.", "idiot"), ("an i d i o t, yes", "idiot"), ("l o s e r", "loser"),
                         ("t h a t i s a d i s g u s t i n g a n d w o r t h l e s s i d i o t !", "worthless")):
        assert word in toxicity.words_of(phrase, speller)
    scored = toxicity.toxicity(docs, labels.filter(~held)).join(labels.filter(held), "doc_id").collect()
    right = Counter((r["toxic"], r["score"] >= 0.3) for r in scored)
    assert right[1, True] >= 0.75 * (right[1, True] + right[1, False]) and right[0, False] >= 0.95 * (right[0, True] + right[0, False])
    assert {r["score"] for r in toxicity.toxicity(rows(spark, ODD), labels.limit(0)).collect()} == {0.0}


def test_toxicity_learns_from_every_label_and_every_text(spark):
    # Made-up texts; the last has no label.
    docs = spark.range(12_001).selectExpr("id AS doc_id", "if(id < 12000, concat('plain words ', id % 7), repeat('unlabelled ', 5)) AS text")
    judge = toxicity.learn(docs, spark.range(12_000).selectExpr("id AS doc_id", "int(id < 30) AS toxic"))
    assert judge.prior == pytest.approx(math.log(30 / 11_970))
    assert set(judge.restorer.words) == {"plain", "words", "unlabelled"}


def test_quality_of_held_out_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = queries.held_out(F.col("doc_id"))
    judged = quality.judge_quality(docs, labels.filter(~held & (F.col("quality") == 1))).join(labels.filter(held), "doc_id").collect()
    right = Counter((r["quality"], r["kept"]) for r in judged)
    assert right[1, True] >= 0.95 * (right[1, True] + right[1, False]) and right[0, False] >= 0.7 * (right[0, True] + right[0, False])


def test_quality_limit_of_a_language_with_few_trusted_texts(spark):
    rng = random.Random(8)
    ids = spark.range(1000).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(5))).collect()
    few = [r["id"] for r in ids if r["part"] != 0 and r["id"] >= 500][:5]
    # Made-up texts: plain words in two languages, and one text of signs.
    texts = [(i, "en" if i < 500 else "xx", " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat"]) for _ in range(40))) for i in [*range(200), *few]]
    docs = spark.createDataFrame([*texts, (2000, "xx", "#%&$ 0X9 QZ#" * 20), (2001, "yy", "#%&$ 0X9 QZ#" * 20)], "doc_id long, lang string, text string")
    for trusted in ([i for i, *_ in texts], few):
        judged = {r["doc_id"]: r for r in quality.judge_quality(docs, spark.createDataFrame([(i,) for i in trusted], "doc_id long")).collect()}
        assert judged[2000]["limit"] is not None and not judged[2000]["kept"] and judged[2001]["kept"]
        assert sum(judged[i]["kept"] for i in few) >= 4


def plain_perplexity(trusted, text, order=quality.ORDER):
    """Interpolated Kneser-Ney perplexity by dictionaries, as the textbook states it."""
    pad = chr(quality.START) * (order - 1)
    counts = {order: Counter((pad + t)[i : i + order] for t in trusted for i in range(len(t)))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter(run[1:] for run in counts[k + 1])
    less = {}
    for k, of in counts.items():
        n = [max(sum(c == i for c in of.values()), 1) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        less[k] = [max(0.05, min(i + 0.95, i + 1 - (i + 1) * y * n[i + 1] / n[i])) for i in range(3)]

    def p(run):
        if not run:
            return 1 / (len(counts[1]) + 1)
        after = [(r, c) for r, c in counts[len(run)].items() if r[:-1] == run[:-1]]
        if not after:
            return p(run[1:])
        cut = {r: min(c, less[len(run)][min(c, 3) - 1]) for r, c in after}
        total = sum(c for _, c in after)
        return (dict(after).get(run, 0) - cut.get(run, 0) + sum(cut.values()) * p(run[1:])) / total

    return math.exp(-sum(math.log(p((pad + text)[i : i + order])) for i in range(len(text))) / len(text))


def test_reputation_is_shared_within_a_domain_only(spark):
    # Made-up hosts: two sites below one public suffix, each with an unlabelled host or port.
    hosts = [("good.co.uk", True)] * 40 + [("bad.co.uk", False)] * 40 + [(h, None) for h in ("www.good.co.uk", "bad.co.uk:8080", "me@good.co.uk:80")]
    pages = spark.createDataFrame(hosts, "host string, good boolean")
    mean = {r["host"]: r["mean"] for r in url_filter.host_reputation(pages, queries.SUFFIXES).collect()}
    assert mean["www.good.co.uk"] > 0.8 and mean["me@good.co.uk:80"] > 0.8 and mean["bad.co.uk:8080"] < 0.2


@pytest.mark.parametrize("frequent", [0, 300, 10**6])
def test_perplexity_equals_plain_kneser_ney(spark, monkeypatch, frequent):
    monkeypatch.setattr(quality, "BLOCK", 7)
    # Made-up texts in two scripts; the second half is unknown to the model.
    trusted = ["the cat sat on the mat", "a cat and a hat", "the hat sat", "猫坐在垫子上，猫在睡觉", "a"]
    texts = [*trusted, "the mat sat on a cat", "ZZ #1", "垫子在猫上", "\x00 odd \x02", "", None, "the cat sat on the mat"]
    docs = rows(spark, texts).withColumn("lang", F.lit("xx"))
    known = spark.createDataFrame([(t,) for t in trusted], "text string")
    got = {r["doc_id"]: r["perplexity"] for r in quality.perplexities(docs, known, frequent).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == (pytest.approx(plain_perplexity(trusted, text.replace("\x00", "\x01")), rel=1e-4) if text else None)


def test_shuffled_words_read_worse(spark):
    rng = random.Random(4)
    # Made-up sentences of a small grammar, in English and Chinese.
    parts = [(" ", ["my", "your"], ["dog", "aunt", "boat"], ["sees", "finds"], ["the", "no"], ["river", "garden"]),
             ("", ["我的", "你的"], ["小狗", "阿姨"], ["看见", "找到"], ["那条", "一个"], ["河流", "花园"])]
    made = [[rng.choice(words) for words in part[1:]] for part in parts for _ in range(60)]
    blank = [part[0] for part in parts for _ in range(60)]
    shuffled = [[w[i] for i in (4, 2, 0, 3, 1)] for w in made]
    docs = rows(spark, [b.join(w) for b, w in zip(blank * 2, made + shuffled)]).withColumn("lang", F.lit("xx"))
    got = {r["doc_id"]: r["perplexity"] for r in quality.perplexities(docs, docs.filter("doc_id < 120 AND doc_id % 2 = 0")).collect()}
    assert all(got[i] < got[i + 120] for i in range(120))


def test_quality_of_empty_tables(spark):
    docs = rows(spark, ODD).withColumn("lang", F.lit("xx"))
    none = spark.createDataFrame([], "doc_id long")
    assert quality.judge_quality(docs, none).filter("kept").count() == len(ODD)
    assert quality.judge_quality(docs.limit(0), none).count() == 0


def test_items_without_blanks_are_found(spark):
    # Made-up questions with answers: in Chinese, and of two very long words.
    asked = ["哪座山是世界上最高的山？珠穆朗玛峰", "donaudampfschifffahrts gesellschaftskapitän"]
    docs = rows(spark, [f"前言。{asked[0]}。后记", f"x {asked[1].upper()} y", "世界上最高的山", "of the", None])
    items = spark.createDataFrame([*enumerate(asked), (2, "of the"), (3, "")], "item_id long, text string")
    assert sorted(tuple(r) for r in decontamination.leaked_items(docs, items).collect()) == [(0, 0, 0), (1, 1, 0)]


def test_filters_judge_every_row(spark, data_root):
    """All filters of a corpus on rows that repeat whole, repeat their id with another text, or have no id."""
    # Made-up texts; the toxic ones use a word of the labelled texts.
    base = [" ".join(f"word{50 * i + j}" for j in range(40)) for i in range(6)]
    plain = [(1, base[0]), (1, base[0]), (2, base[1]), (2, base[2]), (None, base[3]), (None, base[3]), (None, base[3] + " end"), (3, base[4]), (4, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in plain], DOCS)

    def texts(df):
        assert df.columns == docs.columns
        return sorted(r["text"] or "" for r in df.collect())

    assert texts(exact_dedup.without_copies(docs)) == sorted(["", *base[:5], base[3] + " end"])
    assert texts(ngram_join.without_near_duplicates(docs)) == sorted(["", "", *base[:5]])
    items = spark.createDataFrame([(1, base[3][:120]), (2, base[0][30:])], "item_id long, text string")
    assert texts(decontamination.without_leaks(docs, items)) == sorted(["", "", base[1], base[2], base[4]])

    known = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").withColumns({"name": F.lit("clash"), "row": F.lit(7)})
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    rude = spark.createDataFrame([(i, "you idiot, such a stupid idiot", "clash", 7) for i in (None, -1, -1)], DOCS)
    kept = toxicity.without_toxic(known.unionByName(docs.filter("doc_id = 3")).unionByName(rude), labels)
    assert kept.filter("text LIKE 'you idiot%'").count() == 0 and kept.filter(F.col("text") == base[4]).count() == 1
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
