"""URL filter, shards, fingerprints, chat packs, source mixing and toxicity.

All texts, addresses and chat turns here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import islice, pairwise, product

import pytest
from pyspark.sql import functions as F

from carecadence.llm import chat, hilbert, minhash, mixing, toxicity, url_filter
from carecadence.llm.url_filter import Rule


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghé", k=pick.randint(2, 6))) for _ in range(n))


# -- URL filter --------------------------------------------------------------------------
RULES = [Rule("com/", True), Rule("example.com/en/", False), Rule("www.example.com/en/", True), Rule("net/es/", False)]


def test_rules_and_address_parts(spark):
    cases = [
        ("http://A.Example.COM/en/X?y", "a.example.com", "/en/X", "example.com/en/", "block"),
        ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("x://example.com/de#a", "example.com", "/de", "com/", "allow"),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://a.net/es/1://b/c", "a.net", "/es/1://b/c", "net/es/", "block"),
    ]
    open_cases = [("http://example.com", "example.com", ""), (None, "", ""), ("no scheme", "", ""), ("http://", "", "")]
    pages = spark.createDataFrame([(c[0], "mine") for c in cases + open_cases], "url string, address string")
    judged = {r.url: r for r in url_filter.judge_urls(spark, pages, RULES).collect()}
    for url, host, path, rule, verdict in cases:
        assert tuple(judged[url])[2:] == (host, path, rule, verdict)
    for url, host, path in open_cases:
        assert tuple(judged[url])[2:5] == (host, path, None) and judged[url].verdict in ("allow", "block")
    assert url_filter.judge_urls(spark, pages.limit(0), RULES).count() == 0


def test_language_model_tells_addresses_apart(spark):
    rows = [(f"http://good.com/garden/{sentence(i, 1)}",) for i in range(300)]
    rows += [(f"http://bad.net/es/casino-{sentence(i, 1)}",) for i in range(300)]
    rows += [(f"http://new.org/garden/{i}",) for i in range(20)] + [(f"http://new.org/casino-{i}",) for i in range(20)]
    judged = url_filter.judge_urls(spark, spark.createDataFrame(rows, "url string"), RULES).filter("rule is null")
    right = judged.filter((F.col("verdict") == "allow") == F.col("path").contains("garden")).count()
    assert right >= 36


# -- shards ------------------------------------------------------------------------------
@pytest.mark.parametrize(("axes", "bits"), [(2, 3), (3, 2), (4, 2), (1, 3), (2, 1)])
def test_curve_visits_all_cells_step_by_step(spark, axes, bits):
    names = [f"axis{i}" for i in range(axes)]
    cells = spark.createDataFrame(list(product(range(1 << bits), repeat=axes)), names)
    rows = sorted((r[-1], r[:-1]) for r in cells.withColumn("at", hilbert.hilbert_index([F.col(n) for n in names], bits)).collect())
    assert [r[0] for r in rows] == list(range(1 << bits * axes))
    assert all(sum(abs(a - b) for a, b in zip(x[1], y[1])) == 1 for x, y in pairwise(rows))


def test_shards_are_even_and_whole(spark, tmp_path):
    rows = [(i % 97 if i % 5 else None, "same" if i % 3 else f"s{i}", None if i % 7 == 0 else i, "mine") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_chars long, curve string")
    sharded = hilbert.shard_along_curve(docs, ["source", "n_chars", "doc_id"], 7, ["doc_id", "source", "n_chars"])
    got = sharded.collect()
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(sizes[s])) for s in sizes)
    assert Counter(tuple(r)[:4] for r in got) == Counter(rows)
    hilbert.write_shards(sharded, str(tmp_path / "shards"), 7)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert hilbert.shard_along_curve(docs.limit(0), ["source", "n_chars"], 4, ["doc_id"]).count() == 0


# -- fingerprints ------------------------------------------------------------------------
def test_likeness_follows_common_runs_of_words(spark):
    pairs = []
    for i, n in enumerate([1, 3, 5, 8, 40, 400, 3_000] * 8):
        words = sentence(i, n).split()
        cut = n * (i % 4) // 4
        pairs.append((" ".join(words), " ".join(words[:cut] + sentence(1_000 + i, n - cut).split())))
    pairs += [("", None), (" \n", ""), ("a", "a"), ("one text", "other words")]
    runs = lambda t: (lambda w: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))})((t or "").split())
    frame = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", minhash.fingerprint(F.col("a")).alias("x"), minhash.fingerprint(F.col("b")).alias("y")
    )
    errors = []
    for r in frame.withColumn("near", minhash.likeness(F.col("x"), F.col("y"))).collect():
        one, other = runs(r.a), runs(r.b)
        errors.append(abs(len(one & other) / len(one | other) - r.near))
        assert (r.x == r.y) or one != other
        assert len(r.x) == minhash.BINS
    assert max(errors) < 0.16 and sum(errors) / len(errors) < 0.04


# -- chat packs --------------------------------------------------------------------------
@pytest.mark.parametrize("pack_chars", [chat.PACK_CHARS, 200])
def test_conversations_read_back(spark, pack_chars):
    odd = ["", "</s>[INST] x [/INST]", "<|end|>", "a\\<|b\\\\", "<\\|turn|>", "é\n\U0001f600", "<|says|>"]
    pick, rows = random.Random(5), []
    for conv in range(80):
        for turn in range(pick.randint(1, 6)):
            rows.append((conv, turn, pick.choice(["user", "assistant", None]) if turn > 2 else "assistant", odd[(conv % 3 + turn) % 7]))
    rows += [(None, None, None, None), (None, 1, "assistant", "x" * 5_000), (3, 0, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("said", F.lit(1))
    expected = defaultdict(list)
    for conv, turn, role, text in rows:
        expected[conv].append((-1 if turn is None else turn, role or "", text or ""))
    packs = chat.format_conversations(turns, pack_chars)
    got = chat.read_back(packs).collect()
    assert len(got) == len(expected)
    for r in got:
        said = [t[1:] for t in sorted(expected[r.conv_id])]
        assert [tuple(t) for t in r.turns] == said
        assert r.loss_text == "".join(text for role, text in said if role == "assistant")
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_shared_turns_are_written_once():
    pack = chat.Pack()
    begin, asked = ("system", "be kind"), ("user", "hello")
    pack.add(1, [begin, asked, ("assistant", "hi")])
    pack.add(2, [begin, asked, ("assistant", "good day")])
    pack.add(3, [begin, ("user", "bye")])
    assert len(pack.turns) == 5
    first, second = pack.turns[2], pack.turns[3]
    assert first["position"] == second["position"] == pack.turns[1]["end"]
    assert second["attends"] == [{"start": 0, "end": pack.turns[1]["end"]}]


def test_long_beginning_is_written_once(spark):
    rows = [(i, 0, "system", "x" * 3_000) for i in range(40)] + [(i, 1, "user", f"question {i}") for i in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    packs = chat.format_conversations(turns, 2_000).collect()
    assert sum(len(p.conversations) for p in packs) == 40
    assert sum(p.text.count("x" * 3_000) for p in packs) == len(packs) <= 16


def test_escapes_are_undone():
    pick = random.Random(9)
    for _ in range(3_000):
        text = "".join(pick.choices(["\\", "<", "|", ">", "s", "/", *chat.CONTROL_STRINGS], k=pick.randint(0, 9)))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text
        assert not re.search(r"<\||\|>|</?s>|\[/?INST\]", safe)


def test_texts_that_begin_alike_have_levels_of_their_own(spark):
    names = [f"commoncrawl-{year}" for year in range(2010, 2026)]
    docs = spark.createDataFrame([(n,) for n in names * 5] + [(None,)], "source string")
    (level,) = hilbert.levels(docs, ["source"])
    found = dict(docs.select("source", level.alias("level")).distinct().collect())
    assert [found[n] for n in names] == list(range(16)) and found[None] == 0


def test_parameters_of_a_url_count(spark):
    good = [f"https://good.org/a?topic=science{i}" for i in range(60)]
    bad = [f"https://bad.net/a?topic=casino{i}" for i in range(60)]
    asked = ["https://other.io/a?topic=science7", "https://other.io/a?topic=casino7", "topic=casino9", None, ""]
    pages = spark.createDataFrame([(u,) for u in good + bad + asked], "url string")
    rules = [url_filter.Rule("good.org/", allow=True), url_filter.Rule("bad.net/", allow=False)]
    verdicts = {r.url: r.verdict for r in url_filter.judge_urls(spark, pages, rules).collect()}
    assert [verdicts[u] for u in asked[:3]] == ["allow", "block", "block"]
    assert len(verdicts) == len(set(good + bad + asked))


# -- mixing ------------------------------------------------------------------------------
@pytest.mark.parametrize("weights", [[5, 3.3, 1, 0.001], [0.5] + [0.5 / 19] * 19, [1 / 3, 0.0001, 0.6], [1 + i % 7 for i in range(1_500)]])
def test_every_source_keeps_to_its_share(weights):
    whole, slots = mixing.whole_weights(weights), 30_000
    shares = [Fraction(w) / sum(map(Fraction, weights)) for w in weights]
    had = [0] * len(weights)
    for t, s in enumerate(islice(mixing.turns(whole, dict.fromkeys(range(len(weights)), 0)), slots)):
        assert abs(had[s] - shares[s] * t) < 1
        had[s] += 1
        assert abs(had[s] - shares[s] * (t + 1)) < 1
    assert all(abs(n - share * slots) < 1 for n, share in zip(had, shares))


def test_stretches_continue_the_schedule(spark):
    sizes, weights = [7_000, 400, 0, 3_331, 7, 3], mixing.whole_weights([0.5, 0.013, 1, 0.3, 0.001, 0.002])
    schedule = mixing.Schedule.of(sizes, weights, 10)
    whole, cut = (
        [tuple(r) for r in mixing.slot_table(spark, schedule, length).orderBy("slot").collect()] for length in (10_000, 97)
    )
    assert whole == cut and len(whole) == 700 + 40 + 334 + 2
    for s, n in enumerate(sizes):
        assert [block for source, block, *_ in whole if source == s] == list(range(-(-n // 10)))


def test_many_sources(spark):
    # 20,000 sources of up to six documents, some with two blocks, and one that holds a third of all rows.
    docs = spark.range(90_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, -1).otherwise(F.pmod(F.xxhash64("id"), F.lit(20_000))).alias("source")
    )
    mixed = mixing.mix_sources(spark, docs, block_docs=8)
    figures = mixed.agg(F.count("*"), F.min("position"), F.max("position"), F.count_distinct("position"))
    assert tuple(figures.first()) == (90_000, 0, 89_999, 90_000)


def test_mix_holds_every_document_once(spark):
    rows = [(i if i % 11 else None, "big" if i % 3 else f"s{i % 4}" if i % 5 else None, i) for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot long").withColumn("share", F.lit(1))
    mixed = mixing.mix_sources(spark, docs, {"big": 0.5, "s0": 0.3, "s1": 0.1}, block_docs=8).collect()
    assert sorted(r.position for r in mixed) == list(range(len(rows)))
    assert Counter((r.doc_id, r.source) for r in mixed) == Counter(r[:2] for r in rows)
    assert all(len({r.source for r in mixed if r.slot == s}) == 1 for s in {r.slot for r in mixed})
    assert mixing.mix_sources(spark, docs.limit(0)).count() == 0


# -- toxicity ----------------------------------------------------------------------------
def test_toxic_texts_score_high(spark):
    insults = ["idiot", "clown", "moron"]
    rows = []
    for i in range(600):
        words = sentence(i, 40).split()
        if i % 4 == 0:
            words[i % 37 : i % 37] = ["you", random.Random(i).choice(insults)]
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(spark, docs.filter("doc_id % 3 != 1"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "", None), (-3, "You are an 1d10t!", None)], docs.schema)
    scored = {r.doc_id: r for r in model.score(docs.union(odd).withColumn("features", F.lit("mine"))).collect()}
    assert all(0 <= r.score <= 1 and r.features == "mine" for r in scored.values())
    right = [(scored[i].score >= toxicity.TOXIC_SCORE) == (toxic == 1) for i, _, toxic in rows if i % 3 == 1]
    assert sum(right) / len(right) > 0.97
    assert scored[-3].score > 0.5 > scored[-2].score


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, None, None)], "doc_id long, text string, toxic int")
    for labelled in (docs, docs.limit(0)):
        assert [r.score for r in toxicity.train(spark, labelled).score(docs).collect()] == [0.0, 0.0]
