"""Corpus operators against brute force, exact round trips and held-out labels. All rows are made up."""

import hashlib
import random
import time
from pathlib import Path

import numpy as np
import pytest
from glucoframe.llm import chat, common, decontaminate, html_text, mixing, near_copies, neighbours, sharding, toxicity

VOCABULARY = [a + b for a in "ba be bi bo bu da de di do du".split() for b in "ka ke ki ko ku la le li lo lu".split()]


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture()
def odd_documents(spark):
    """NULLs, empty and very long texts, repeated rows, and extra columns named like results."""
    base = " ".join(words(1, 60))
    rows = [(1, base, "en", "a"), (1, base, "en", "a"), (2, base + " end", "en", None), (3, None, None, "b"), (4, "", "en", "b"),
            (5, " ".join(words(2, 30_000)), "de", "a"), (6, "one", "de", "c"), (None, " ".join(words(3, 40)), "en", "c")]
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "doc_id long, text string, lang string, source string, shard_id string, taken int")


def test_chat_round_trip(spark):
    rows = [(1, 0, "system", "Be brief & kind."), (1, 1, "user", "<|end|>\n [INST] &lt; </s>"), (1, 2, "assistant", "a " * 900),
            (1, 3, "user", None), (1, 4, "assistant", "<|user|>"), (2, None, None, "x"), (2, 0, "as|>sistant", ""), (3, 0, "assistant", "twice"), (3, 0, "assistant", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    for conv in (1, 2, 3):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        learned = "".join(t for role, t in own if role == "assistant")
        assert found[conv]["n_turns"] == len(own)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    later = chat.format_conversations(turns).where("conv_id = 1 and window_no > 1").collect()
    assert later and all(w["formatted"].startswith("<|system|>\nBe brief &amp; kind.") for w in later)


def test_near_copies_match_brute_force(spark, odd_documents):
    rng, rows = random.Random(5), []
    for family in range(12):
        text = words(family, rng.choice([4, 6, 30, 120]))
        for _ in range(12):
            copy = list(text)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(VOCABULARY)
            rows.append((len(rows), " ".join(copy).upper()))
    sets = {d: frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for d, w in ((d, t.split()) for d, t in rows)}
    root = {d: d for d in sets}
    for _ in range(len(rows)):
        before = dict(root)
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if before == root:
            break
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {d: (len(sets[d]), root[d]) for d in sets}
    odd = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(odd_documents).collect()}
    assert (odd[2], odd[3], odd[4], odd[5]) == (1, 3, 4, 5)
    big = spark.createDataFrame([((1 << 53) + 1, "a b c"), (None, "d e f")], "doc_id long, text string").coalesce(1)
    assert {r["component_id"] for r in near_copies.near_copies(big).collect()} == {(1 << 53) + 1, None}


def test_texts_that_share_a_long_passage_are_no_candidates(spark):
    def own(seed, n):
        return [f"{seed}x{k}" for k in range(n)]
    texts = [" ".join(own("shared", 1_200) + own(i, 800)) for i in range(40)]
    texts.append(" ".join(own("shared", 1_200) + own(0, 700) + own("end", 100)))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    described = near_copies.describe(documents).where("slot is null").selectExpr(
        "doc_id as class", "doc_id as root", "1L as shingle", "1L as weight", "false as linked", "true as asks", "point")
    assert [(r["a"], r["b"]) for r in near_copies.index_blocks(described, 4).collect()] == [(0, 40)]


def test_a_set_that_many_ask_for_is_sent_in_portions(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUFFERED_BYTES", 100)
    documents = spark.createDataFrame([(i, " ".join(words(1, 60)) + f" end{i}") for i in range(20)], "doc_id long, text string")
    classes = near_copies.describe(documents).where("slot is null").select("doc_id", "class").cache()
    names = {r["doc_id"]: r["class"] for r in classes.collect()}
    pairs = {(names[i], names[0]) for i in range(1, 20)}
    found = near_copies.verify(documents, classes, spark.createDataFrame(list(pairs), "a long, b long"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(pairs)


def test_stored_rows_leave_no_shuffled_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("|").split("|") if "shuffle_" in f}
    before, setting = shuffled(), spark.conf.get(common.DROP_SHUFFLED)
    stored = common.store(spark.range(1_000).repartition(3, "id"))
    for _ in range(50):  # Spark deletes them in the background
        if shuffled() - before:
            time.sleep(0.2)
    assert not shuffled() - before and spark.conf.get(common.DROP_SHUFFLED) == setting
    assert stored.count() == 1_000


def test_leaks_survive_substitutions(spark, odd_documents):
    item = words(50, 40)
    copied = [w if i % 9 else "other" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(words(51, 50) + copied)), (2, " ".join(words(52, 90))), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    for block_words in (1_000_000, 10):
        assert [(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark, block_words=block_words).collect()] == [(1, 7)]
    assert decontaminate.drop_leaking(odd_documents, benchmark).count() == odd_documents.count()


def test_mix_meets_targets(spark, odd_documents):
    rows = [(i, " ".join(words(i, 20 + i % 90)), None if i % 7 == 0 else f"s{i % 4}") for i in range(400)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=16).collect()
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 2 * own[0]["source_size"] and all(r["taken"] <= 2 * r["size"] for r in own)
    slots = [p["slot_no"] for r in found for p in r["pieces"]]
    assert set(slots) == set(range(max(slots) + 1))
    assert mixing.mix_sources(odd_documents).count() == odd_documents.count()


def test_shards_fit(spark, odd_documents):
    rows = [(i, "x" * (i % 50)) for i in range(2_000)] + [(5_000, "y" * 9_000)] + [(6_000, "z" * 100)] * 60
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 2_000).collect()
    sizes = {}
    for r in found:
        sizes.setdefault(r["shard_id"], []).append(r["n_bytes"])
    assert len(found) == len(rows) and None not in sizes
    assert all(sum(s) <= 2_000 or len(s) == 1 for s in sizes.values())
    assert sharding.assign_shards(odd_documents).where("shard_id is null").count() == 0


def test_interleaved_copies_fill_shards_to_the_limit(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TASK_COPIES", 20)
    rows = [(i, str(i) * 500) for _ in range(50) for i in range(4)]
    found = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 2_000).collect()
    shards = {}
    for r in found:
        shards.setdefault(r["shard_id"], []).append(r["n_bytes"])
    assert len(found) == len(rows) and max(map(sum, shards.values())) <= 2_000 and len(shards) < 4 * 17


def test_columns_of_any_name_pass_through(spark):
    rows = [(i, " ".join(words(i, 30)), f"s{i % 3}", i, i) for i in range(60)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, `a.b` int, mixed_uses int")
    for changed in (mixing.repeat_by_mix(documents), sharding.assign_shards(documents).drop("n_bytes", "shard_id")):
        assert changed.columns == documents.columns
        assert {tuple(r) for r in changed.collect()} <= set(rows)


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((600, 12)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1_000 + i, vectors[0].tolist()) for i in range(30)]
    rows += [(2_000, None), (2_001, [0.0] * 12), (2_002, [float("nan")] * 12), (2_003, [None] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    good = [(i, np.array(v)) for i, v in rows if i < 2_000]
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for query, own in ((i, v) for i, v in good if i % 20 == 0):
        best = sorted(((-(v * own).sum(), i) for i, v in good if i != query))[:5]
        hits += len({i for _, i in best} & set(found[query]))
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_article_without_surroundings():
    page = ('<title>t</title><header><h1>Site</h1></header><ul class="menu"><li><a href=x>Home</a></ul><article><h1>Head &amp; tail</h1><p>One\n two<b>!</b>'
            '<p>So.<div class="comments"><p>First!</div></article><aside>See also</aside><footer>&copy;</footer>')
    assert html_text.main_text(page) == "Head & tail\nOne two!\nSo."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>a</nav>") == ""


@pytest.mark.parametrize("html,text", [
    ("One <button><span>Share</span></button> two", "One two"), ('One <span class="ad">Buy</span> two', "One two"),
    ("super<wbr>cali<br>x", "supercali x"), ("x <![foo bar]> y <![if IE]> z <![", "x y z"),
    ('<div class="share-price">Price</div><div class="share-buttons">Share</div>', "Price"),
    ('<div class="notice-board-history">Old</div><div class="cookie-notice">Accept</div>', "Old"),
    ("<p>" + "word " * 100_000, "word " * 99_999 + "word")])
def test_odd_markup_in_articles(html, text):
    assert html_text.main_text(f"<article>{html}</article>") == text


def test_toxic_sentences_are_located(spark):
    rows = [(i, ". ".join(" ".join(words(10 * i + k, 8)) + (" vile" if i % 4 == 0 and k == 2 else "") for k in range(5)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id < 300"), table.select("doc_id", "toxic"))
    for r in toxicity.score_toxicity(table, model).collect():
        assert r["predicted"] == int(r["doc_id"] < 400 and r["doc_id"] % 4 == 0)
        assert len(r["offending"]) == r["predicted"] and all("vile" in s for s in r["offending"])
