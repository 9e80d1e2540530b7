"""Corpus operators on small made-up tables, against plain Python versions."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditlens.llm import decontamination, host_rules, language_id, language_model, line_dedup, near_dedup, packing
from creditlens.llm import queries, sharding, substring_dedup, url_filter
from creditlens.llm.components import connected_components
from creditlens.llm.words import split_words
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(n, seed=1, syllables=("ba", "ko", "ri", "tu", "mé", "ß", "lo", "ne")):
    """Random words; no text of this file is real."""
    pick = random.Random(seed)
    return ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(n)]


def edited(words, every, seed):
    return [x if i % every else f"edit{seed}-{i}" for i, x in enumerate(words)]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared lines and passages, and odd ones."""
    base = [invented(120, seed=i) for i in range(8)]
    texts = [" ".join(x) for x in base]
    texts += [" ".join(base[0]), " ".join(base[0]).upper(), " ".join(edited(base[1], 60, 1)), " ".join(edited(base[1], 25, 2))]
    texts += [" ".join(base[2][:60] + invented(70, 90)), " ".join(invented(30, 91) + base[3][10:45]) + "\t\n" + " ".join(base[4][:19])]
    shared = "This line is in several texts"
    texts += [f"{shared}\nshort\none {i}\n  {shared.lower()} \x0b\r\nshort\n" for i in range(3)] + [shared, f"\n\n{shared}\n"]
    texts += [None, "", "   ", "\n", "one", "one two three", "one  two\tthree", "a b c d e", "A b c d e f", "  x \x1c\x85 y", "É" * 30]
    texts += [" ".join(["again"] * 60), " ".join(invented(9, 5) * 30), "x" * 50_000, " ".join(invented(30_000, 17))]
    return [(7 * i % 101, x) for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    table = [(i, x, "en" if i % 3 else None, f"host{i % 4}" if i % 5 else None, len(x or "")) for i, x in rows]
    return spark.createDataFrame(table, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_match_a_search(spark):
    pick = random.Random(3)
    links = [(pick.randint(0, 150), pick.randint(0, 150)) for _ in range(110)] + [(200 + i, 201 + i) for i in range(40)] + [(None, 1), (5, 5)]
    found = {x["node"]: x["component"] for x in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {x: x for a, b in links if a is not None and a != b for x in (a, b)}
    for _ in group:
        for a, b in links:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    assert found == group


def test_line_dedup_matches_plain_version(documents, rows):
    found = {x["doc_id"]: (x["n_lines"], x["n_dropped"], x["text"]) for x in line_dedup.dedup_lines(documents).collect()}
    assert found == plain.dedup_lines(rows)


def test_line_dedup_threshold_and_odd_rows(spark, empty):
    text = "a line that is long enough\nanother"
    rows = spark.createDataFrame([(1, text, 5), (1, text, 5), (2, text, 6), (None, text, 7), (3, "x", 8)], "doc_id long, text string, n_lines int")
    found = line_dedup.dedup_lines(rows)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted((x["doc_id"] or 0, x["n_dropped"]) for x in found.collect()) == [(0, 0), (1, 0), (1, 0), (2, 1), (3, 0)]
    assert line_dedup.dedup_lines(rows, min_documents=3).where("n_dropped > 0").count() == 0
    assert line_dedup.dedup_lines(empty).count() == 0


def test_shingles_of_long_repetitive_texts_need_little_memory():
    texts = [" ".join(invented(20, seed=i) * 1000) for i in range(60)]  # made up
    size = sum(map(len, texts))
    table = pa.table({"text": texts})
    tracemalloc.start()
    try:
        document, hashes = near_dedup.table_shingles(table)
        assert tracemalloc.get_traced_memory()[1] < 10 * size
    finally:
        tracemalloc.stop()
    whole = near_dedup.shingles(split_words(table.column("text").combine_chunks(), lower=True))
    assert sorted(zip(document.tolist(), hashes.tolist())) == sorted(zip(*(x.tolist() for x in whole)))


@pytest.mark.parametrize("compared", [near_dedup.COMPARED, 300])
def test_near_duplicates_match_plain_version(documents, rows, monkeypatch, compared):
    monkeypatch.setattr(near_dedup, "COMPARED", compared)
    found = {x["doc_id"]: (x["n_shingles"], x["component_id"], x["kept"]) for x in near_dedup.near_duplicates(documents).collect()}
    assert found == plain.near_duplicates(rows)
    assert sum(not kept for _, _, kept in found.values()) > 3


def test_near_duplicates_of_odd_rows(spark, empty):
    text = " ".join(invented(40))
    rows = spark.createDataFrame([(4, text), (4, text), (None, text), (9, text), (5, None)], "doc_id long, text string")
    found = sorted((x["doc_id"] or 0, x["component_id"] or 0, x["kept"]) for x in near_dedup.near_duplicates(rows).collect())
    assert found == [(0, 0, True), (4, 4, True), (4, 4, True), (5, 5, True), (9, 4, False)]
    assert near_dedup.near_duplicates(empty).count() == 0


def test_similar_sets_share_a_bucket(spark):
    rows = []
    for i in range(150):
        words = [f"w{i}-{j}" for j in range(random.Random(i).choice([8, 30, 70, 90, 300]))]
        cut = len(words) - (len(words) - 4) // 5
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:cut]))]
    keys = {x["doc_id"]: set(x["keys"]) for x in near_dedup.signatures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(keys[2 * i] & keys[2 * i + 1] for i in range(150))


def test_passages_match_plain_version(documents, rows):
    found = {x["doc_id"]: (x["n_words"], x["n_removed"], x["text"]) for x in substring_dedup.remove_repeated_passages(documents).collect()}
    assert found == plain.remove_passages(rows)


def test_passages_of_odd_rows(spark, empty):
    text = " ".join(invented(30))
    rows = spark.createDataFrame([(2, text, 1), (2, text, 1), (None, text, 1), (3, text, 1), (4, None, None)], "doc_id long, text string, n_words int")
    found = substring_dedup.remove_repeated_passages(rows)
    assert sorted((x["doc_id"] or 0, x["n_removed"]) for x in found.collect()) == [(0, 0), (2, 0), (2, 0), (3, 30), (4, 0)]
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_packed_integers_come_back():
    values = np.array([5, 1 << 63, 7, 7], np.uint64)
    assert (substring_dedup.unpack_integers(substring_dedup.pack_integers(values)) == values).all()
    values.sort()
    assert (substring_dedup.unpack_integers(substring_dedup.pack_integers(values, True), True) == values).all()


def test_measures_match_plain_version(documents, rows, empty):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    found = {x["doc_id"]: tuple(x[c] for c in names) for x in host_rules.text_measures(documents).collect()}
    assert found == {doc_id: plain.measures(text) for doc_id, text in rows}
    assert host_rules.judge_documents(empty).count() == 0


def test_bad_hosts_lose_their_documents(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(i, good, "clean") for i in range(60)] + [(100 + i, "bad" if i % 10 else good, "spam") for i in range(60)]
    rows += [(200, good, None), (201, "bad", None), (202, good, "new"), (203, None, "new")]
    found = {x["doc_id"]: x for x in host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[i]["kept"] for i in range(60)) and not any(found[100 + i]["kept"] for i in range(60))
    assert found[110]["base_failed"] is False
    assert [found[i]["kept"] for i in (200, 201, 203)] == [True, False, False]
    assert found[202]["host_rate"] < found[100]["host_rate"]


def test_urls_follow_rules_aliases_and_allow_first(spark, empty):
    pages = [
        (1, "http://WWW.Example.com/en/x?q"), (2, "https://a.example.com/en/"), (3, "http://example.com/de"), (4, "http://x.net/es/1"),
        (5, "http://old.org/a"), (6, "http://mid.org/b#top"), (7, "http://old.org/c"), (8, "http://lone.org"), (9, None), (10, "no address"), (11, "//:"),
        (12, "https://m.old.org/a/?x=1"),
    ]
    links = [("http://old.org/a", "http://mid.org/b"), ("http://mid.org/b", "http://x.net/fr/2"), ("http://old.org/c", "http://x.net/es/1"),
             ("http://old.org/c", "http://shop.com/"), (None, "http://x.net/es/1")]
    pages = spark.createDataFrame(pages + [(13, "http://x.net/fr/2"), (14, "http://shop.com/")], "page_id long, url string").withColumn("rule", F.lit(0))
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    found = {x["page_id"]: (x["rule"], x["verdict"]) for x in url_filter.judge_urls(pages, rules, spark.createDataFrame(links, "source string, target string")).collect()}
    assert found[1] == ("www.example.com/en/", "allow") and found[2] == ("example.com/en/", "block") and found[3] == ("com/", "allow")
    assert found[4] == ("net/es/", "block")
    assert found[5] == found[6] == found[12] == (None, "block")
    assert found[7] == (None, "allow")  # one alias is allowed, another blocked
    assert all(found[i] == (None, "allow") for i in (8, 9, 10, 11))


def test_pages_follow_addresses_that_are_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://old.org/a"), (2, "http://old.org/b"), (3, "http://old.org/c")], "page_id long, url string")
    links = spark.createDataFrame([("http://old.org/a", "http://x.net/es/1"), ("http://old.org/b", "http://free.org/")], "source string, target string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    assert {x["page_id"]: x["verdict"] for x in url_filter.judge_urls(pages, rules, links).collect()} == {1: "block", 2: "allow", 3: "allow"}


def test_link_targets_are_resolved(spark):
    targets = {"//b.org/x": "https://b.org/x", "new": "https://a.org/d/new", "../up?q": "https://a.org/up?q", "./same/": "https://a.org/d/same/",
               "?page=2": "https://a.org/d/old?page=2", "/top": "https://a.org/top", "HTTP://c.org/": "HTTP://c.org/"}
    pages = spark.createDataFrame([("https://a.org/d/old?x=/y", f'<LINK REL="CANONICAL" HREF="{x}">') for x in targets], "url string, html string")
    assert sorted(x["target"] for x in url_filter.page_links(pages).collect()) == sorted(targets.values())
    bare = spark.createDataFrame([("https://a.org", '<link rel="canonical" href="new">')], "url string, html string")
    assert url_filter.page_links(bare).first()["target"] == "https://a.org/new"


def test_links_of_pages(spark):
    html = ["<link rel='canonical' href=\"/new\">", '<LINK href="http://b.org/x" rel="canonical"/>',
            '<meta http-equiv="refresh" content="0; url=http://c.org/">', "<p>canonical</p>", None]
    pages = spark.createDataFrame([(f"http://a.org/{i}", x) for i, x in enumerate(html)], "url string, html string")
    found = {x["source"][-1]: x["target"] for x in url_filter.page_links(pages).collect()}
    assert found == {"0": "http://a.org/new", "1": "http://b.org/x", "2": "http://c.org/"}


def test_leaks_are_found_and_clean_texts_left_alone(spark, documents, empty):
    items = [invented(n, seed=1000 + n, syllables=("ba", "ko", "ri", "tu")) for n in (15, 30, 57)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, "too short")], "item_id long, text string")
    texts = [" ".join(invented(50, 60 + i) + x + invented(50, 70 + i)).upper() for i, x in enumerate(items)]
    texts += [" ".join(edited(items[2], 40, 1)), " ".join(edited(items[2], 4, 1)), " ".join(items[1][:10]), None]
    found = decontamination.find_leaks(spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string"), benchmark)
    found = {(x["doc_id"], x["item_id"]): x for x in found.collect()}
    assert sorted(found) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert found[1, 1]["similarity"] == 1 and (found[1, 1]["first_word"], found[1, 1]["n_words"]) == (50, 30)
    assert decontamination.find_leaks(documents, benchmark).count() == 0
    assert decontamination.find_leaks(empty, benchmark).count() == decontamination.find_leaks(documents, benchmark.limit(0)).count() == 0


def test_shards_keep_their_rows_when_one_is_added(spark, empty):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("slot"))
    found = sharding.shard_documents(rows).toPandas()
    counts = found.shard.value_counts()
    assert sorted(counts.index) == list(range(8)) and counts.min() > 2_300 and counts.max() < 2_700
    moved = found[found.shard != found.grown_shard]
    assert set(moved.grown_shard) == {8} and 0.08 < len(moved) / len(found) < 0.14
    assert all(sorted(x.slot) == list(range(len(x))) for _, x in found.groupby("shard"))
    heavier = {**sharding.EIGHT_SHARDS, "region-1": (8.0, sharding.EIGHT_SHARDS["region-1"][1])}
    again = sharding.shard_documents(rows, heavier).toPandas().set_index("doc_id").shard
    moved = found[found.shard != found.doc_id.map(again)]
    assert set(moved.shard) == {0, 1, 2, 3} and set(moved.doc_id.map(again)) == {4, 5, 6, 7}
    odd = spark.createDataFrame([(None,), (None,), (5,), (5,)], "doc_id long")
    assert len({(x["shard"], x["slot"]) for x in sharding.shard_documents(odd).collect()}) == 4
    assert sharding.shard_documents(empty).count() == 0


def test_token_ids_and_sequences(documents, rows, empty):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    pieces = packing.tokenise(documents, vocabulary, capacity=256)
    found = {}
    for x in sorted(pieces.collect(), key=lambda x: (x["doc_id"], x["piece"])):
        ids = found.setdefault(x["doc_id"], [])
        assert x["start"] == len(ids) and x["length"] <= 256 and (x["piece"] == 0 or x["length"] == 256)
        ids += np.frombuffer(x["ids"], "<u4").tolist()
    assert found == {doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc_id, text in rows}
    packed = packing.pack(pieces, 256).toPandas().sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset == ends - packed.length).all() and ends.max() <= 256 and len(packed) == pieces.count()
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 256) + 1
    assert packing.pack(packing.tokenise(empty, vocabulary)).count() == 0


def test_added_tokens_and_odd_spaces_get_the_ids_of_tokenizers():
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(vocabulary)
    pick = random.Random(5)
    letters = ["<|endoftext|>", "'s", "'LL", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "é", "é", "١", "²", "😀", "漢", "‍", "a", "B", "9", "_", "\x00"]
    for _ in range(400):
        text = "".join(pick.choices(letters, k=12))
        assert packing.load_encoding(vocabulary).encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_fullest_combination_is_the_best_one():
    pick = random.Random(2)
    for _ in range(200):
        pieces, room = [pick.randint(1, 30) for _ in range(pick.randint(0, 9))], pick.randint(0, 60)
        sums = {0}
        for x in pieces:
            sums |= {s + x for s in sums}
        chosen = packing.fullest(Counter(pieces), room)
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= room)
        assert not Counter(chosen) - Counter(pieces)


def test_languages_of_held_out_texts(spark, empty):
    sounds = {"one": ("the", "ing", "tion", "of", "an"), "two": ("der", "sch", "ung", "ein", "ü"), "three": ("que", "eau", "é", "les", "ai")}
    rows = [(i, " ".join(invented(60, i, sounds[x])), x) for i in range(90) for x in [list(sounds)[i % 3]]]
    mixed = " ".join(invented(40, 500, sounds["one"]) + invented(20, 501, sounds["two"]))
    rows += [(100, None, "one"), (101, "12 34 ... …", "one"), (102, "", None), (103, mixed, None), (104, rows[1][1].upper(), None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    found = {x["doc_id"]: x for x in language_id.identify_languages(documents, F.col("doc_id") % 4 != 2).collect()}
    assert all(found[i]["lang_pred"] == found[i]["lang"] for i in range(90))
    assert all((found[i]["lang_pred"], found[i]["score"]) == ("und", 0) for i in (100, 101, 102))
    assert found[103]["lang_pred"] == "one" and 0.55 < found[103]["score"] < 0.8
    assert language_id.identify_languages(empty, F.lit(True)).count() == 0
    assert {x["lang_pred"] for x in language_id.identify_languages(documents, F.lit(False)).collect()} == {"und"}


def test_languages_without_latin_letters_are_learned(spark):
    sounds = {"one": ("the", "ing", "of"), "two": ("при", "ово", "ся", "не"), "three": ("και", "ους", "το")}
    rows = [(i, " ".join(invented(60, i, sounds[x])), x) for i in range(60) for x in [list(sounds)[i % 3]]]
    found = language_id.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 4 != 2).collect()
    assert all(x["lang_pred"] == x["lang"] for x in found)


def test_forward_backward_matches_all_paths():
    random_ = np.random.default_rng(0)
    scores, transitions = random_.normal(size=(1, 4, 2)), random_.normal(size=(2, 2))
    held = np.array([[True, True, True, False]])
    paths = {p: np.exp(sum(scores[0, i, x] for i, x in enumerate(p)) + sum(transitions[a, b] for a, b in zip(p, p[1:])))
             for p in np.ndindex(2, 2, 2)}
    posterior, pairs = language_id.forward_backward(scores, held, transitions)
    total = sum(paths.values())
    for i in range(3):
        assert posterior[0, i, 1] == pytest.approx(sum(v for p, v in paths.items() if p[i]) / total)
    assert pairs[0, 1] == pytest.approx(sum(v * ((p[0], p[1]) == (0, 1)) + v * ((p[1], p[2]) == (0, 1)) for p, v in paths.items()) / total)


def test_text_scores(spark, documents, rows, empty, monkeypatch):
    monkeypatch.setattr(language_model, "CACHED", 40)  # most counts then come from the joined table
    found = {x["doc_id"]: x for x in language_model.score_texts(documents, F.col("doc_id") % 5 != 0).collect()}
    tokens = {doc_id: [*plain.words(text, lower=True), "\n"] for doc_id, text in rows}
    counts = Counter(x for doc_id, own in tokens.items() if doc_id % 5 for x in own)
    for doc_id, own in tokens.items():
        expected = sum(log10((counts[x] + 1) / (counts.total() + len(counts) + 1)) for x in own)
        row = found[doc_id]
        assert row["base_score"] == pytest.approx(expected) and row["train_tokens"] == counts.total()
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(x in counts for x in own))
    assert "text" not in found[0].asDict()
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_model_predicts_held_out_texts_better_than_counts(spark):
    grammar = [["the", "a"], ["cat", "dog", "cow"], ["sees", "hears"], ["the", "a"], ["moon", "sun"]]
    rows = [(i, " ".join(random.Random(100 * i + j).choice(grammar[j % 5]) for j in range(50))) for i in range(3000)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2")
    model, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert model > 0.85 * base


def test_words_of_one_class_are_told_apart_by_the_words_before(spark):
    """Equally frequent words of the same ending, each of which always follows the same word."""
    pairs = [(f"{x}{i}en", f"{x}{i}er") for i in range(10, 60) for x in "abcd"]
    rows = [(i, " ".join(w for _ in range(20) for w in random.Random(f"{i}-{_}").choice(pairs))) for i in range(1500)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 7 != 2)
    shares = {x["held_out"]: x["share"] for x in found.groupBy((F.col("doc_id") % 7 == 2).alias("held_out")).agg((F.sum("score") / F.sum("base_score")).alias("share")).collect()}
    assert shares[True] < 0.7 and shares[False] < 0.7


def test_class_probabilities_are_learned_and_add_up_to_one():
    pick = np.random.default_rng(1)
    model = language_model.ClassModel(2, 1024)
    features, place = np.repeat(language_model.mix(np.arange(12, dtype=np.uint64).reshape(3, 4)), 500, axis=1), np.repeat([3, 77, 140, 255], 500)
    slopes, uses = np.ones(len(model.weights), np.float32), np.zeros(len(model.weights), np.float32)
    for _ in range(30):
        order = pick.permutation(2000)
        model.learn(features[:, order], place[order], slopes, uses)
    found = np.exp(model.log_probabilities(np.repeat(features[:, ::500], 256, axis=1), np.tile(np.arange(256), 4))).reshape(4, 256)
    assert found.sum(axis=1) == pytest.approx(1, abs=1e-4)
    assert found.argmax(axis=1).tolist() == [3, 77, 140, 255] and found.max(axis=1).min() > 0.9


def test_model_grows_with_the_corpus():
    words = np.arange(100, dtype=np.uint64)
    for levels in (1, 2, 3):
        classes = language_model.WordClasses(words, np.arange(1, 101), words % 7, 900, levels)
        place, cached, _ = classes.find(np.arange(300, dtype=np.uint64))
        assert cached.sum() == 100 and place[:100].max() < classes.first_rare <= place[100:].min() and place.max() < 16**levels


def test_texts_are_scored_without_known_words(spark):
    rows = [(1, None, 7), (2, "one two", 8), (2, "one two", 8), (3, "", None)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, known long"), F.lit(False)).orderBy("doc_id").collect()
    assert [(x["doc_id"], x["n_tokens"], x["n_known"], x["train_tokens"], x["known"]) for x in found] == [(1, 1, 0, 0, 7), (2, 3, 0, 0, 8), (2, 3, 0, 0, 8), (3, 1, 0, 0, None)]
    assert all(np.isfinite(x["score"]) for x in found)


def test_pipeline_stages(spark, tmp_path, documents):
    item = " ".join(invented(40, 3000))
    extra = spark.createDataFrame([(500, f"{' '.join(invented(80, 3001))} {item}", "en", "host1", 5), (501, "123 456", "en", "host1", 7)], SCHEMA)
    everything = documents.withColumn("lang", F.lit("en")).unionByName(extra)
    everything.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / f"stage{i}"))
        docs = spark.read.parquet(str(tmp_path / f"stage{i}"))
        ids.append({x["doc_id"] for x in docs.select("doc_id").collect()})
        assert i == 4 or docs.schema == everything.schema
    assert all(later <= earlier for earlier, later in zip(ids, ids[1:]))
    assert 501 not in ids[0] and 500 in ids[2] and 500 not in ids[3] and ids[4] == ids[3]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == docs.count()


def test_queries_report_checksums(spark, tmp_path, documents, rows):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    kept = {doc_id: text for doc_id, (_, _, text) in plain.dedup_lines(rows).items()}
    for x in queries.dedup_lines(spark, str(tmp_path)).collect():
        assert x["kept_sha256"] == hashlib.sha256(kept[x["doc_id"]].encode()).hexdigest()


def test_one_soft_failure_does_not_cost_a_small_host_its_document(spark):
    """Hosts of one document each, a few of which repeat a line; one large host does little else."""
    good, soft = " ".join(invented(60, 7)), "\n".join(["x"] * 9 + [" ".join(invented(40, 8))])
    rows = [(i, soft if i % 20 == 0 else good, f"host{i}") for i in range(300)]
    found = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert found.where("not kept").count() == 0
    rows += [(1000 + i, good if i % 10 == 0 else soft, "bad") for i in range(200)]
    found = host_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {x.source for x in found.where("not kept").collect()} == {"bad"} and found.where("source = 'bad' and kept").count() == 0


def test_long_runs_of_blanks_are_tokenised(spark):
    texts = [f"ab{blank * 1_500_000}cd" for blank in (" ", "\t", "\n")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = packing.tokenise(rows, vocabulary).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    plain_ids = packing.load_tokenizer(vocabulary).encode
    assert {x.doc_id: x.n for x in found} == {i: len(plain_ids(x, add_special_tokens=False).ids) + 1 for i, x in enumerate(texts)}


def test_documents_that_share_very_many_lines(spark):
    lines = [f"line number {i} of many" for i in range(200_000)]
    rows = spark.createDataFrame([(2, "\n".join([*lines, "own line of the second"]), "a"), (1, "\n".join(lines), "b")], "doc_id long, text string, _gone string")
    found = {x.doc_id: x for x in line_dedup.dedup_lines(rows).collect()}
    assert found[1].n_dropped == 0 and found[1].text == "\n".join(lines)
    assert (found[2].n_dropped, found[2].text, found[2]._gone) == (200_000, "own line of the second", "a")


def test_leaks_match_a_plain_version(spark):
    """Items of all sizes, some alike, in texts that hold them whole, edited, cut short, twice, or next to each other."""
    prompt = invented(12, 1)
    items = [(i, " ".join(prompt * (i % 3 == 0) + invented(5 + 3 * i, 100 + i))) for i in range(25)] + [(90, " ".join(["again"] * 30)), (91, None), (92, "a b c")]
    texts = []
    for i, item in items[:25]:
        own = item.split()
        texts += [item.upper(), " ".join(invented(40, i) + edited(own, 9, i) + invented(40, i + 50) + own), " ".join(own[: len(own) * 4 // 5])]
    texts += [" ".join(x for _, x in items[:26]), " ".join(["again"] * 200), " ".join(prompt * 50), None, ""]
    documents = list(enumerate(texts))
    found = decontamination.find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    found = {(x.doc_id, x.item_id): (x.similarity, x.first_word) for x in found.collect()}
    expected = plain.find_leaks(documents, [x for x in items if x[1]])
    assert len(expected) > 60 and found == expected
