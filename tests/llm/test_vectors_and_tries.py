"""Vector and conversation operators on small made-up tables, against plain Python versions."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditlens.llm import hard_negatives, prefix_trie, vector_dedup

VECTORS = "vec_id long, embedding array<float>, label int, anchor string"


def plain_negatives(rows, positives, negatives, window):
    held = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, v, label in rows}
    score = lambda a, b: sum(x * y for x, y in zip(held[a][1], held[b][1]))
    found = set()
    for a in held:
        if a % 5:
            continue
        ranked = sorted((-score(a, b), b) for b in held if b != a)
        for s, p in [x for x in ranked if held[x[1]][0] == held[a][0]][:positives]:
            fits = [(t, n) for t, n in ranked if held[n][0] != held[a][0] and window[0] * -s <= 100 * -t <= window[1] * -s]
            found |= {(a, p, k + 1, n, -s, -t) for k, (t, n) in enumerate(fits[:negatives])}
    return found


@pytest.fixture(scope="module")
def vectors():
    """Random vectors with equal and nearly equal ones; every third has a coarse grid, so that scores tie."""
    draw = np.random.default_rng(5)
    rows = []
    for i in range(160):
        v = draw.normal(size=7) if i % 3 else draw.integers(-1, 2, 7).astype(float)
        if i % 4 == 1 and i > 20:
            v = np.array(rows[i % 20][1]) * (1 if i % 8 == 1 else 2) + (draw.normal(size=7) * 0.1 if i % 16 > 8 else 0)
        rows.append((i, [float(np.float32(x)) for x in v], int(draw.integers(0, 3))))
    return rows


ODD = [
    (900, None, 1, ""), (905, [1.0, None, 2.0], 1, ""), (910, [float("nan")] * 7, 1, ""), (915, [float("inf")] + [0.0] * 6, 1, ""),
    (None, [1.0] * 7, 1, ""), (920, [1e30] * 7, None, ""),
]


def test_strassen_product_is_exact():
    draw = np.random.default_rng(1)
    for shape in [(1, 1, 1), (33, 47, 65), (130, 70, 99)]:
        for most in (300, 2**29):
            a, b = draw.integers(-most, most, shape[:2]), draw.integers(-most, most, shape[1:])
            assert (hard_negatives.product(a, b) == a @ b).all()


@pytest.mark.parametrize("window", [(30, 90), (0, 100)])
def test_negatives_match_plain_version(spark, vectors, window, monkeypatch):
    expected = plain_negatives(vectors, 3, 4, window)
    table = [(i, v, label, "x") for i, v, label in vectors]
    rows = spark.createDataFrame(table + table[:50] + ODD, VECTORS).repartition(5)
    for anchors in (1 << 14, 10):  # all anchors at once, and in several blocks
        monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
        found = hard_negatives.mine_negatives(rows, F.col("vec_id") % 5 == 0, 3, 4, window).collect()
        assert len(found) == len(expected) and {tuple(x) for x in found} == expected


def test_vectors_of_unequal_length_and_empty_tables(spark):
    rows = spark.createDataFrame([(0, [1.0], 0, ""), (1, [1.0, 9.0], 0, ""), (2, [0.5, -3.0, 2.0], 1, ""), (3, [], 1, "")], VECTORS)
    found = hard_negatives.mine_negatives(rows, F.col("vec_id") == 0).collect()
    assert [tuple(x) for x in found] == [(0, 1, 1, 2, 65536, 32768)]
    assert hard_negatives.mine_negatives(rows.limit(0), F.col("vec_id") == 0).count() == 0
    assert vector_dedup.near_duplicate_vectors(rows.limit(0)).count() == 0
    assert sorted(tuple(x) for x in vector_dedup.near_duplicate_vectors(rows).collect()) == [(i, 0, i, True) for i in range(4)]


@pytest.mark.parametrize("cell", [1 << 14, 20, 3])
def test_near_duplicate_vectors_match_plain_version(spark, vectors, cell):
    units = {i: np.array(v) / np.linalg.norm(v) if any(v) else np.zeros(7) for i, v, _ in vectors}
    links = {i: {j for j in units if j != i and units[i] @ units[j] >= 0.9 - 1e-15} for i in units}
    group = {i: i for i in units}
    for _ in units:
        for i in units:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    table = [(i, v, label, "x") for i, v, label in vectors]
    rows = spark.createDataFrame(table + table[:50] + ODD, VECTORS).repartition(5)
    found = {x["vec_id"]: tuple(x)[1:] for x in vector_dedup.near_duplicate_vectors(rows, cell=cell).collect()}
    assert {i: found.pop(i) for i in units} == {i: (len(links[i]), group[i], group[i] == i) for i in units}
    assert {i: x[1:] for i, x in found.items()} == {i: (i, True) for i in (900, 905, 910, 915, 920)}


def test_large_group_of_equal_vectors(spark):
    rows = spark.range(5000).select(F.col("id").alias("vec_id"), F.when(F.col("id") % 3 == 0, F.array(F.lit(1.0), F.lit(2.0))).otherwise(
        F.array(F.cos("id"), F.sin("id"))).alias("embedding"))
    found = vector_dedup.near_duplicate_vectors(rows, least=0.999999, cell=500)
    assert found.where("vec_id % 3 = 0").agg(F.min("n_links"), F.max("component_id")).first()[0] >= 1666


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = set()
    for node, held in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = sum(len(x) == len(node) + 1 for x in below)
        leaves = sum(not any(y[:-1] == x and y for y in members) for x in below)
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        ends = ",".join(str(c) for c in sorted(held) if len(conversations[c]) == len(node))
        out.add((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), children, leaves, saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_matches_plain_version(spark):
    """The turns are made up."""
    pick = random.Random(4)
    said = [("user", "hi"), ("user", "é" * 3), (None, "hi"), ("bot", None), ("bot", "x" * 5000)]
    conversations = {c: [pick.choice(said[: 2 + c % 4]) for _ in range(pick.randint(0, 5))] for c in range(-5, 70)}
    conversations[70] = [("user", "again")] * 300
    rows = [(c, t if t else None, *turn, "extra") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    rows = spark.createDataFrame(rows + [(None, 1, "user", "lost", "")], "conv_id long, turn long, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = prefix_trie.prefix_trie(rows, ids).collect()
    plain = plain_trie({c: [(a or "", b or "") for a, b in turns] for c, turns in conversations.items()})
    assert len(found) == len(plain) and {tuple(x) for x in found} == plain


def test_chunks_hold_whole_conversations(monkeypatch):
    monkeypatch.setattr(prefix_trie, "CHUNK_TURNS", 20)
    counts = [3, 0, 50, 1, 1, 9, 19, 2, 0, 30, 4]
    rows = [(c, h, h, 1) for c, n in enumerate(counts) for h in range(n)] + [(c, 0, 0, None) for c in range(len(counts))]
    rows = pa.table(dict(zip(("conv_id", "hash1", "hash2", "size"), map(list, zip(*sorted(rows, key=lambda x: x[0]))))))
    found = list(prefix_trie.read_chunks(iter(rows.to_batches(max_chunksize=7))))
    assert len(found) > 3
    assert sorted((int(c), int(n)) for x in found for c, n in zip(x.ids, x.counts)) == list(enumerate(counts))


def test_trie_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    only = prefix_trie.prefix_trie(none, spark.range(2).select(F.col("id").alias("conv_id"))).collect()
    assert [tuple(x)[:7] for x in only] == [(0, 0, None, 2, 0, 1, 0)]
