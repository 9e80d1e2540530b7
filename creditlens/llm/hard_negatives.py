"""Hard negatives: rows of another label that lie close to an anchor, but not as close as its positives."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.lineage import materialised
from creditlens.llm.vectors import blocks, matrix

#: Anchors that are searched for at a time. Their vectors, and nothing else, are sent to all tasks.
ANCHORS = 1 << 14
#: Rows of a tile: anchors by candidates.
TILE = (512, 4096)
#: Side at which a product is no longer taken apart.
LEAF = 32
#: Vectors whose scaled length reaches this take no part; below it, no score leaves the 64-bit range.
LONGEST = 2.0**28

LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices by Strassen's method: seven products of quarters in place of eight.

    Odd sides are filled with a row or column of zeros. Sums of quarters may wrap around at 2**64, which cancels out in
    the result. The smallest parts are multiplied as doubles where all their sums stay below 2**53, and so are exact.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= LEAF:
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * k
        return (a.astype(float) @ b.astype(float)).astype(np.int64) if largest < 2**53 else a @ b
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(x, 2) for x in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(x, 2) for x in np.vsplit(b, 2))
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class Heaps:
    """The best ``size`` pairs of score and id of many rows: higher scores first, then smaller ids, equal pairs once.

    Heaps of the same rows can be merged in any order, as pushing one into the other gives the best pairs of both.
    """

    def __init__(self, rows: int, size: int) -> None:
        self.score, self.id = np.full((rows, size), LOWEST), np.full((rows, size), HIGHEST)

    def push(self, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        touched, size = np.unique(row), self.score.shape[1]
        row = np.concatenate([row, np.repeat(touched, size)])
        score = np.concatenate([score, self.score[touched].ravel()])
        ids = np.concatenate([ids, self.id[touched].ravel()])
        order = np.lexsort((ids, ~score, row))
        row, score, ids = row[order], score[order], ids[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        row, score, ids = row[new], score[new], ids[new]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < size
        self.score[touched], self.id[touched] = LOWEST, HIGHEST
        self.score[row[best], place[best]], self.id[row[best], place[best]] = score[best], ids[best]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, place = np.nonzero(self.id != HIGHEST)
        return row, self.score[row, place], self.id[row, place]


def scaled(batch: pa.RecordBatch | pa.Table, scale: int, width: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and int64 vectors of the rows that take part."""
    vectors = batch.column("embedding")
    values, whole = matrix(vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors, width)
    with np.errstate(over="ignore"):
        values = np.floor(values * scale)
        whole &= np.sqrt((values**2).sum(axis=1)) < LONGEST
    return batch.column("vec_id").to_numpy()[whole], batch.column("label").to_numpy()[whole], values[whole].astype(np.int64)


def best_matches(rows: DataFrame, anchors: tuple, low: np.ndarray, high: np.ndarray, size: int, same_label: bool, scale: int) -> DataFrame:
    """The best ``size`` rows of the same, or of another, label within each score window of each anchor.

    ``anchors`` holds ids, labels and vectors; ``low`` and ``high`` hold one window in each column. Every task keeps heaps
    for its own rows, and the heaps of all tasks are merged. Returns ``anchor``, ``window``, ``rank``, ``vec_id``, ``score``.
    """
    sent = rows.sparkSession.sparkContext.broadcast((*anchors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors, low, high = sent.value
        found = [Heaps(len(ids), size) for _ in range(low.shape[1])]
        for batch in blocks(batches, TILE[1]):
            their_ids, their_labels, theirs = scaled(batch, scale, vectors.shape[1])
            theirs = theirs.T
            own = np.pad(vectors, ((0, 0), (0, len(theirs) - vectors.shape[1])))
            for start in range(0, len(ids), TILE[0]):
                part = slice(start, start + TILE[0])
                scores = product(own[part], theirs)
                fits = (labels[part, None] == their_labels) == same_label
                fits &= ids[part, None] != their_ids
                for window, heaps in enumerate(found):
                    least = np.maximum(low[part, window], heaps.score[part, -1])
                    row, column = np.nonzero(fits & (scores >= least[:, None]) & (scores <= high[part, window, None]))
                    if len(row):
                        heaps.push(row + start, scores[row, column], their_ids[column])
        for window, heaps in enumerate(found):
            row, score, match = heaps.pairs()
            columns = {"anchor": ids[row], "window": np.full(len(row), window, np.int32), "vec_id": match, "score": score}
            yield pa.RecordBatch.from_pydict(columns)

    heaps = rows.mapInArrow(search, "anchor long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    ranked = heaps.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= size)
    return ranked.dropDuplicates(["anchor", "window", "rank"])


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
                   scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor for each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Components are multiplied by ``scale`` and rounded down, and two
    rows score the integer inner product; a shorter vector is filled with zeros. Higher scores come first, then smaller
    ids. An anchor's positives are its best ``positives`` other rows of its label. A negative has another label and scores
    between the two percentages in ``window`` of the positive's score; the best ``negatives`` are returned, ranked from 1,
    as ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector, with a null or non-finite component, or of a scaled length of 2**28 or more take
    no part. Repeated rows count once; if an anchor's id has several rows, the one with the smallest label and vector is the
    anchor. Anchors without positives, or whose positives have no negatives, have no rows in the result.

    Anchors are searched for in blocks of a fixed size, which are multiplied with all rows in tiles. The rows stay where
    they are; only heaps are shuffled. As many tasks run as the cluster has cores, so the heaps don't grow with the rows.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    vectors = vectors.where("vec_id is not null and label is not null and embedding is not null")
    rows = vectors.coalesce(vectors.sparkSession.sparkContext.defaultParallelism)
    chosen = vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("_first")).select("vec_id", "_first.*")
    count = vectors.where(is_anchor).select("vec_id").distinct().count()
    slots = -(-count // ANCHORS)
    found = []
    for slot in range(slots):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(slots)) == slot) if slots > 1 else chosen
        anchors = scaled(block.toArrow(), scale)
        ids = anchors[0]
        every = np.full((len(ids), 1), LOWEST + 1), np.full((len(ids), 1), HIGHEST)
        near = best_matches(rows, anchors, *every, positives, True, scale).toArrow()
        score, match = np.zeros((len(ids), positives), np.int64), np.full((len(ids), positives), HIGHEST)
        order = np.argsort(ids)
        at = order[np.searchsorted(ids, near.column("anchor").to_numpy(), sorter=order)], near.column("rank").to_numpy() - 1
        score[at], match[at] = near.column("score").to_numpy(), near.column("vec_id").to_numpy()
        low, high = -(-window[0] * score // 100), window[1] * score // 100
        high[match == HIGHEST] = LOWEST
        hard = best_matches(rows, anchors, low, high, negatives, False, scale)
        near = hard.sparkSession.createDataFrame(near).select(
            "anchor", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        hard = hard.join(near, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        found.append(materialised(hard) if slots > 1 else hard)
    if not found:
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return vectors.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.unionByName, found)
