"""Benchmark items that leaked into training documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.words import chunks, mix, split_words, windows

#: Words in a shingle.
SHINGLE = 5
#: Items, and bytes of their texts, that are sent to the executors at a time.
ITEMS, ITEM_BYTES = 20_000, 16 << 20
#: Largest Hamming distance between the fingerprints of a window and an item. At a similarity of 0.75 the distance is
#: 11 of 64 bits on average, with a deviation of 3.
RADIUS = 23
#: Blocks of a fingerprint. Within the radius, at least one of them differs in RADIUS // BLOCKS bits or fewer.
BLOCKS = 8

_NEAR = np.array([[(a ^ b).bit_count() <= RADIUS // BLOCKS for b in range(256)] for a in range(256)])


def _signs(hashes: np.ndarray) -> np.ndarray:
    """Bits of each shingle as +1 and -1."""
    return np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


@dataclass
class Item:
    """A benchmark item as its shingles."""

    id: int
    weights: Counter
    shingles: np.ndarray
    size: int
    fingerprint: np.ndarray  #: BLOCKS bytes


class ItemIndex:
    """Benchmark items, found by their rarest shingles.

    A passage like an item lacks at most a share of 1 - ``similarity`` of its shingles, so it holds at least one of any larger
    number of them. Only so many are indexed for each item, those that the fewest items hold.
    """

    def __init__(self, ids: list, texts: list[str | None], similarity: float) -> None:
        words = split_words(pa.array(texts, pa.string()), lower=True)
        at, hashes = windows(words, SHINGLE)
        edges = np.searchsorted(at, words.first)
        self.similarity, self.items, rare = similarity, [], []
        _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
        for name, a, b in zip(ids, edges.tolist(), edges[1:].tolist()):
            if b > a:
                own = hashes[a:b]
                needed = b - a - math.ceil(similarity * (b - a) - 1e-9) + 1
                rare.append(np.unique(own[np.lexsort((own, times[place[a:b]]))[:needed]]))
                self.items.append(Item(name, Counter(own.tolist()), np.unique(own), b - a, np.packbits(_signs(own).sum(0) > 0)))
        counts = [len(x) for x in rare]
        rare = np.concatenate([np.zeros(0, np.uint64), *rare])
        order = np.argsort(rare, kind="stable")
        self.rare, self.holder = rare[order], np.repeat(np.arange(len(counts)), counts)[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.rare & np.uint64(len(self.filter) - 1)] = True

    def known(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each shingle is an indexed one."""
        found = self.filter[hashes & np.uint64(len(self.filter) - 1)]
        at = np.flatnonzero(found)
        found[at] = np.isin(hashes[at], self.rare)
        return found

    def search(self, hashes: np.ndarray, known: np.ndarray) -> dict:
        """Best match of each item in one document: item -> (similarity, first word, words)."""
        at, best = np.flatnonzero(known), {}
        low, high = (np.searchsorted(self.rare, hashes[at], side) for side in ("left", "right"))
        n = high - low
        holder = self.holder[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
        at = np.repeat(at, n)
        order = np.lexsort((at, holder))
        holder, at = holder[order], at[order]
        # Places of one item that no window holds together are searched on their own.
        sizes = np.array([x.size for x in self.items])
        cuts = np.flatnonzero((np.diff(holder) != 0) | (np.diff(at) >= sizes[holder[1:]])) + 1
        for group, places in zip(np.split(holder, cuts), np.split(at, cuts)):
            item = self.items[group[0]]
            for match in self.compare(hashes, item, int(places[0]), int(places[-1])):
                if match > best.get(item.id, (0,)):
                    best[item.id] = match
        return {name: (alike, -start, words) for name, (alike, start, words) in best.items()}

    def compare(self, hashes: np.ndarray, item: Item, first: int, last: int) -> Iterator[tuple[float, int, int]]:
        """Windows of the item's size that hold a place from ``first`` to ``last`` and are like it; earlier ones count as larger."""
        width = min(item.size, len(hashes))
        begin, end = max(0, first - width + 1), min(len(hashes), last + width)
        part = hashes[begin:end]
        shared = np.concatenate([[0], np.cumsum(np.isin(part, item.shingles))])
        starts = np.arange(len(part) - width + 1)
        enough = self.similarity * (width + item.size) / (1 + self.similarity) - 1e-9
        starts = starts[shared[starts + width] - shared[starts] >= enough]  # fewer cannot reach the similarity
        if not len(starts):
            return
        offset = int(starts[0])
        sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(part[offset : starts[-1] + width]), axis=0, dtype=np.int32)])
        prints = np.packbits(sums[starts - offset + width] - sums[starts - offset] > 0, axis=1)
        near = _NEAR[prints, item.fingerprint].any(axis=1)
        near[near] = np.bitwise_count(prints[near] ^ item.fingerprint).sum(axis=1) <= RADIUS
        for start in starts[near].tolist():
            both = (Counter(part[start : start + width].tolist()) & item.weights).total()
            alike = both / (width + item.size - both)
            if alike >= self.similarity:
                yield alike, -(begin + start), width + SHINGLE - 1


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Documents that hold a passage like an item of ``benchmark`` (``item_id``, ``text``).

    Returns one row for each document and item: ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of
    the best passage. Documents without a leak have no row.

    Passages have the size of the item. Both are compared by their sequences of five words, A-Z in lower case, each
    weighted by the number of times it occurs: the smaller weights' sum over that of the larger ones. Passages that hold one of
    an item's rarest sequences, and enough of all of them, are fingerprinted (SimHash). Those with a block near the item's,
    and within the radius as a whole, are compared exactly. Of equally similar passages, the first one is returned.

    An item of fewer than five words, or without text, is too short to tell and never matches; nor does such a document.
    Rows with equal ids are judged one by one. The benchmark goes to the executors in groups of about 20,000 items or 16 MB.
    """
    count, size = benchmark.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts, found = max(1, -(-count // ITEMS), -(-size // ITEM_BYTES)), []
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select(F.col("item_id").cast("long"), "text").collect()
        found.append(_search(documents, ItemIndex([x[0] for x in rows], [x[1] for x in rows], similarity)))
    return reduce(DataFrame.unionByName, found)


def _search(documents: DataFrame, index: ItemIndex) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"), lower=True)
            at, hashes = windows(words, SHINGLE)
            known = index.known(hashes)
            edges = np.searchsorted(at, words.first)
            hits = np.concatenate([[0], np.cumsum(known)])[edges]
            ids, rows = batch.column("doc_id"), []
            for i in np.flatnonzero(np.diff(hits)):
                a, b = edges[i], edges[i + 1]
                rows += [(ids[int(i)].as_py(), item, *found) for item, found in index.search(hashes[a:b], known[a:b]).items()]
            names = ["doc_id", "item_id", "similarity", "first_word", "n_words"]
            types = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, item_id long, similarity double, first_word long, n_words long"
    )
