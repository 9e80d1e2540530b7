"""Near-duplicate documents: groups linked by a high overlap of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.lineage import materialised
from creditlens.llm.components import connected_components
from creditlens.llm.words import Words, chunks, lists, mix, split_words, windows

#: Words in a shingle.
SHINGLE = 5
#: Bands of a signature and values in a band. Documents of similarity 0.75 share a band in all but one case of 50,000.
BANDS, ROWS = 40, 5
#: Sets smaller than this are compared by some of their shingles instead, which cannot miss a link.
SMALL = 64
#: Shingles that are compared in one task; larger candidate groups are cut into blocks, of which each pair fits.
COMPARED = 1 << 17


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each distinct shingle; fewer words than a shingle are one shingle together."""
    at, hashes = windows(words, SHINGLE)
    found = [(words.document[at], hashes)]
    for size in range(1, SHINGLE):
        if (words.counts == size).any():
            at, hashes = windows(words, size)
            whole = (words.counts == size)[words.document[at]]
            found.append((words.document[at][whole], mix(hashes[whole] + np.uint64(size))))
    document, hashes = (np.concatenate(x) for x in zip(*found))
    _, first = np.unique(mix(hashes ^ mix(document.astype(np.uint64) + np.uint64(1))), return_index=True)
    first = first[np.argsort(document[first], kind="stable")]
    return document[first], hashes[first]


def table_shingles(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """``shingles`` of a table's ``text``, taken apart in pieces: long texts of few distinct shingles need no more memory."""
    found, n = [], 0
    for piece in chunks(texts.to_batches()):
        document, hashes = shingles(split_words(piece.column("text"), lower=True))
        found.append((document + n, hashes))
        n += len(piece)
    document, hashes = (np.concatenate(x) for x in zip(*found))
    return document, hashes


def bands(document: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Band keys of documents 0 to n-1 from one permutation of their shingles.

    The hash range is cut into one bin for each value of the signature, and a bin holds the smallest hash that falls into
    it. An empty bin takes the value of a full one that a hash of bin and attempt picks, the same for all documents
    (optimal densification), so that bins agree with a probability equal to the sets' similarity.
    """
    bins = BANDS * ROWS
    values = mix(hashes)
    spot = document * bins + ((values >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(values)[::-1]
    signature, full = np.zeros(n * bins, np.uint64), np.zeros(n * bins, bool)
    signature[spot[order]] = values[order]  # the smallest value of a bin is written last
    full[spot] = True
    empty, attempt = np.flatnonzero(~full & np.repeat(np.bincount(document, minlength=n) > 0, bins)), 0
    while len(empty):
        attempt += 1
        place = (empty % bins).astype(np.uint64)
        pick = mix(place * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt)) % np.uint64(bins)
        source = empty - empty % bins + pick.astype(np.int64)
        found = full[source]
        signature[empty[found]] = signature[source[found]]
        empty = empty[~found]
    rows = signature.reshape(n, BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS))
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0xD1342543DE82EF95) + rows[:, :, i])
    return keys


def signatures(documents: DataFrame, percent: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit identity of the shingle set (``set1``, ``set2``) and its bucket ``keys``.

    Two sets that overlap by ``percent`` share a key: large ones a band, small ones one of the shingles that a set of n
    sorts first, of which there are so many that less than ``percent`` of n remain.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            n = len(batch)
            document, hashes = shingles(split_words(batch.column("text"), lower=True))
            size = np.bincount(document, minlength=n)
            ends = np.concatenate([[0], np.cumsum(size)])
            sums = []
            for salt in (0x2545F4914F6CDD1D, 0x5851F42D4C957F2D):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)))])
                sums.append((total[ends[1:]] - total[ends[:-1]]).view(np.int64))
            keys: list[np.ndarray] = [np.zeros(0, np.uint64)] * n
            large = np.flatnonzero(size >= SMALL)
            if len(large):
                position = np.zeros(n, np.int64)
                position[large] = np.arange(len(large))
                of = (size >= SMALL)[document]
                for i, row in zip(large, bands(position[document[of]], hashes[of], len(large))):
                    keys[i] = row
            for i in np.flatnonzero((size > 0) & (size * percent < SMALL * 100)):
                first = np.sort(hashes[ends[i] : ends[i + 1]])[: size[i] - -(-percent * size[i] // 100) + 1]
                keys[i] = np.concatenate([keys[i], mix(first)])
            columns = [batch.column("doc_id"), pa.array(size.astype(np.int64)), *map(pa.array, sums),
                       lists(np.concatenate(keys).view(np.int64), np.array([len(x) for x in keys]), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set1", "set2", "keys"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set1 long, set2 long, keys array<long>"
    )


def linked_groups(document: np.ndarray, hashes: np.ndarray, n: int, percent: int) -> np.ndarray:
    """A label for each of n documents, equal for those that links of at least ``percent`` overlap connect.

    Takes documents in turn, the most typical first, and compares each with all others at once. Those already connected
    to the first one are skipped: every pair that is never compared is connected through it.
    """
    _, shingle, held = np.unique(hashes, return_inverse=True, return_counts=True)
    size = np.bincount(document, minlength=n)
    starts = np.cumsum(size) - size
    label = np.arange(n)
    common = np.bincount(document, held[shingle] > 1, minlength=n)
    order = np.argsort(-np.bincount(document, held[shingle], minlength=n) / np.maximum(size, 1), kind="stable")
    mark = np.zeros(len(held), bool)
    for turn, i in enumerate(order):
        if turn and label[i] == label[order[0]] or 100 * common[i] < percent * size[i] or not size[i]:
            continue
        own = shingle[starts[i] : starts[i] + size[i]]
        mark[own] = True
        both = np.bincount(document[mark[shingle]], minlength=n)
        mark[own] = False
        close = (100 * both >= percent * (size + size[i] - both)) & (size > 0)
        label[np.isin(label, label[close])] = label[i]
    return label


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` shared shingles in the union of two sets.

    A set holds the distinct sequences of five words, A-Z in lower case. Returns one row for each row of ``documents``:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` connected, itself included) and ``kept`` (true
    for that one). A text without words, or null, has an empty set and no links. Rows that share a ``doc_id`` are one
    document. A null ``doc_id`` has no component, no links and is kept.

    1. Documents with equal sets become one class.
    2. Classes that share a bucket are candidates. Each class is tied to the smallest one in its bucket, never to all, so
       the ties grow as the buckets do. Ties connect classes to candidate groups.
    3. Every group is compared on full sets until its links are known. A group larger than a block is cut into blocks
       whose pairs are compared in tasks of their own.
    4. Links from all tasks are connected.
    """
    signed = materialised(signatures(documents, percent))
    identity = ["n_shingles", "set1", "set2"]
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    first = F.min(F.struct("doc_id", "keys"))
    classes = materialised(usable.groupBy(*identity).agg(first.alias("first")).select(*identity, "first.doc_id", "first.keys"))

    buckets = classes.select(F.explode("keys").alias("key"), "doc_id")
    centres = buckets.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    ties = buckets.join(centres, "key").select(F.col("doc_id").alias("a"), "b").distinct()
    groups = connected_components(ties).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    members = classes.select("doc_id", "n_shingles").join(groups, "doc_id")
    total = F.sum("n_shingles")
    blocks = members.groupBy("group").agg(F.when(total <= COMPARED, 1).otherwise(F.ceil(2 * total / COMPARED)).cast("int").alias("blocks"))
    members = members.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: (i != F.col("own")) | (F.col("blocks") == 1))
    members = members.select("doc_id", "group", "own", F.explode(others).alias("other"))
    members = members.select("doc_id", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        document, hashes = table_shingles(group)
        label = linked_groups(document, hashes, len(ids), percent)
        _, place = np.unique(label, return_inverse=True)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, place, ids)
        other = smallest[place] != ids
        return pa.table({"a": ids[other], "b": smallest[place][other]})

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    links = texts.groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")
    found = connected_components(links).select(F.col("node").alias("first_id"), "component")
    classes = classes.select(*identity, F.col("doc_id").alias("first_id")).join(found, "first_id", "left")
    classes = classes.select(*identity, F.coalesce("component", "first_id").alias("class_id"))
    rows = signed.drop("keys").join(classes, identity, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
