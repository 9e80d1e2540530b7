"""Removal of word sequences that already occur earlier in the corpus.

Every window of consecutive words gets a 64-bit hash. Windows travel packed: a row holds the windows of many documents
that fall into one hash range, about eight bytes for each, not one row for each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.words import chunks, lists, split_words, windows, with_arrays

#: Windows that are gathered before their packed rows are written.
GATHERED = 1_000_000

_PACKED = "bucket int, known boolean, block long, ids binary, starts binary, hashes binary"


def pack_integers(values: np.ndarray, ascending: bool = False) -> bytes:
    """Compressed 64-bit integers, lowest bytes of all first; ``ascending`` ones as differences."""
    steps = np.diff(values, prepend=values[:1] * 0) if ascending else values
    planes = np.ascontiguousarray(steps.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack_integers(packed: bytes, ascending: bool = False) -> np.ndarray:
    """The values given to ``pack_integers``, as unsigned integers."""
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 8 * size, "zstd"), np.uint8).reshape(8, -1)
    values = np.ascontiguousarray(planes.T).view("<u8").ravel()
    return np.cumsum(values, dtype=np.uint64) if ascending else values


def later_in_group(hashes: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by (hash, id, start), and which entries in that order follow an earlier place of the same hash."""
    order = np.argsort(hashes, kind="stable") if _ascending(ids, starts) else np.lexsort((starts, ids, hashes))
    hashes, ids, starts = hashes[order], ids[order], starts[order]
    new = np.concatenate([[True], hashes[1:] != hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(hashes) else np.zeros(0, np.int64)
    return order, (ids != ids[first]) | (starts != starts[first])


def _ascending(ids: np.ndarray, starts: np.ndarray) -> bool:
    return bool(np.all((ids[1:] > ids[:-1]) | (ids[1:] == ids[:-1]) & (starts[1:] >= starts[:-1])))


def repeated_ranges(documents: DataFrame, size: int = 20) -> DataFrame:
    """Word ranges of each document (``begins`` and ``ends``, aligned lists) whose windows of ``size`` words start earlier.

    Earlier means in a document with a smaller ``doc_id`` or further up in the same one. Windows found earlier among the
    documents of one task are settled there, so a passage that very many documents share sends one entry for each task.
    """
    spark = documents.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        found, n = [], 0
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            at, hashes = windows(words, size)
            document = words.document[at]
            found.append((hashes, batch.column("doc_id").to_numpy()[document], at - words.first[document]))
            n += len(at)
            if n >= GATHERED:
                yield tuple(map(np.concatenate, zip(*found)))
                found, n = [], 0
        if n:
            yield tuple(map(np.concatenate, zip(*found)))

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, ids, starts in gather(batches):
            order, later = later_in_group(hashes, ids, starts)
            hashes, ids, starts = hashes[order], ids[order], starts[order]
            block = int(np.bitwise_xor.reduce(hashes * np.uint64(3) + ids.astype(np.uint64)) >> np.uint64(1))
            rows = []
            if later.any():
                own = np.lexsort((starts[later], ids[later]))
                rows.append((block % buckets, True, block, pack_integers(ids[later][own]), pack_integers(starts[later][own]), b""))
            hashes, ids, starts = hashes[~later], ids[~later], starts[~later]
            bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            rows += [(i, False, block, pack_integers(ids[a:b]), pack_integers(starts[a:b]), pack_integers(hashes[a:b], ascending=True))
                     for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
            yield _rows(rows)

    def settle(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        done = [x for x in rows if x["known"]]
        rows = [x for x in rows if not x["known"]]
        if rows:
            each = [unpack_integers(x["hashes"], ascending=True) for x in rows]
            source, hashes = np.repeat(np.arange(len(rows)), [len(x) for x in each]), np.concatenate(each)
            ids, starts = (np.concatenate([unpack_integers(x[c]) for x in rows]) for c in ("ids", "starts"))
            order, later = later_in_group(hashes, ids.view(np.int64), starts.view(np.int64))
            at = order[later]
            at = at[np.lexsort((starts[at], ids.view(np.int64)[at], source[at]))]
            edges = np.searchsorted(source[at], np.arange(len(rows) + 1))
            done += [x | {"ids": pack_integers(ids[at[a:b]]), "starts": pack_integers(starts[at[a:b]])}
                     for x, a, b in zip(rows, edges, edges[1:]) if a < b]
        return pa.table({"block": pa.array([x["block"] for x in done], pa.int64()), "ids": pa.array([x["ids"] for x in done], pa.binary()),
                         "starts": pa.array([x["starts"] for x in done], pa.binary())})

    def join_ranges(group: pa.Table) -> pa.Table:
        ids, starts = (np.concatenate([unpack_integers(x) for x in group.column(c).to_pylist()]).view(np.int64) for c in ("ids", "starts"))
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + size)])
        first = np.flatnonzero(new)
        last = np.concatenate([first[1:], [len(ids)]]) - 1
        owners, counts = np.unique(ids[first], return_counts=True)
        return pa.table({"doc_id": owners, "begins": lists(starts[first], counts, pa.int64()), "ends": lists(starts[last] + size, counts, pa.int64())})

    packed = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(scatter, _PACKED)
    settled = packed.groupBy("bucket").applyInArrow(settle, "block long, ids binary, starts binary")
    return settled.groupBy("block").applyInArrow(join_ranges, "doc_id long, begins array<long>, ends array<long>")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.bool_(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    names = ["bucket", "known", "block", "ids", "starts", "hashes"]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, types)], names=names)


def remove_repeated_passages(documents: DataFrame, size: int = 20) -> DataFrame:
    """Cut every word that a window of ``size`` words covers which already starts earlier in the corpus.

    All windows are judged on the input as it is. Returns the input with ``text`` replaced by the words that stay, joined
    by one space, and with ``n_words`` (before) and ``n_removed``; input columns of these names are replaced. Rows that
    share a ``doc_id`` are one document with one text. A row without a ``doc_id`` is not compared and keeps all its words;
    a null text has none.
    """
    documents = documents.drop("n_words", "n_removed", "_begins", "_ends")
    ranges = repeated_ranges(documents, size).groupBy("doc_id").agg(
        F.flatten(F.collect_list("begins")).alias("_begins"), F.flatten(F.collect_list("ends")).alias("_ends")
    )

    names = [*documents.columns, "n_words", "n_removed"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            texts, before, removed = [], [], []
            for text, begins, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "_begins", "_ends"))):
                words = (text or "").encode().split()
                before.append(len(words))
                if begins:
                    stays = np.ones(len(words), bool)
                    for a, b in zip(begins, ends):
                        stays[a:b] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                removed.append(before[-1] - len(words))
                texts.append(b" ".join(words).decode())
            out = with_arrays(batch, {"text": pa.array(texts, pa.string()), "n_words": pa.array(before, pa.int64()), "n_removed": pa.array(removed, pa.int64())})
            yield out.select(names)

    fields = [T.StructField("text", T.StringType()) if f.name == "text" else f for f in documents.schema.fields]
    schema = T.StructType([*fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return documents.join(ranges, "doc_id", "left").mapInArrow(cut, schema)
