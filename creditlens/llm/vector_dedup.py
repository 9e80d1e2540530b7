"""Near-duplicate vectors: an exact range join on the angle between embeddings."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.lineage import materialised
from creditlens.llm.components import connected_components
from creditlens.llm.vectors import matrix

#: Vectors of a cell, on average, and the most that one task gets of a cell.
CELL = 1 << 14
#: Most pivots; beyond CELL times as many vectors, cells are cut into more blocks.
PIVOTS = 1 << 12
#: Rows of a cell that are compared with the other side at a time.
STRIP = 256


def directions(vectors: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length 1, and which of them have a direction."""
    values, whole = matrix(vectors, width)
    largest = np.abs(values).max(axis=1, initial=0)
    whole &= largest > 0
    values /= np.where(largest > 0, largest, 1)[:, None]  # so that squares neither overflow nor vanish
    length = np.sqrt((values**2).sum(axis=1))
    return values / np.where(length > 0, length, 1)[:, None], whole


def reachable(units: np.ndarray, pivots: np.ndarray, radius: np.ndarray | None, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest pivot of each vector, its distance, and the cells in which a vector within ``reach`` may lie.

    By the triangle inequality, a vector within ``reach`` of x lies at most ``reach`` nearer to any pivot than x does, and at
    most ``reach`` farther from it. So it can't be in a cell whose pivot is farther from x than the nearest pivot by more
    than twice ``reach``, or farther than the cell's radius and ``reach`` together.
    """
    away = np.sqrt(np.maximum(0, 2 - 2 * units @ pivots.T))
    own = away.argmin(axis=1)
    nearest = away[np.arange(len(units)), own]
    slack = 1e-6  # far above the rounding errors of distances
    near = away <= nearest[:, None] + 2 * reach + slack
    if radius is not None:
        near &= away <= radius + reach + slack
    return own, nearest, near


def linked(a: np.ndarray, b: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of rows with a cosine of at least ``least``, in portions of bounded size.

    With ``same``, ``b`` is ``a`` and each pair comes once. Single precision settles all pairs but those close to the limit,
    which are computed again in double precision.
    """
    small_a, small_b = a.astype(np.float32), b.astype(np.float32).T
    doubt = 4 * (a.shape[1] + 4) * float(np.finfo(np.float32).eps)
    for start in range(0, len(a), STRIP):
        first = start if same else 0
        cosine = small_a[start : start + STRIP] @ small_b[:, first:]
        row, column = np.nonzero(cosine >= least - doubt)
        unsure = cosine[row, column] < least + doubt
        row, column = row + start, column + first
        keep = np.ones(len(row), bool)
        keep[unsure] = (a[row[unsure]] * b[column[unsure]]).sum(axis=1) >= least - 1e-15
        if same:
            keep &= row < column
        yield row[keep], column[keep]


def join_groups(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a`` and ``b``, pair by pair; a group's label is its smallest place."""
    while True:
        left, right = label[a], label[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(label, np.maximum(left, right), np.minimum(left, right))
        while True:
            further = label[label]
            if (further == label).all():
                break
            label[:] = further


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, cell: int = CELL) -> DataFrame:
    """Groups of vectors connected by links of a cosine of at least ``least``.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns one row for each distinct ``vec_id``: ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest ``vec_id`` connected, itself included) and ``kept`` (true for that one).
    A vector that is null or zero, or holds a null or non-finite component, has no links. A shorter vector is compared as
    if filled with zeros. Of different rows that share an id, one counts, picked by a hash; a null id has no row.

    1. Equal vectors become one class, so a group of copies costs no more than one of them. Classes are found by digests;
       the vectors themselves aren't shuffled unless many have copies.
    2. Pivots from a bounded sample partition the classes into cells; each class also visits the cells that the triangle
       inequality leaves open. The sample only affects speed: every pair within reach meets in some cell.
    3. Cells are joined independently. A large cell is cut into blocks, whose pairs are tasks of their own. A task returns
       the number of each class's links and ties it to one other class of its group, never all pairs.
    """
    directed = F.exists("embedding", lambda x: x != 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    digest = F.when(directed, F.struct(F.xxhash64("embedding").alias("d1"), F.xxhash64(F.lit(1), "embedding").alias("d2")))
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null").withColumn("digest", digest)
    rows = vectors.groupBy("vec_id").agg(F.min("digest").alias("digest"), F.max("digest").alias("last"))
    sizes = rows.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("size"))
    rows = materialised(rows.join(sizes, "digest", "left"))
    repeated = rows.where("size > 1 or digest <> last").select("vec_id", F.col("digest").alias("own"), "class_id", "size")
    classes = vectors.where("digest is not null").join(repeated, "vec_id", "left")
    classes = classes.where("class_id is null or (class_id = vec_id and digest = own)")
    classes = classes.select(F.col("vec_id").alias("class_id"), F.coalesce("size", F.lit(1)).alias("size"), "embedding")

    count, width = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    wanted = min(PIVOTS, -(-count // cell))
    sample = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(max(1, wanted)).select("embedding").toArrow()
    pivots, _ = directions(sample.column("embedding").combine_chunks(), width or 1) if count else (np.eye(1), None)
    reach = float(np.sqrt(max(0.0, 2 - 2 * least)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
        for batch in batches:
            units, usable = directions(batch.column("embedding"), pivots.shape[1])
            own, nearest, _ = reachable(units[usable], pivots, None, reach)
            members += np.bincount(own, minlength=len(pivots))
            np.maximum.at(radius, own, nearest)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(pivots), dtype=np.int32), "members": members, "radius": radius})

    measured = classes.select("embedding").mapInArrow(measure, "cell int, members long, radius double")
    measured = measured.groupBy("cell").agg(F.sum("members").alias("members"), F.max("radius").alias("radius")).orderBy("cell").toPandas()
    radius = np.where(measured["members"] > 0, measured["radius"], -np.inf)
    blocks = np.maximum(1, -(-measured["members"].to_numpy() // (2 * cell)))
    first = np.concatenate([[0], np.cumsum(blocks)])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                units, usable = directions(part.column("embedding"), pivots.shape[1])
                own, _, near = reachable(units, pivots, radius, reach)
                ids = part.column("class_id").to_numpy()
                block = first[own] + (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks[own]
                near[np.arange(len(ids)), own] = True
                row, other = np.nonzero(np.repeat(near, blocks, axis=1) & usable[:, None])
                low, high = np.minimum(block[row], other), np.maximum(block[row], other)
                columns = [part.column(x).take(pa.array(row)) for x in ("class_id", "size", "embedding")]
                yield pa.RecordBatch.from_arrays([*map(pa.array, (low, high, block[row])), *columns], names=list(placed))

    placed = {"low": "long", "high": "long", "block": "long", "class_id": "long", "size": "long", "embedding": classes.schema["embedding"].dataType.simpleString()}

    def compare(group: pa.Table) -> pa.Table:
        _, once = np.unique(group.column("class_id").to_numpy(), return_index=True)  # repeated rows
        group = group.take(pa.array(once))
        ids, size = group.column("class_id").to_numpy(), group.column("size").to_numpy()
        units, _ = directions(group.column("embedding").combine_chunks())
        same = group.column("low")[0].as_py() == group.column("high")[0].as_py()
        left = group.column("block").to_numpy() == group.column("low").to_numpy()
        order = np.argsort(~left, kind="stable")
        ids, size, units, split = ids[order], size[order], units[order], int(left.sum())
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for a, b in linked(units[:split], units[:split] if same else units[split:], least, same):
            b = b if same else b + split
            links += np.bincount(a, size[b], len(ids)).astype(np.int64) + np.bincount(b, size[a], len(ids)).astype(np.int64)
            join_groups(label, a, b)
        hit = links > 0
        return pa.table({"a": ids[hit], "b": ids[label[hit]], "links": links[hit]})

    visits = classes.mapInArrow(visit, ", ".join(f"{name} {kind}" for name, kind in placed.items()))
    found = materialised(visits.groupBy("low", "high").applyInArrow(compare, "a long, b long, links long"))
    groups = connected_components(found.select("a", "b")).select(F.col("node").alias("class_id"), "component")
    links = found.groupBy(F.col("a").alias("class_id")).agg(F.sum("links").alias("links"))
    out = rows.join(links, "class_id", "left").join(groups, "class_id", "left")
    component = F.coalesce("component", "class_id", "vec_id")
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("size", F.lit(1)) - 1
    return out.select("vec_id", n_links.cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
