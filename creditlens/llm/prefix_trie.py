"""Shared beginnings of conversations: the trie of all turn sequences, and what each subtree saves when it is stored once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.lineage import materialised

#: Turns that are sorted and compared at a time; only a single longer conversation exceeds it.
CHUNK_TURNS = 1 << 18

NODE = ["depth", "key1", "key2"]
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class RangeMinimum:
    """Sparse table of minima: level j holds the smallest of each 2**j neighbours."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels, half = [values], 1
        while 2 * half <= len(values):
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))
            half *= 2

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Smallest value from ``first`` to ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.zeros(len(first), self.levels[0].dtype)
        for j in np.unique(level):
            at = level == j
            out[at] = np.minimum(self.levels[j][first[at]], self.levels[j][last[at] + 1 - (1 << int(j))])
        return out

    def run(self, start: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """How many values in a row, from ``start`` on (``step`` 1) or before it (``step`` -1), are at least ``least``.

        A binary search for each start on its own: stretches of 2**j values are taken from the longest down.
        """
        length = np.zeros(len(start), np.int64)
        for j in reversed(range(len(self.levels))):
            first = start + length if step > 0 else start - length - (1 << j)
            inside = np.flatnonzero((first >= 0) & (first + (1 << j) <= len(self.levels[0])))
            fits = inside[self.levels[j][first[inside]] >= least[inside]]
            length[fits] += 1 << j
        return length


class Chunk:
    """Whole conversations in lexicographic order of their turns, and the interval of members of each distinct prefix.

    ``conversations`` has a row for each conversation, ``counts`` its number of turns; ``turns`` holds ``hash1``, ``hash2``
    and ``size`` of all turns in order.
    """

    def __init__(self, conversations: pa.Table, counts: np.ndarray, turns: pa.Table) -> None:
        hashes = np.stack([turns.column(x).to_numpy().view(np.uint64) for x in ("hash1", "hash2")], axis=1)
        start = np.cumsum(counts) - counts
        raw = hashes.astype(">u8").tobytes()
        texts = [raw[16 * at : 16 * (at + n)] for at, n in zip(start.tolist(), counts.tolist())]
        order = np.array(sorted(range(len(texts)), key=texts.__getitem__), np.int64)
        self.conversations, self.ids = conversations.take(pa.array(order)), conversations.column("conv_id").to_numpy()[order]
        self.counts = counts[order]
        self.first = np.cumsum(self.counts) - self.counts
        row = np.repeat(np.arange(len(order)), self.counts)
        place = np.arange(len(row)) - self.first[row]
        turn = start[order][row] + place
        self.hashes, self.place = hashes[turn], place
        self.bytes = np.concatenate([[0], np.cumsum(turns.column("size").to_numpy()[turn])])
        # The number of turns that each conversation shares with the one before.
        before = np.maximum(row - 1, 0)
        both = np.flatnonzero((row > 0) & (place < self.counts[before]))
        equal = np.zeros(len(row), bool)
        equal[both] = (self.hashes[both] == self.hashes[self.first[before[both]] + place[both]]).all(axis=1)
        shared = self.counts.copy()
        np.minimum.at(shared, row[~equal], place[~equal])
        self.common = RangeMinimum(shared[1:])
        # Every prefix of every conversation searches for both ends of its interval; the first member reports the node.
        size = self.counts + 1
        row = np.repeat(np.arange(len(order)), size)
        depth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        low, high = row - self.common.run(row, depth, -1), row + self.common.run(row, depth, 1)
        own, last = low == row, depth == self.counts[row]
        self.low, self.high, self.depth = low[own], high[own], depth[own]
        code = lambda low, depth: low * (int(self.counts.max(initial=0)) + 1) + depth
        #: The node at which each conversation ends.
        self.end = np.searchsorted(code(self.low, self.depth), code(low[last], depth[last]))

    def keys(self, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit names of the first ``depth`` turns of each node's members."""
        start, names = self.first[self.low], []
        for i, base in enumerate(_BASES):
            powers = np.multiply.accumulate(np.full(int(self.counts.max(initial=0)) + 1, base, np.uint64))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes[:, i] * powers[self.place])])
            names.append((total[start + depth] - total[start]).view(np.int64))
        return names[0], names[1]

    def text_bytes(self, row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Bytes of the first ``turns`` turns of conversations."""
        return self.bytes[self.first[row] + np.maximum(turns, 0)] - self.bytes[self.first[row]]


def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Turns, sorted by conversation, in chunks of whole conversations."""

    def chunk(rows: pa.Table) -> Chunk:
        ids, real = rows.column("conv_id").to_numpy(), rows.column("size").is_valid().to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
        return Chunk(rows.take(pa.array(starts)), np.add.reduceat(real.astype(np.int64), starts), rows.filter(pa.array(real)))

    held, count = [], 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        count += len(batch)
        last = batch.column("conv_id")[-1].as_py()
        if count >= CHUNK_TURNS and held[0].column("conv_id")[0].as_py() != last:
            rows = pa.Table.from_batches(held)
            cut = int(np.searchsorted(rows.column("conv_id").to_numpy(), last))  # the last conversation may go on
            yield chunk(rows.slice(0, cut))
            held, count = rows.slice(cut).to_batches(), len(rows) - cut
    if held:
        yield chunk(pa.Table.from_batches(held))


def count_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of each chunk with the number of members, the smallest one, and how many end there."""
    for found in read_chunks(batches):
        (key1, key2), (parent1, parent2) = found.keys(found.depth), found.keys(np.maximum(found.depth - 1, 0))
        yield pa.RecordBatch.from_pydict({
            "depth": found.depth, "key1": key1, "key2": key2, "parent1": parent1, "parent2": parent2,
            "conv_id": RangeMinimum(found.ids).minimum(found.low, found.high), "n_convs": found.high - found.low + 1,
            "n_ends": np.bincount(found.end, minlength=len(found.low))})


def add_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leaves and saved bytes that each chunk's members bring to the subtrees of their nodes, and where each conversation ends.

    Every node belongs to its smallest member. A member whose own nodes begin deeper than v shares its turns from v down to
    there, and their bytes are saved; the member to which v belongs saves nothing.
    """
    for found in read_chunks(batches):
        top = found.conversations.column("top").fill_null(-1).to_numpy()
        top = np.where(top < 0, found.counts + 1, top)
        rows = np.arange(len(found.ids))
        shared = found.text_bytes(rows, top - 1)
        sums = np.concatenate([[0], np.cumsum(shared)])
        leaves = np.concatenate([[0], np.cumsum(found.conversations.column("leaf").fill_null(False).to_numpy().astype(np.int64))])
        above = found.text_bytes(found.low, found.depth - 1)
        by_id = np.argsort(found.ids)
        smallest = by_id[np.searchsorted(found.ids, RangeMinimum(found.ids).minimum(found.low, found.high), sorter=by_id)]
        owner = top[smallest] <= found.depth
        saved = sums[found.high + 1] - sums[found.low] - (found.high - found.low + 1) * above - np.where(owner, shared[smallest] - above, 0)
        key1, key2 = found.keys(found.depth)
        yield pa.RecordBatch.from_pydict({
            "depth": found.depth, "key1": key1, "key2": key2, "ending": pa.nulls(len(key1), pa.int64()),
            "n_leaves": leaves[found.high + 1] - leaves[found.low], "saved": saved})
        end, none = found.end, pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_pydict({
            "depth": found.depth[end], "key1": key1[end], "key2": key2[end], "ending": found.ids, "n_leaves": none, "saved": none})


def hash_endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows come sorted by node and id, and only a hash state is held."""
    table = lambda rows: pa.RecordBatch.from_pydict(dict(zip([*NODE, "ends_sha256"], map(list, zip(*rows)))))
    node, state = None, None
    for batch in batches:
        if not len(batch):
            continue
        columns = [batch.column(x).to_numpy() for x in NODE]
        ids = batch.column("ending").to_pylist()
        change = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns], axis=0)) + 1
        out = []
        for start, stop in zip([0, *change.tolist()], [*change.tolist(), len(ids)]):
            text = ",".join(map(str, ids[start:stop])).encode()
            here = tuple(int(x[start]) for x in columns)
            if here == node:
                state.update(b"," + text)
                continue
            if node is not None:
                out.append((*node, state.hexdigest()))
            node, state = here, hashlib.sha256(text)
        if out:
            yield table(out)
    if node is not None:
        yield table([(*node, state.hexdigest())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: one row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation's turns are ordered by ``turn``, nulls first, and
    turns of the same number by a hash of role and text. A null role or text is empty. ``conversations`` may list further
    ``conv_id``, which have no turns. Rows with a null ``conv_id`` are left out; repeated rows are turns like any other.
    Without any conversation there is no node.

    Returns for each node ``conv_id`` (its smallest member: a conversation that starts with the node's turns), ``depth``,
    ``parent_conv_id`` (null at the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes of its subtree,
    itself included), ``saved_tokens`` (bytes of text that storing the subtree as a trie saves) and ``ends_sha256`` (of the
    comma-joined ids of the members that end there). ``conv_id`` and ``depth`` identify a node.

    Each task sorts its conversations and finds the members of every prefix as an interval, with range minima over the
    turns that neighbours share. Nodes of all tasks are then added up by a 128-bit name of their turns. Only hashes and
    lengths of turns are shuffled. A task holds 40 bytes for each turn of a chunk, or of one longer conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("hash1"), F.xxhash64(F.lit(1), text, role).alias("hash2"),
        F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    rows = materialised(rows.where("conv_id is not null").repartition("conv_id"))
    by_turn = ["conv_id", "turn", "hash1", "hash2"]
    node = ", ".join(f"{x} long" for x in NODE)

    nodes = rows.repartition("conv_id").sortWithinPartitions(*by_turn).mapInArrow(
        count_members, f"{node}, parent1 long, parent2 long, conv_id long, n_convs long, n_ends long")
    nodes = materialised(nodes.groupBy(*NODE, "parent1", "parent2").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends")))
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max(F.col("n_convs") == F.col("n_ends")).alias("leaf"))
    parts = rows.join(owners, "conv_id", "left").repartition("conv_id").sortWithinPartitions(*by_turn)
    parts = materialised(parts.mapInArrow(add_subtrees, f"{node}, ending long, n_leaves long, saved long"))
    endings = parts.where("ending is not null").select(*NODE, "ending").repartition(*NODE).sortWithinPartitions(*NODE, "ending")
    endings = endings.mapInArrow(hash_endings, f"{node}, ends_sha256 string")
    children = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"), F.col("parent2").alias("key2"), F.lit(1).cast("long").alias("n_children"))

    columns = nodes.drop("n_ends")
    for part in (parts.where("ending is null").drop("ending"), endings, children):
        columns = columns.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    whole = materialised(columns.groupBy(*NODE).agg(
        *[F.max(x).alias(x) for x in ("parent1", "parent2", "conv_id", "n_convs", "ends_sha256")], total("n_children"), total("n_leaves"), total("saved")))

    # A parent with more than this many children is looked up by broadcast: there are fewer than 100,000 of them.
    many = max(1000, whole.count() // 100_000)
    parents = whole.select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("parent1"), F.col("key2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    at, few = ["depth", "parent1", "parent2"], F.col("n_children") <= many
    found = whole.join(F.broadcast(parents.where(~few).drop("n_children")), at, "left")
    rest = found.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(few & (F.col("n_children") > 0)).drop("n_children"), at, "left")
    return found.where("parent_conv_id is not null").unionByName(rest).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
