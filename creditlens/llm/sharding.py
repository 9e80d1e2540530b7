"""Assignment of documents to the shards of a weighted storage tree."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.numbering import number_within_key

#: A tree level: name -> (weight, number of the shard or the next level down).
Tree = Mapping[str, tuple[float, "int | Tree"]]

#: Two regions of two racks with two shards each, all of one weight.
EIGHT_SHARDS: Tree = {
    f"region-{r}": (4.0, {f"rack-{r}{k}": (2.0, {f"shard-{r}{k}{s}": (1.0, 4 * r + 2 * k + s) for s in (0, 1)}) for k in (0, 1)})
    for r in (0, 1)
}


def with_new_region(tree: Tree, name: str, weight: float, shard: int) -> Tree:
    """The tree with one more region that holds a single new shard; every row that moves goes there."""
    return {**tree, name: (weight, {f"{name}-rack": (weight, {f"{name}-shard": (weight, shard)})})}


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard of a key, drawn level by level from the top of the tree.

    At each level every child draws ``-ln(u) / weight`` with ``u`` hashed from the key and the child's name, and the
    smallest draw wins: a child is chosen in proportion to its weight. Other children's draws do not change when a
    child's weight does, so rows move only into a subtree that gained weight or out of one that lost it.
    """
    names = sorted(tree)
    if any(tree[name][0] <= 0 for name in names):
        raise ValueError("weights must be positive")

    def draw(name: str) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return -F.ln(uniform) / F.lit(float(tree[name][0]))

    below = {name: tree[name][1] for name in names}
    shard = {name: F.lit(x) if isinstance(x, int) else shard_of(key, x) for name, x in below.items()}
    if len(names) == 1:
        return shard[names[0]]
    winner = F.least(*[F.struct(draw(name).alias("draw"), F.lit(i).alias("child")) for i, name in enumerate(names)])["child"]
    chosen = F.when(winner == 0, shard[names[0]])
    for i, name in enumerate(names[1:], 1):
        chosen = chosen.when(winner == i, shard[name])
    return chosen


def shard_documents(documents: DataFrame, tree: Tree = EIGHT_SHARDS, grown: Tree | None = None) -> DataFrame:
    """Shard and gapless slot of every document, from its ``doc_id`` alone.

    Adds ``shard``, ``slot`` and ``grown_shard``, the shard under the tree ``grown`` (by default one with another region
    for one more shard). Columns of those names in the input are replaced. Rows with a null or repeated ``doc_id`` are
    kept: equal ids, null included, share a shard and have slots of their own.
    """
    if grown is None:
        grown = with_new_region(tree, "region-new", 1.0, 8)
    key = F.col("doc_id")
    placed = documents.drop("slot").withColumn("shard", shard_of(key, tree)).withColumn("grown_shard", shard_of(key, grown))
    return number_within_key(placed, "shard", ["doc_id"], "slot")
