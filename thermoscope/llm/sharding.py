"""Place documents on shards by descending a tree of regions, racks and shards.

At each level every child draws a hash for the document's key, weighted by the shards below it,
and the largest draw wins. A child's draw depends on the key, the child and its own weight alone,
so a changed weight moves rows only into or out of that child's subtree. A new shard therefore
gets a region of its own: it takes rows from all others and none move between those.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.numbering import numbered

Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> Tree:
    """``shards`` equal shards, so many to a rack and so many racks to a region."""
    tree: Tree = defaultdict(lambda: defaultdict(dict))
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree[f"region{rack // racks}"][f"rack{rack}"][shard] = 1.0
    return {region: dict(below) for region, below in tree.items()}


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region, so that only this shard takes rows."""
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _draw(key: Column, name: str, weight: float) -> Column:
    """Exponential race: the child with the largest ln(u)/weight wins in proportion to its weight."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(1)) / F.lit(float(2**53 + 1))
    return F.log(u) / F.lit(weight)


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that the weighted draws lead to. A null key counts as a key of its own."""

    def descend(node: dict) -> Column:
        if len(node) == 1:
            (below,) = node.items()
            return descend(below[1]) if isinstance(below[1], dict) else F.lit(below[0]).cast("int")
        draws = {name: _draw(key, str(name), _weight(below)) for name, below in node.items() if _weight(below) > 0}
        best = F.greatest(*draws.values()) if len(draws) > 1 else next(iter(draws.values()))
        out = F.lit(None).cast("int")
        for name, draw in draws.items():
            here = descend(node[name]) if isinstance(node[name], dict) else F.lit(name).cast("int")
            out = F.when(draw == best, here).otherwise(out)
        return out

    return descend(tree)


def assign_shards(docs: DataFrame, tree: Tree, new_shard: int) -> DataFrame:
    """Shard, gapless slot in it, and the shard after ``new_shard`` joins, for every row of ``docs``.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, law, shard, slot, grown_shard.
    Rows with the same doc_id share a shard and get slots of their own; null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.col("doc_id")
    placed = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, with_shard(tree, new_shard)).alias("grown_shard"),
    ).checkpoint()
    return numbered(placed, "shard", "slot").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
