"""A Merkle tree over the rows of a table, so that any row can be proven to be part of it.

The rows of each group (a language, say) are the leaves of one tree; the
groups' roots are the leaves of a tree above them. Each level is one Spark
join: every node asks for its siblings by their computed index, and the first
node of a run emits the parent. A level has half the rows of the one below, so
all levels together cost about as much as two passes over the leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillage.llm.places import group_key, numbered
from sillage.llm.storage import as_document, saved

BROADCAST_TREES = 50_000  # trees whose roots are sent to every executor at most (some 20 MB)


def digest(data: Column) -> Column:
    """SHA-256 of binary digests put together as lower-case hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(data)), 256))


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row: each value as its UTF-8 byte count, a colon and its text, null as a hyphen."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    return numbered(leaves, "tree", order).withColumnsRenamed({"before": "index", "total": "width"})


def levels(nodes: DataFrame, arity: int = 2) -> list[DataFrame]:
    """All levels from the leaves up to one root per tree, each node with ``others``.

    These are the digests of the other nodes of its run of ``arity``, put
    together in order. A root stays as it is on the levels of taller trees.
    """
    slot, found = F.col("index") % arity, []
    widest = nodes.agg(F.max("width")).first()[0] or 1
    while True:
        if widest == 1:
            return [*found, saved(nodes.withColumn("others", F.lit(b"")), "tree_level")]
        joined, before, after = nodes, [], []
        for offset in range(1, arity):
            wanted = F.col("index").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("index") - slot + (slot + offset) % arity
            other = nodes.select(F.col("tree").alias("t"), F.col("index").alias("i"), F.col("digest").alias(f"other{offset}"))
            joined = joined.join(other, (F.col("tree") == F.col("t")) & (wanted == F.col("i")), "left").drop("t", "i")
            wraps, there = slot + offset >= arity, F.coalesce(f"other{offset}", F.lit(b""))
            before.append(F.when(wraps, there).otherwise(F.lit(b"")))
            after.append(F.when(wraps, F.lit(b"")).otherwise(there))
        found.append(saved(joined.select(*nodes.columns, F.concat(*before, *after).alias("others")), "tree_level"))
        parent = F.when(F.col("width") == 1, F.col("digest")).otherwise(digest(F.concat("digest", "others")))
        nodes = found[-1].where(slot == 0).select(
            "tree", F.floor(F.col("index") / arity).alias("index"), F.ceil(F.col("width") / arity).alias("width"), parent.alias("digest"))
        widest = -(-widest // arity)


def proven(found: list[DataFrame], arity: int = 2) -> DataFrame:
    """The leaves with ``proof``: the siblings on the way to the root, level by level, put together."""
    paths = found[-1].withColumn("proof", F.lit(b""))
    for level in found[-2::-1]:
        above = paths.select(F.col("tree").alias("t"), F.col("index").alias("i"), F.col("proof").alias("rest"))
        paths = (level.join(above, (F.col("tree") == F.col("t")) & (F.floor(F.col("index") / arity) == F.col("i")))
                 .withColumn("proof", F.concat("others", "rest")).drop("t", "i", "rest"))
    return paths.drop("others")


def folded(leaf: Column, index: Column, width: Column, proof: Column, arity: int = 2) -> Column:
    """The root that a leaf at ``index`` of ``width`` leads to with the siblings in ``proof``."""
    start = F.struct(leaf.alias("digest"), index.alias("index"), width.alias("width"), F.lit(1).alias("at"))

    def up(node, _):
        slot = (node["index"] % arity).cast("int")
        others = (F.least(F.lit(arity).cast("long"), node["width"] - node["index"] + slot) - 1).cast("int")
        run = F.concat(F.substring(proof, node["at"], slot * 32), node["digest"],
                       F.substring(proof, node["at"] + slot * 32, (others - slot) * 32))
        return F.when(node["width"] == 1, node).otherwise(F.struct(
            digest(run).alias("digest"), F.floor(node["index"] / arity).alias("index"),
            F.ceil(node["width"] / arity).alias("width"), (node["at"] + others * 32).alias("at")))
    # A tree has at most as many levels as the width has binary digits.
    return F.aggregate(F.sequence(F.lit(1), F.length(F.bin(width))), start, up, lambda node: node["digest"])


def manifest(rows: DataFrame, columns: list[str], tree: str, order: str, arity: int = 2,
             leave_out: tuple[str, ...] = ()) -> DataFrame:
    """Every row's leaf digest and the proof that it is part of the table.

    Leaves are digests of ``columns``; those with the same ``tree`` value form
    a tree in ascending ``order`` (null first, ties by digest), and the trees'
    roots form the upper tree, ordered by their value as text (null first).
    While several nodes remain, each run of ``arity`` becomes the digest of
    its hex digests, the last run too if it is shorter. Repeated rows are
    leaves of their own. An empty table gives no rows. Returns ``document``
    (the row without ``leave_out``), ``leaf``, ``index``, ``width``, ``proof``
    and ``subroot`` of its tree, ``tree_index``, ``trees``, ``tree_proof`` and
    ``root`` above; digests and proofs are binary.
    """
    leaves = rows.select(as_document(rows, leave_out), row_digest([rows[f"`{c}`"] for c in columns]).alias("digest"),
                         group_key(rows[f"`{tree}`"]).alias("tree"), rows[f"`{order}`"].alias("order"))
    within = levels(_placed(leaves, ["order", "digest"]).drop("order"), arity)
    above = levels(_placed(within[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]), arity)
    top = above[-1].select(F.col("digest").alias("root"))
    trees = proven(above, arity).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), F.col("index").alias("tree_index"),
        F.col("width").alias("trees"), F.col("proof").alias("tree_proof")).crossJoin(F.broadcast(top))
    trees = saved(trees, "trees")
    few = trees.count() <= BROADCAST_TREES
    return (proven(within, arity).withColumnRenamed("digest", "leaf")
            .join(F.broadcast(trees) if few else trees, "tree").drop("tree"))
