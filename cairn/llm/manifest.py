"""Merkle trees over the rows of a table: one root for the whole, and a proof of membership for each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import stored
from cairn.operators.relational import with_position

#: What every node of a level has: its tree, its place there, the number of leaves of the tree, and its digest.
NODE = ["tree", "place", "leaves", "node"]


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in lower-case hex; each counts as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings of its ``path`` lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(
        F.concat(hex_text(level["before"]), node, hex_text(level["after"])), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(
        hex_text(level["before"]), hex_text(level["after"]))), ""), 256)


def with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Nodes of one level with the digests that stand ``before`` and ``after`` them in their run."""
    place, slot = F.col("place"), F.col("place") % fanout
    found = []
    for shift in range(1, fanout):
        at = place.bitwiseXOR(F.lit(1)) if fanout == 2 else place - slot + (slot + shift) % fanout
        found.append(f"sibling{shift}")
        others = nodes.select("tree", place.alias("at"), F.struct("place", "node").alias(found[-1]))
        nodes = nodes.withColumn("at", at.cast("bigint")).join(others, ["tree", "at"], "left").drop("at")
    siblings = F.array_sort(F.array_compact(F.array(*found)))

    def joined(side: Column) -> Column:
        return F.unhex(F.array_join(F.transform(side, lambda s: s["node"]), ""))

    return nodes.withColumns({
        "before": joined(F.filter(siblings, lambda s: s["place"] < place)),
        "after": joined(F.filter(siblings, lambda s: s["place"] > place))}).drop(*found)


def climbed(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Levels of all trees with their siblings, from the leaves up, and the one top node of each tree.

    Every level is written once. The first node of each run emits the parent, so a level costs one
    join of equal keys and no grouping.
    """
    levels, width = [], 1
    largest = nodes.agg(F.max("leaves")).first()[0] or 0
    tops = nodes.where(F.col("leaves") == 1).select(NODE)
    while width < largest:
        levels.append(stored(with_siblings(nodes.where(F.col("leaves") > width), fanout), "tree-level"))
        width *= fanout
        nodes = levels[-1].where(F.col("place") % fanout == 0).select(
            "tree", F.floor(F.col("place") / fanout).alias("place"), "leaves",
            F.sha2(F.concat("node", hex_text(F.col("after"))), 256).alias("node"))
        tops = tops.union(nodes.where(F.col("leaves") <= width))
    return levels, tops


def descended(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Leaves with what ``tops`` says of their tree, and its ``path`` begun with their own siblings."""
    told = [c for c in tops.columns if c not in ("tree", "leaves", "path")]
    above = None
    for depth in reversed(range(len(levels))):
        ended = tops.where((F.col("leaves") > fanout**depth) & (F.col("leaves") <= fanout**(depth + 1))).select(
            "tree", F.lit(0).cast("bigint").alias("up"), F.col("path").alias("higher"), *told)
        above = ended if above is None else above.select("tree", F.col("place").alias("up"), F.col("path").alias("higher"), *told).union(ended)
        below = levels[depth].withColumn("up", F.floor(F.col("place") / fanout)).join(above, ["tree", "up"])
        above = below.withColumn("path", F.concat(F.array(F.struct("before", "after")), "higher"))
    alone = leaves.where(F.col("leaves") == 1).join(tops.drop("leaves"), "tree")
    columns = ["row", "path", *told]
    return alone.select(columns) if above is None else above.select(columns).union(alone.select(columns))


def membership_proofs(rows: DataFrame, group: str = "lang", order: str = "doc_id", fanout: int = 2) -> DataFrame:
    """``rows``, whose column ``leaf`` holds their digests, with proofs that they belong to the whole.

    The leaves of each ``group`` form a tree in ascending ``order``: while several nodes remain, every
    ``fanout`` consecutive ones become the digest of their joined hex text. The tops of these trees, by
    group, form the last tree in the same way. Adds ``subroot`` (the top of the row's group), ``root``
    (the top of all) and ``path``: for each level the joined digests ``before`` and ``after`` the row's
    node, as ``folded_root`` takes them. These three replace columns of the same name.

    Null groups and null order values come first; rows that tie are ordered by leaf, so equal rows have
    equal leaves side by side. An empty table gives an empty result. Rows must have a leaf.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    placed = with_position(
        rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col("leaf").alias("node"), F.struct(*kept).alias("row")),
        [F.col("group"), F.col("order"), F.col("node")])
    sizes = placed.groupBy("group").agg(F.min("position").alias("tree"), F.count("*").alias("leaves"))
    placed = placed.join(sizes.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    leaves = stored(placed.select("tree", (F.col("position") - F.col("tree")).alias("place"), "leaves", "node", "row"), "leaves")
    levels, tops = climbed(leaves, fanout)

    tops = stored(tops.select("tree", "leaves", "node"), "subroots")
    count = tops.count()
    last = with_position(tops.select("tree", "leaves", "node"), [F.col("tree")]).select(
        F.lit(0).cast("bigint").alias("tree"), (F.col("position") - 1).alias("place"), F.lit(count).cast("bigint").alias("leaves"),
        "node", F.struct("tree", "leaves", F.col("node").alias("subroot")).alias("row"))
    higher, root = climbed(last, fanout)
    root = root.select("tree", "leaves", F.col("node").alias("root"), F.expr("cast(array() as array<struct<before:binary,after:binary>>)").alias("path"))
    subroots = stored(descended(last, higher, root, fanout).select("row.*", "root", "path"), "subroot-paths")
    return descended(leaves, levels, subroots, fanout).select("row.*", "subroot", "root", "path")
