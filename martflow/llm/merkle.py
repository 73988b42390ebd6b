"""A Merkle manifest: digests that prove which rows a dataset held, row by row.

Every row is a leaf. The leaves of a group (such as a source) form a tree in the
order of their ids, and the roots of the groups form one more tree above.
Runs of consecutive nodes become their parent. All levels of some thousand
leaves are built in one set of window partitions: a node stands on the row of
its first leaf, so that its siblings are a fixed number of rows before and
after it, and the first child of a run holds the parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.ranking import with_global_position

#: Levels built between two shuffles; a window partition holds at most FANOUT ** DEPTH rows.
FANOUT, DEPTH = 3, 7
PATH = "array<struct<left:string,right:string>>"
PARTS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """The lower-case hex SHA-256 of the parts' joined text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value's size in bytes, a colon and the value; a dash for NULL."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return digest(*(F.coalesce(text, F.lit("-")) for text in sized))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to, given the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, level: digest(level["left"], node, level["right"]))


def proof_digest(path: Column) -> Column:
    """The digest of all siblings on a path, in their order."""
    siblings = F.transform(path, lambda level: F.concat(level["left"], level["right"]))
    return digest(F.array_join(siblings, ""))


def climbed(nodes: DataFrame, fanout: int, depth: int) -> DataFrame:
    """Build ``depth`` levels over nodes (tree, at, size, node) numbered from 0 in each tree.

    Adds ``chunk``, the number of the node reached, ``top``, its digest, and
    ``path``, the siblings on the way there. A tree of one node grows no further.
    """
    width = fanout**depth
    rows = nodes.withColumn("chunk", F.floor(F.col("at") / width))
    ordered = Window.partitionBy("tree", "chunk").orderBy("at")
    for level in range(depth):
        step = fanout**level
        slot = F.floor(F.col("at") / step) % fanout
        before = [F.when(slot >= d, F.lag("node", d * step).over(ordered)) for d in range(fanout - 1, 0, -1)]
        after = [F.when(slot + d < fanout, F.lead("node", d * step).over(ordered)) for d in range(1, fanout)]
        rows = rows.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})
        several = F.col("size") > step
        parent = F.when(several, digest(F.col("node"), F.col("right"))).otherwise(F.col("node"))
        rows = rows.withColumns({
            f"level{level}": F.when(several & (F.col("at") % step == 0), F.struct("left", "right")),
            "node": F.when(F.col("at") % (step * fanout) == 0, parent),
        })
    # What stands on the first leaf of a node holds for all its leaves.
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    nearest = lambda name: F.last(name, ignorenulls=True).over(so_far)
    levels = [f"level{level}" for level in range(depth)]
    path = F.array_compact(F.array(*map(nearest, levels))) if levels else F.array().cast(PATH)
    return rows.withColumns({"path": path, "top": nearest("node")}).drop("left", "right", "node", *levels)


def next_nodes(rows: DataFrame, width: int) -> DataFrame:
    """The nodes reached by ``climbed``, as nodes of a smaller tree."""
    return rows.where(F.col("at") % width == 0).select(
        "tree", F.col("chunk").alias("at"), F.ceil(F.col("size") / width).alias("size"), F.col("top").alias("node")
    )


def rooted(nodes: DataFrame, largest: int, fanout: int, depth: int) -> DataFrame:
    """For nodes of trees of at most ``largest`` nodes: tree, at, path to the root, root."""
    levels = next(level for level in range(depth + 1) if level == depth or fanout**level >= largest)
    rows = climbed(nodes, fanout, levels)
    width = fanout**levels
    if largest <= width:
        return rows.select("tree", "at", "path", F.col("top").alias("root"))
    upper = rooted(next_nodes(rows, width).checkpoint(), -(-largest // width), fanout, depth)
    upper = upper.select("tree", F.col("at").alias("chunk"), F.col("path").alias("rest"), "root")
    return rows.join(upper, ["tree", "chunk"]).select("tree", "at", F.concat("path", "rest").alias("path"), "root")


def build_manifest(
    df: DataFrame,
    parts: Sequence[str] = PARTS,
    group_col: str = "source",
    id_col: str = "doc_id",
    carry: Sequence[str] = (),
    fanout: int = FANOUT,
    depth: int = DEPTH,
) -> DataFrame:
    """The leaf, its group's root, the dataset's root and the proof of every row.

    ``parts`` are the columns that a leaf covers. Returns one row per row of
    ``df``: ``doc_id``, ``leaf``, ``subroot``, ``root``, ``path`` (the siblings
    left and right of the row's node on every level) and the columns named in
    ``carry``. Groups ascend bytewise, NULL first; rows of one group by id, NULL
    first, then by leaf, so repeated rows are leaves of their own. A group of
    one row has its leaf as root. An empty table gives no rows.
    """
    leaves = df.select(
        F.col(group_col).alias("name"),
        F.col(id_col).alias("doc_id"),
        leaf_digest(*(F.col(part) for part in parts)).alias("leaf"),
        F.struct(F.lit(0).alias("_"), *carry).alias("carried"),
    )
    order = [F.col("name").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    placed = with_global_position(leaves, order).drop("position_total")
    # A group is known by the place of its first row, which also orders the groups.
    groups = placed.groupBy("name").agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size")).checkpoint()
    same = placed["name"].eqNullSafe(groups["name"])
    numbered = placed.join(groups, same).select(
        "tree", (F.col("position") - F.col("tree")).alias("at"), "size", F.col("leaf").alias("node"),
        "doc_id", "leaf", "carried",
    )
    rows = climbed(numbered, fanout, depth)
    width = fanout**depth
    largest, trees = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count(F.lit(1))).first()
    inner = rooted(next_nodes(rows, width).checkpoint(), -(-largest // width), fanout, depth).checkpoint()

    subroots = with_global_position(inner.where("at = 0").select("tree", "root"), [F.col("tree")])
    tops = subroots.select(
        F.lit(0).alias("tree"), F.col("position").alias("at"), F.col("position_total").alias("size"), F.col("root").alias("node")
    )
    outer = rooted(tops, trees, fanout, depth).select("at", F.col("path").alias("last"), F.col("root").alias("whole"))
    above = subroots.join(outer, F.col("position") == F.col("at")).select("tree", "last", "whole")
    upper = inner.join(above, "tree").select(
        "tree", F.col("at").alias("chunk"), F.concat("path", "last").alias("rest"), F.col("root").alias("subroot"), "whole"
    )
    return rows.join(upper, ["tree", "chunk"]).select(
        "doc_id", "leaf", "subroot", F.col("whole").alias("root"), F.concat("path", "rest").alias("path"),
        *(F.col(f"carried.{name}") for name in carry),
    )
