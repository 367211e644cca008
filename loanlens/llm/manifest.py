"""Hash-tree manifest of a dataset: proves that a row belongs to it, unchanged.

Each row's digest is a leaf. The leaves of one group, in the order of their keys, form a binary hash
tree; the groups' roots form another one, whose root stands for the whole dataset. Trees are
stored as aligned blocks of up to 1,024 leaves, in van Emde Boas order: a subtree is split at half its
height, and the top half comes first, followed by the bottom subtrees, each laid out in the same way.
A path from leaf to root thus stays within few stretches of memory at any block size. The roots of the
blocks are the leaves of the next tier, which is stored likewise, until a tree has a single node.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from loanlens.llm.batches import ship_package
from loanlens.session import fresh_folder

# A block has up to 2**HEIGHT leaves by default.
HEIGHT = 10
DIGEST = 32
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row, as hex text. Each value is written with its length in bytes, so no two rows read alike."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def parent(children: str) -> str:
    return sha256(children.encode()).hexdigest()


@cache
def layout(levels: int) -> np.ndarray:
    """Where each node of a complete binary tree is stored; nodes count from the root, level by level."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    top, bottom = layout(upper), layout(levels - upper)
    places = [top]
    for depth in range(levels - upper):
        # Level ``depth`` of every bottom subtree, one subtree after another.
        level = bottom[2**depth - 1:2**(depth + 1) - 1]
        subtrees = len(top) + np.arange(2**upper) * len(bottom)
        places.append((subtrees[:, None] + level).ravel())
    return np.concatenate(places)


def grow(leaves: list[str], height: int) -> bytes:
    """A block's nodes in stored order, from the hex digests of its leaves; missing nodes are zeros."""
    nodes = np.zeros((2**(height + 1) - 1, DIGEST), np.uint8)
    level = leaves
    for depth in range(height, -1, -1):
        places = layout(height + 1)[2**depth - 1:][:len(level)]
        nodes[places] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, DIGEST)
        level = [parent("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return nodes.tobytes()


def leaf_paths(nodes: bytes, leaves: int, above: str) -> list[str]:
    """Per leaf of a block, its path to the root: one step per level, then the steps ``above`` the block.

    A step is ``<`` or ``>`` and the hex digest of the sibling at that side, or ``-`` without one.
    """
    height = (len(nodes) // DIGEST).bit_length() - 1
    text, paths = nodes.hex(), [above]
    for depth in range(1, height + 1):
        count = -(-leaves // 2**(height - depth))
        places = layout(height + 1)[2**depth - 1:].tolist()
        steps = []
        for i in range(count):
            at = 2 * DIGEST * places[i ^ 1] if i ^ 1 < count else None
            steps.append("-" if at is None else "><"[i & 1] + text[at:at + 2 * DIGEST])
        paths = [step + paths[i >> 1] for i, step in enumerate(steps)]
    return paths


@F.pandas_udf(StringType())
def folded_root(leaves: pd.Series, paths: pd.Series) -> pd.Series:
    """The root that each leaf's digest leads to along its path."""
    found = []
    for digest, path in zip(leaves, paths):
        for side, other in re.findall("([<>-])([0-9a-f]*)", path):
            digest = parent(other + digest if side == "<" else digest + other)
        found.append(digest)
    return pd.Series(found, dtype=object)


def numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` with their ``position`` in the order of key and digest within their tree, and the tree's ``size``.

    The order is cut into ranges, each sorted by its own task, so one tree may hold any share of the rows.
    """
    order = ["tree", "key", "digest"]
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}).write.parquet(folder)
    rows = leaves.sparkSession.read.parquet(folder)
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("row").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), F.sum("n").over(tree).alias("size"),
                         (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    same = rows["tree"].eqNullSafe(starts["_tree"]) & (rows["part"] == starts["_part"])
    return rows.join(starts, same).withColumn("position", F.col("row") + F.col("shift")).drop(
        "_tree", "_part", "part", "row", "shift")


def _grown(nodes: pa.Table, height: int) -> pa.Table:
    """One row with the block that grows from the nodes of one group."""
    nodes = nodes.sort_by("position")
    stored = grow(nodes["digest"].to_pylist(), min(height, (nodes["size"][0].as_py() - 1).bit_length()))
    return nodes.slice(0, 1).select(["tree", "block", "size"]).append_column(
        "leaves", pa.array([len(nodes)], pa.int32())).append_column("nodes", pa.array([stored], pa.binary()))


def _led(nodes: pa.Table, block: pa.Table, height: int) -> pa.Table:
    """The nodes of one block with their paths."""
    held = block.to_pylist()[0]
    paths = pa.array(leaf_paths(held["nodes"], held["leaves"], held["above"]), pa.string())
    own = nodes["position"].to_numpy() & (2**height - 1)
    return nodes.drop_columns(["block"]).append_column("path", paths.take(pa.array(own)))


class Forest:
    """Hash trees over ``leaves``: tree, key, digest (hex text) and any further columns.

    Blocks of up to 2**``height`` leaves are written under ``folder``, one table per tier, and serve any
    later question for a path.
    """

    def __init__(self, leaves: DataFrame, folder: str, height: int):
        self.height, self.spark = height, leaves.sparkSession
        ship_package(self.spark)
        self.tiers, self.blocks = [numbered(leaves, f"{folder}/leaves")], []
        largest = self.tiers[0].agg(F.max("size")).first()[0] or 1
        for tier in range(math.ceil((largest - 1).bit_length() / height)):
            self._split(self.tiers[-1]).applyInArrow(lambda nodes: _grown(nodes, height), self._schema()).write.parquet(f"{folder}/blocks-{tier}")
            self.blocks.append(self.spark.read.parquet(f"{folder}/blocks-{tier}"))
            self.tiers.append(self.blocks[-1].select(
                "tree", F.col("block").alias("position"), F.ceil(F.col("size") / 2**height).alias("size"),
                F.lower(F.hex(F.substring("nodes", 1, DIGEST))).alias("digest")))

    def _split(self, nodes: DataFrame):
        return nodes.where("size > 1").withColumn("block", F.shiftright("position", self.height)).groupBy("tree", "block")

    def _schema(self) -> StructType:
        tree = self.tiers[0].schema["tree"]
        return StructType([tree]).add("block", "long").add("size", "long").add("leaves", "integer").add("nodes", "binary")

    def roots(self) -> DataFrame:
        """(tree, root) of every tree."""
        tops = [t.where("size = 1").select("tree", F.col("digest").alias("root")) for t in self.tiers]
        found = tops[0]
        for top in tops[1:]:
            found = found.union(top)
        return found

    def paths(self, above: DataFrame) -> DataFrame:
        """The leaves with their ``path``; ``above`` (tree, above) holds the steps that follow each tree's root."""
        above = above.withColumnRenamed("tree", "_tree")
        found = None
        for tier in range(len(self.tiers) - 1, -1, -1):
            nodes = self.tiers[tier]
            tops = nodes.where("size = 1").join(above, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
            tops = tops.withColumnRenamed("above", "path")
            if found is None:
                found = tops
                continue
            upper = found.select(F.col("tree").alias("_tree"), F.col("position").alias("_block"), F.col("path").alias("above"))
            blocks = self.blocks[tier].join(upper, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block")))
            blocks = blocks.select("tree", "block", "leaves", "nodes", "above").groupBy("tree", "block")
            schema = StructType([*nodes.schema, *StructType().add("path", StringType())])
            height = self.height
            found = self._split(nodes).cogroup(blocks).applyInArrow(
                lambda own, block: _led(own, block, height), schema).unionByName(tops)
        return found


def prove_rows(docs: DataFrame, received: str | None = None, height: int = HEIGHT) -> DataFrame:
    """Per document: doc_id, leaf, subroot (of its language), root (of all) and path, its proof of membership.

    ``docs`` has doc_id, source, lang, n_chars and text. ``received`` names a struct column with the
    same fields: a copy of the row as it came from elsewhere. Then ``folded_root`` is the root that the
    copy leads to along the path, and ``verified`` whether that is the root. Rows without a language are
    a tree of their own; those without an id come first in their tree. Rows that share an id are ordered by digest.
    """
    folder = fresh_folder(docs.sparkSession, "manifest")
    digests = {"digest": row_digest([F.col(c) for c in COLUMNS])}
    if received:
        digests["copy"] = row_digest([F.col(f"{received}.{c}") for c in COLUMNS])
    docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), *[d.alias(n) for n, d in digests.items()]
                ).write.parquet(f"{folder}/rows")
    groups = Forest(docs.sparkSession.read.parquet(f"{folder}/rows"), f"{folder}/groups", height)
    subroots = groups.roots().select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))
    whole = Forest(subroots, f"{folder}/whole", height)
    top = whole.roots().first()
    above = whole.paths(docs.sparkSession.createDataFrame([(0, "")], "tree int, above string")).select(
        F.col("key").alias("lang"), F.col("digest").alias("subroot"), F.col("path").alias("above"))
    rows = groups.paths(above.select(F.col("lang").alias("tree"), "above"))
    rows = rows.join(above.drop("above"), F.col("tree").eqNullSafe(F.col("lang"))).withColumn(
        "root", F.lit(top["root"] if top else None).cast("string"))
    proved = rows.select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "path",
                         *(["copy"] if received else []))
    if not received:
        return proved
    return proved.withColumn("folded_root", folded_root("copy", "path")).withColumn(
        "verified", F.col("folded_root") == F.col("root")).drop("copy")


def proof_digest(path: Column) -> Column:
    """SHA-256 of the siblings' digests along a path."""
    return F.sha2(F.translate(path, "<>-", ""), 256)
