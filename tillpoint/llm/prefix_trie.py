"""The trie of shared conversation beginnings, without shuffling what only one conversation has.

Every conversation contributes the digests of its prefixes. A count-min sketch estimates how many
conversations share a prefix, and never too few: an estimate of one proves that the prefix, and all that
follows it, belongs to a single conversation. Such tails become nodes where they are. Only prefixes that may be
shared are grouped exactly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tillpoint.session import work_root

#: Rows of the sketch, and the most cells in a row; a cell takes one bit of memory in each task. A table with
#: more prefixes than that is screened less well, and more of it is grouped exactly.
SKETCH_ROWS, MOST_CELLS = 2, 1 << 27
_BITMAP = 32768  # bits of one of Spark's bitmaps


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent``, ``chars`` and ``last`` for every prefix of every
    conversation, the empty one included. ``node`` is a 128-bit digest of the prefix."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    starts = conversations.select("conv_id").union(turns.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        *[F.lit(0).cast("long").alias(c) for c in ("one", "two", "chars")])
    steps = starts.union(turns.select(
        "conv_id", F.lit(1), F.col("turn").cast("long"), role, F.xxhash64(role, text), F.xxhash64(text, role, F.lit(1)),
        F.length(text).cast("long")))
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "role", "one")
    steps = steps.withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    steps = steps.withColumn("node", F.struct(*[
        F.bit_xor(F.xxhash64("depth", c)).over(so_far).alias(c) for c in ("one", "two")]))
    return steps.select("conv_id", "depth", "node", F.lag("node").over(order).alias("parent"), "chars",
                        F.lead("depth").over(order).isNull().alias("last"))


def unshared(steps: DataFrame) -> Callable[[str], Column]:
    """A test, of a column of prefix digests, for those that a sketch of all ``steps`` proves to be unique."""
    cells = min(MOST_CELLS, max(_BITMAP, 1 << (4 * steps.count()).bit_length()))
    places = [F.pmod(f"node.{c}", F.lit(cells)) + row * cells for row, c in enumerate(("one", "two"))]
    counts = steps.select(F.explode(F.array(*places)).alias("cell")).groupBy("cell").count()
    single = counts.where("count = 1").groupBy(F.floor(F.col("cell") / _BITMAP).alias("at")).agg(
        F.bitmap_construct_agg(F.col("cell") % _BITMAP).alias("bits"))
    ones = np.zeros(-(-SKETCH_ROWS * cells // _BITMAP) * _BITMAP // 8, np.uint8)
    for part in single.collect():  # in all one bit for each cell
        at = part["at"] * _BITMAP // 8
        ones[at:at + _BITMAP // 8] = np.frombuffer(part["bits"], np.uint8)
    shared = steps.sparkSession.sparkContext.broadcast(ones)

    @arrow_udf("boolean")
    def proven(one: pa.Array, two: pa.Array) -> pa.Array:
        found = np.zeros(len(one), bool)
        for row, digest in enumerate((one, two)):
            cell = digest.fill_null(0).to_numpy(zero_copy_only=False) % cells + row * cells
            found |= (shared.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
        return pa.array(found & one.is_valid().to_numpy(zero_copy_only=False))

    return lambda node: proven(F.col(f"{node}.one"), F.col(f"{node}.two"))


def _sums(rows: DataFrame, key: str, **sums: str) -> DataFrame:
    return rows.groupBy(key).agg(*[F.sum(value).alias(name) for name, value in sums.items()])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and where each
    conversation ends.

    A node is a sequence of turns with which at least one conversation begins; the root is the empty one. It
    goes by the smallest such conversation and its depth. The first table has ``conv_id``, ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    below it, itself included) and ``saved_tokens``: the characters that need not be repeated when every turn
    below the node is stored once. The second one has ``conv_id``, and ``end_conv_id`` and ``end_depth`` of the
    node with its last turn.

    Turns are ordered by ``turn``, missing ones first, then by role and digest; a missing role or text counts as
    empty. ``conversations`` (``conv_id``) adds conversations that may have no turn.
    """
    work_root(turns.sparkSession)
    steps = prefixes(turns, turns if conversations is None else conversations).checkpoint()
    proven = unshared(steps)
    steps = steps.withColumn("own", proven("node")).withColumn("in_own", proven("parent")).checkpoint()
    alone, maybe = steps.where("own or in_own"), steps.where("not (own or in_own)")

    nodes = maybe.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.min(c).alias(c) for c in ("depth", "parent", "chars")]).checkpoint()
    entries = alone.where("not in_own")  # the first node of a tail
    children = nodes.select("parent").union(entries.select("parent")).groupBy("parent").agg(F.count("*").alias("n_children"))
    spared = (F.col("n_convs") - 1) * F.col("chars")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").select(
        "node", "conv_id", "depth", "parent", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        spared.alias("spared"), F.coalesce(F.sum(spared).over(above), F.lit(0)).alias("spared_above")).checkpoint()

    # every node counts for the smallest conversation that has it, and so for all nodes on that one's way
    shares = alone.where("last").select("conv_id", F.lit(1).alias("leaf"), F.lit(0).cast("long").alias("spared")).union(
        nodes.where("n_children = 0 or spared > 0").select("conv_id", (F.col("n_children") == 0).cast("int"), "spared"))
    shares = _sums(shares, "conv_id", leaf="leaf", spared="spared")
    below = _sums(maybe.select("conv_id", "node").join(shares, "conv_id"), "node", n_leaves="leaf", below="spared")

    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    grouped = nodes.join(below, "node").join(names, "parent", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", (F.col("below") - F.col("spared_above")).alias("saved_tokens"))
    single = [F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"),
              F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens")]
    inner = alone.where("in_own").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *single)
    first = entries.join(names, "parent", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), *single)

    own_ends = alone.where("last").select("conv_id", F.col("conv_id").alias("end_conv_id"), F.col("depth").alias("end_depth"))
    ends = maybe.where("last").select("conv_id", "node").join(
        nodes.select("node", F.col("conv_id").alias("end_conv_id"), F.col("depth").alias("end_depth")), "node").drop("node")
    return grouped.union(first).union(inner), own_ends.union(ends)
