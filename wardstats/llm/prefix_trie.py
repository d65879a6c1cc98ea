"""The trie of conversations that begin alike, for reuse of computed prefixes.

A node stands for a distinct sequence of first turns; its members are the
conversations that begin with it.  Most turns lie in tails that no other
conversation shares.  A count-min sketch of prefix digests finds these: each
prefix adds to one cell in each of two rows, so a prefix with a cell of its own
is proved to occur once.  Turns after such a prefix are nodes of their own and
are emitted in place.  Only turns whose parent may be shared are grouped by
digest, which also settles false alarms.

Sums over subtrees need no walk through the tree.  Every node is counted by its
smallest member, which adds up its own nodes from the end; a node's total is
the sum over its members of what each holds from that depth on.

Turns are taken in the order of ``turn``, null first; turns with equal numbers
are ordered by content.  Null roles and texts are empty.  Rows without a
conversation id are left out.  Repeated rows are turns of their own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.stored import stored

# Cells in each of the two rows of the sketch.  At most this many are broadcast for each row.
CELLS = 1 << 19


class Trie(NamedTuple):
    """``nodes`` are named by their smallest member and depth; ``ends`` says where each conversation ends."""

    nodes: DataFrame  # conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    ends: DataFrame  # conv_id, depth, member


def number_turns(turns: DataFrame) -> DataFrame:
    """Add ``position``, the place of each turn in its conversation, from 1."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return turns.withColumn("position", F.row_number().over(order))


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation with a digest (``a``, ``b``) and that of its parent.

    A digest is the XOR of the hashes of its numbered turns, in 128 bits.
    """
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(*content).alias("x"), F.xxhash64(F.lit(1), *content).alias("y"),
        F.length(content[1]).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    numbered = hashed.select("*", F.row_number().over(order).alias("depth"), F.lead("x").over(order).isNull().alias("last"))
    upto = Window.partitionBy("conv_id").orderBy("depth")
    chained = numbered.select("conv_id", "depth", "chars", "last", *[
        F.bit_xor(F.xxhash64("depth", c)).over(upto.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
        for c, name in (("x", "a"), ("y", "b"))])
    return chained.select("*", F.lag("a").over(upto).alias("parent_a"), F.lag("b").over(upto).alias("parent_b"))


def _cell(row: int, a: str, b: str):
    return F.pmod(F.xxhash64(F.lit(row), a, b), F.lit(CELLS)) + row * CELLS


def _screen(prefixes: DataFrame) -> DataFrame:
    """Add ``shared``: false where the parent prefix is proved to occur once."""
    cells = prefixes.select(F.explode(F.array(*[_cell(row, "a", "b") for row in (0, 1)])).alias("cell"))
    crowded = stored(cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell"))
    found = prefixes
    for row in (0, 1):
        mine = crowded.where(F.col("cell").between(row * CELLS, (row + 1) * CELLS - 1))
        found = found.withColumn("__cell", _cell(row, "parent_a", "parent_b")).join(
            F.broadcast(mine.select(F.col("cell").alias("__cell"), F.lit(True).alias(f"crowded_{row}"))), "__cell", "left")
    # The first turn follows the root, which all conversations share.
    shared = (F.col("depth") == 1) | (F.col("crowded_0").isNotNull() & F.col("crowded_1").isNotNull())
    return found.select(*prefixes.columns, shared.alias("shared"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list more ``conv_id`` values, of conversations that
    have no turns; they are members of the root and end there.
    """
    screened = stored(_screen(stored(_prefixes(turns))))
    tails = screened.where("not shared")
    alone = tails.select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("long").alias("n_convs"),
        F.when(F.col("last"), 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"))

    asked = screened.where("shared").select("conv_id", "depth", "chars", "last", "a", "b")
    groups = asked.groupBy("a", "b").agg(F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n_convs"),
                                         F.count_if("last").alias("n_ends"))
    owns = F.col("conv_id") == F.col("least")
    met = asked.join(groups, ["a", "b"]).withColumn("own", owns.cast("long"))
    up = Window.partitionBy("conv_id").orderBy("depth")
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = down.rowsBetween(Window.unboundedPreceding, 0)
    # A neighbour that was not asked for belongs to this conversation alone.
    next_own = F.when(F.lead("depth").over(up) == F.col("depth") + 1, F.lead("own").over(up)).otherwise(1)
    parent = F.when(F.lag("depth").over(up) == F.col("depth") - 1, F.lag("least").over(up)).otherwise(F.col("conv_id"))
    childless = F.when(F.col("n_convs") == F.col("n_ends"), F.col("own")).otherwise(0)
    placed = stored(met.select(
        "a", "b", "conv_id", "depth", "least", "n_convs", "last", "own", parent.alias("parent"),
        F.when(F.col("last"), 0).otherwise(next_own).alias("children"),
        (F.sum(childless).over(below) + F.when(F.max("last").over(below), 0).otherwise(1)).alias("leaves"),
        F.sum(F.col("own") * (F.col("n_convs") - 1) * F.col("chars")).over(below).alias("saved")))
    together = placed.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        F.max(F.when(F.col("own") == 1, F.col("parent"))).alias("parent_conv_id"), F.first("n_convs").alias("n_convs"),
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    ).drop("a", "b")

    named = screened.where("depth = 1").select("conv_id")
    listed = named if conversations is None else named.unionAll(conversations.select("conv_id")).where("conv_id is not null")
    everyone = stored(listed.distinct())
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0")
    first = F.col("depth") == 1
    top = together.agg(F.count_if(first).alias("n_children"), F.sum(F.when(first, F.col("n_leaves"))).alias("n_leaves"),
                       F.sum(F.when(first, F.col("saved_tokens"))).alias("saved_tokens"))
    least = root.select("conv_id").scalar()
    together = together.withColumn("parent_conv_id", F.when(first, least).otherwise(F.col("parent_conv_id")))
    root = root.select("conv_id", F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
                       top.select("n_children").scalar().alias("n_children"),
                       F.coalesce(top.select("n_leaves").scalar(), F.lit(1)).alias("n_leaves"),
                       F.coalesce(top.select("saved_tokens").scalar(), F.lit(0)).alias("saved_tokens"))

    ends = (tails.where("last").select("conv_id", "depth", F.col("conv_id").alias("member"))
            .unionAll(placed.where("last").select("least", "depth", "conv_id"))
            .unionAll(everyone.join(named, "conv_id", "left_anti").select(least, F.lit(0), "conv_id")))
    return Trie(root.unionByName(together).unionByName(alone), ends)
