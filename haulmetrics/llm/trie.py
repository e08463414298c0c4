"""The prefix trie of conversations: what they share, and what sharing it saves.

Conversations that begin with the same turns share the nodes of those turns. A
node is known by the exclusive or of the hashes of its turns, each taken with
its position, so all prefixes of a conversation are found without reading it in
one piece, and every row knows its parent.

Totals over subtrees are added up in bands of ``HEIGHT`` depths. Each node adds
its own figures to the nodes above it in its band, and to no others. The top
nodes of the bands form a smaller tree with the bands' totals, which is added up
in the same way. Then the finished totals of top nodes pass into the band above.
A tree of depth d takes about log(d) / log(HEIGHT) rounds, and no node is copied
more than ``HEIGHT`` times in a round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.llm.common import stage, word_list
from haulmetrics.llm.turns import conversation_ids, numbered

HEIGHT = 16
#: Depths whose hashes are added up in one task.
BLOCK = 256
#: Conversation numbers that are joined to one text, as a power of two.
ENDS_BITS = 14

NODE = ["a", "b"]  # the two halves of a node's hash


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per conversation and depth, 0 included: its node, its parent's node and the words of its last turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = numbered(turns.select("conv_id", "turn", role.alias("role"), text.alias("text")))
    rows = said.select("conv_id", F.col("n").alias("depth"), F.size(word_list(F.col("text"))).alias("words"),
                       F.xxhash64("n", "role", "text").alias("own_a"), F.xxhash64("text", "role", "n").alias("own_b"))
    zero = F.lit(0).cast("long")
    starts = conversation_ids(turns, conversations).select(
        "conv_id", zero.alias("depth"), F.lit(0).alias("words"), zero.alias("own_a"), zero.alias("own_b"))
    rows = stage(rows.unionByName(starts), "trie-turns").withColumn("block", F.floor(F.col("depth") / BLOCK))

    near = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{c}").alias(c) for c in NODE])
              .select("conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), zero).alias(f"before_{c}") for c in NODE]))
    rows = rows.select("*", *[F.bit_xor(f"own_{c}").over(near).alias(f"near_{c}") for c in NODE])
    node = {c: F.col(f"near_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in NODE}
    above = {c: F.when(F.col("depth") > 0, node[c].bitwiseXOR(F.col(f"own_{c}"))) for c in NODE}
    return rows.join(before, ["conv_id", "block"]).select(
        "conv_id", "depth", "words", *[node[c].alias(c) for c in NODE], *[above[c].alias(f"parent_{c}") for c in NODE])


def _bands(prefixes: DataFrame, nodes: DataFrame, step: int) -> DataFrame:
    """For each node whose depth is a multiple of ``step``, those ``above`` it in its band, itself included.

    A node that opens a band also closes the one before: this row is marked
    ``closing`` and does not include the node.
    """
    band = F.floor(F.col("depth") / (step * HEIGHT))
    opens = (F.col("depth") > 0) & (F.col("depth") % (step * HEIGHT) == 0)
    level = prefixes.where(F.col("depth") % step == 0).select(
        "conv_id", "depth", *NODE, F.explode(F.when(opens, F.array(band, band - 1)).otherwise(F.array(band))).alias("band"))
    down = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.col("band") < band
    level = level.withColumn("above", F.collect_list(F.struct(*NODE)).over(down))
    above = F.when(closing, F.slice("above", 1, F.size("above") - 1)).otherwise(F.col("above"))
    # a node's smallest member stands for it
    return (level.select("conv_id", "depth", *NODE, closing.alias("closing"), above.alias("above"))
            .join(nodes.select("conv_id", "depth"), ["conv_id", "depth"]))


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _added_up(links: DataFrame, figures: DataFrame) -> DataFrame:
    """The ``figures`` of nodes, summed over each node that ``links`` puts above them."""
    return _sums(links.join(figures, NODE).select(F.explode("above").alias("to"), "leaves", "saved")
                 .select("to.*", "leaves", "saved"))


def _subtree_totals(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    figures = nodes.select(*NODE, (F.col("n_children") == 0).cast("long").alias("leaves"),
                           ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    levels, step = [], 1
    while True:
        links = stage(_bands(prefixes, nodes, step), "trie-bands")
        figures = stage(_added_up(links.where("not closing"), figures), "trie-sums")
        levels.append((links, figures))
        step *= HEIGHT
        if deepest < step:
            break
    totals = figures
    for links, figures in reversed(levels[:-1]):
        totals = stage(_sums(figures.unionByName(_added_up(links.where("closing"), totals))), "trie-sums")
    return totals


def _ends(prefixes: DataFrame) -> DataFrame:
    """For each node where conversations end, the digest of their numbers in ascending order, joined by commas.

    The numbers are sorted and joined in blocks; only the finished text of a
    node passes through one task, as a digest needs it in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids"))):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.string())], ["a", "b", "ends_sha256"])

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last"))
    blocks = (last.select("last.a", "last.b", F.shiftright("conv_id", ENDS_BITS).alias("block"), "conv_id")
              .groupBy(*NODE, "block").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .select(*NODE, "block", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    return (blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block")
            .mapInArrow(run, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id`` and ``depth`` name a node: its smallest member and how many
    turns its members share. ``parent_conv_id`` names its parent, which is one
    turn shorter. ``n_convs`` are its members, ``n_children`` its children and
    ``n_leaves`` the childless nodes of its subtree. ``saved_tokens`` are the words
    of the subtree that need not be read again, as each node is read once
    for all its members. ``ends_sha256`` digests the members that have no
    further turn.

    ``conversations`` may name more conversations, which have no turns and end
    at the root. Null roles and texts count as empty; turns go by number, null
    first, then by role and text. Repeated rows are turns of their own. Rows
    without a ``conv_id`` are left out, and extra columns play no part. Without
    conversations there are no nodes.
    """
    prefixes = stage(_prefixes(turns, conversations), "trie-prefixes")
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("words").alias("words"),
        F.count("*").alias("n_convs"), *[F.min(f"parent_{c}").alias(f"parent_{c}") for c in NODE])
    children = (nodes.where("depth > 0").groupBy(*[F.col(f"parent_{c}").alias(c) for c in NODE])
                .agg(F.count("*").alias("n_children")))
    nodes = stage(nodes.join(children, NODE, "left").na.fill(0, ["n_children"]), "trie-nodes")
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(_subtree_totals(prefixes, nodes), NODE).join(_ends(prefixes), NODE, "left")
    return whole.join(parents, [f"parent_{c}" for c in NODE], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
