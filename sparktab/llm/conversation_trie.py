"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are cut into blocks of a few turns. Each block gets a digest of everything said up
to its end, so conversations that agree that far fall into one group at once, copies are counted
and never compared, and only blocks in which siblings diverge are opened to find the turn where
they part.

A node belongs to its smallest member. What a conversation owns is then an unbroken chain down to
its end, hung from a node of another one, and sums over subtrees become running sums along chains.
All steps are aggregates, joins and range sorts of short rows, so neither a conversation with very
many turns nor an opening that very many share gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.batches import stored
from sparktab.operators.prefix import running_aggregates
from sparktab.sources.workspace import materialize

BLOCK = 4
WORDS = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "a", "b"]      # a node is known by its depth and a digest in two halves


def _said(turns: DataFrame) -> DataFrame:
    """Each turn with its place in the conversation, a digest of both, and its number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.lit(1).alias("one"),
        F.regexp_count(text, F.lit(WORDS)).alias("words"))
    placed = running_aggregates(stored(short, "turn-digests"), ["conv_id"], ["turn", "a", "b"],
                                {"depth": ("sum", "one")}, inclusive=True)
    return placed.select("conv_id", "depth", "words", F.xxhash64("depth", "a", "b").alias("a"),
                         F.xxhash64("b", "depth", "a").alias("b"))


def _blocks(said: DataFrame, size: int) -> DataFrame:
    """Blocks of ``size`` turns with the digests of all before them (``a0``, ``b0``) and of all up
    to their end (``a``, ``b``)."""
    cut = said.groupBy("conv_id", F.floor((F.col("depth") - 1) / size).alias("block")).agg(
        F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"), F.max("depth").alias("depth"),
        F.sort_array(F.collect_list(F.struct("depth", "a", "b", "words"))).alias("turns"))
    before = running_aggregates(stored(cut, "turn-blocks"), ["conv_id"], ["block"],
                                {"a0": ("xor", "own_a"), "b0": ("xor", "own_b")})
    return before.withColumns({"a": F.col("a0").bitwiseXOR(F.col("own_a")),
                               "b": F.col("b0").bitwiseXOR(F.col("own_b"))})


def _opened(blocks: DataFrame) -> DataFrame:
    """One row a turn of each block: the digests up to it and up to the turn before."""
    upto = lambda half, n: F.aggregate(F.slice("turns", F.lit(1), n), F.col(f"{half}0"),
                                       lambda x, t: x.bitwiseXOR(t[half]))
    steps = F.transform("turns", lambda t, i: F.struct(
        t["depth"].alias("depth"), upto("a", i + 1).alias("a"), upto("b", i + 1).alias("b"),
        upto("a", i).alias("from_a"), upto("b", i).alias("from_b"), t["words"].alias("words")))
    return blocks.select("conv_id", "n_convs", F.inline(steps))


def _nodes(blocks: DataFrame) -> DataFrame:
    """All nodes below the root with their smallest member and their number of members."""
    before = ["block", "a0", "b0"]
    copies = stored(blocks.groupBy(*before, "a", "b").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        F.first("turns").alias("turns")), "distinct-blocks")
    siblings = copies.groupBy(*before).agg((F.count("*") > 1).alias("diverge"))
    copies = copies.join(siblings, before)
    parted = _opened(copies.where("diverge")).groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        *[F.first(c).alias(c) for c in ("from_a", "from_b", "words")])
    return parted.unionByName(_opened(copies.where("not diverge")))


def _tree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the subtrees of ``tree(conv_id, up, values...)``.

    Each round doubles how far down the sums reach, so there are few even in deep trees."""
    while True:
        tree = materialize(tree)
        hung = tree.where("up is not null")
        if hung.isEmpty():
            return tree.drop("up")
        gained = hung.groupBy(F.col("up").alias("conv_id")).agg(
            *[F.sum(v).alias(f"more_{v}") for v in values])
        above = tree.select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        tree = tree.join(gained, "conv_id", "left").join(above, "up", "left").select(
            "conv_id", F.col("next").alias("up"),
            *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values])


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ``conv_id`` of each node. Sorted ranges are joined
    to text side by side; only the hash itself passes over a node's ids in order."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, batch in enumerate(batches):
            held: dict[tuple, list[str]] = {}
            for part, *node, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                held.setdefault((part, *node), []).append(str(conv_id))
            yield pa.RecordBatch.from_pylist(
                [{"part": part, "batch": n, "depth": depth, "a": a, "b": b, "ids": ",".join(ids)}
                 for (part, depth, a, b), ids in held.items()],
                pa.schema([(c, pa.int64()) for c in ("part", "batch", *NODE)]
                          + [("ids", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64()) for c in NODE] + [("ends_sha256", pa.string())])
        node, state = None, None
        for batch in batches:
            done = []
            for *this, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if this == node:
                    state.update(f",{ids}".encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = this, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, d)) for d in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, (*node, state.hexdigest())))], schema)

    joined = (ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id")
              .sortWithinPartitions(*NODE, "conv_id")
              .select(F.spark_partition_id().cast("long").alias("part"), *NODE, "conv_id")
              .mapInArrow(join, "part long, batch long, depth long, a long, b long, ids string"))
    return (joined.repartition(*NODE).sortWithinPartitions(*NODE, "part", "batch")
            .mapInArrow(digest, "depth long, a long, b long, ends_sha256 string"))


def _or_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      block: int = BLOCK) -> DataFrame:
    """One row a node of the trie of ``turns(conv_id, turn, role, text)``.

    A node stands for what its members (``n_convs``) say in their first ``depth`` turns, and
    ``conv_id`` is its smallest member; ``conv_id`` and ``depth`` together name it. Further columns:
    ``parent_conv_id`` (null for the root), ``n_children``, ``n_leaves`` below or at the node,
    ``saved_tokens`` (words that need no second reading when the members of each node in the
    subtree share its last turn) and ``ends_sha256`` (digest of the ids that end here).

    Turns come in ascending order, null first; repeated turns are turns of their own, and
    different ones with one number follow a digest of what they say. Null roles and texts count as
    empty, rows without ``conv_id`` not at all. ``conversations(conv_id)`` adds ones without turns.
    Without any conversation there is no node.
    """
    blocks = stored(_blocks(_said(turns), block), "block-digests")
    nowhere = {c: F.lit(0).cast("long") for c in NODE}
    ends = blocks.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select(
        "conv_id", "end.*")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).distinct().join(
            ends, "conv_id", "left_anti").where("conv_id is not null")
        ends = ends.unionByName(silent.withColumns(nowhere))
    ends = stored(ends, "conversation-ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where(
        "conv_id is not null").withColumns(nowhere | {
            c: F.lit(0).cast("long") for c in ("from_a", "from_b", "words")})
    nodes = stored(_nodes(blocks).unionByName(root).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("words")).drop("words"), "trie-nodes")

    chains = nodes.groupBy("conv_id").agg(
        F.min(F.struct("depth", "from_a", "from_b")).alias("top"), F.max("depth").alias("last"),
        F.sum("saved").alias("saved"))
    hung = stored(chains.where("top.depth > 0").select(
        F.col("conv_id").alias("chain"), (F.col("top.depth") - 1).alias("depth"),
        F.col("top.from_a").alias("a"), F.col("top.from_b").alias("b")
    ).join(nodes.select(*NODE, "conv_id"), NODE).select("chain", "conv_id", "depth"), "trie-forks")
    forks = hung.select("conv_id", F.col("depth").alias("last")).distinct()
    leaves = chains.join(forks.withColumn("leaf", F.lit(0)), ["conv_id", "last"], "left").select(
        "conv_id", "last", "saved", F.coalesce("leaf", F.lit(1)).alias("leaves"))
    tree = stored(leaves.join(hung.select(F.col("chain").alias("conv_id"),
                                          F.col("conv_id").alias("up")), "conv_id", "left"),
                  "trie-chains")
    sums = _tree_sums(tree.select("conv_id", "up", "saved", "leaves"), ["saved", "leaves"])

    zero, none = F.lit(0), F.lit(None).cast("long")
    marks = [
        hung.join(sums.withColumnRenamed("conv_id", "chain"), "chain").select(
            "conv_id", "depth", F.lit(1).alias("forks"), F.col("saved").alias("below"), "leaves",
            none.alias("parent")),
        tree.select("conv_id", F.col("last").alias("depth"), zero, zero, "leaves", none),
        hung.select(F.col("chain").alias("conv_id"), F.col("depth") + 1, zero, zero, zero,
                    F.col("conv_id").alias("parent"))]
    marked = reduce(DataFrame.union, marks).groupBy("conv_id", "depth").agg(
        *[F.sum(c).alias(c) for c in ("forks", "below", "leaves")], F.max("parent").alias("parent"))
    full = nodes.drop("from_a", "from_b").join(marked, ["conv_id", "depth"], "left").join(
        _id_digests(ends), NODE, "left").drop("a", "b").withColumns({
            "forks": _or_zero("forks"), "leaves": _or_zero("leaves"),
            "saved": F.col("saved") + _or_zero("below"), "up": -F.col("depth"), "one": F.lit(1)})
    summed = running_aggregates(stored(full, "trie-chain-nodes"), ["conv_id"], ["up"], {
        "deeper": ("sum", "one"), "more_saved": ("sum", "saved"), "more_leaves": ("sum", "leaves")})
    return summed.select(
        "conv_id", "depth",
        F.coalesce("parent", F.when(F.col("depth") > 0, F.col("conv_id"))).alias("parent_conv_id"),
        "n_convs", (F.col("forks") + F.least("deeper", F.lit(1))).alias("n_children"),
        (F.col("leaves") + F.col("more_leaves")).alias("n_leaves"),
        (F.col("saved") + F.col("more_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
