"""The trie of conversations that begin alike, built by peeling turns off their ends.

Peeling starts at the greatest depth. At every depth the conversations that
end there join the nodes that came up from below; each node is then complete.
Stripping its last turn gives its parent, and nodes with equal parents meet
in one group. So a node's counts, those of its subtree included, are ready
when the node is found, and every depth is one grouped aggregate with partial
sums: a first turn that very many conversations share is no bottleneck.

Texts are read once. A turn goes on as a digest of the conversation up to it,
and its parent's digest stands before it in the conversation's row.

The end of a conversation that no other one shares needs no grouping. It is
cut off in one step, so that a few very long conversations do not add rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import stored, tasks

ROOT = hashlib.blake2b(b"", digest_size=16).digest()
NO_ENDS = hashlib.sha256(b"").hexdigest()
IDS_PER_BLOCK = 1 << 16
NODE = ("key binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every beginning of each conversation, from the root on."""
    for batch in batches:
        rows = []
        for turns in batch.column("turns").to_pylist():
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
            rows.append(path)
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(rows, pa.list_(pa.binary())), batch.column(
            "sizes")], ["conv_id", "path", "sizes"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (root first) and ``sizes``, the bytes of each turn's text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), F.unhex(F.md5(F.concat_ws(" ", F.length(role), role, text))).alias("digest"),
                 F.octet_length(text).cast("long").alias("size")).alias("said"))
    lists = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.col("said.digest").alias("turns"), F.col("said.size").alias("sizes"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        lists = named.join(lists, "conv_id", "full").select(
            "conv_id", *(F.coalesce(c, F.array().cast(kind)).alias(c) for c, kind in (
                ("turns", "array<binary>"), ("sizes", "array<long>"))))
    return lists.mapInArrow(_paths, "conv_id long, path array<binary>, sizes array<long>")


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, ids = None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, block in zip(batch.column("key").to_pylist(), batch.column("ids"), strict=True):
            if own != key:
                if key is not None:
                    done.append((key, ids.hexdigest()))
                key, ids = own, hashlib.sha256()
            else:
                ids.update(b",")
            ids.update(block.as_buffer())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array(
            [x for _, x in done], pa.string())], ["key", "ends_sha256"])
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([ids.hexdigest()])], ["key", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``key`` and the SHA-256 of its ascending, comma-joined ``conv_id`` values.

    The ids are joined in blocks first. The last step, which SHA-256 ties to
    one task per key, only streams over the blocks' bytes.
    """
    blocks = ends.groupBy("key", F.floor(F.col("conv_id") / IDS_PER_BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list("conv_id")).alias("ids"))
    joined = blocks.select("key", "block", F.array_join(F.transform("ids", lambda x: x.cast("string")), ",").cast(
        "binary").alias("ids"))
    return joined.repartition(tasks(ends.sparkSession), "key").sortWithinPartitions("key", "block").select(
        "key", "ids").mapInArrow(_hash_blocks, "key binary, ends_sha256 string")


def _distinct_sequences(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row, with ``top``: the depth below which it shares no turn with another one.

    Shared beginnings are looked for at depths 1, 2, 4 and so on, so ``top``
    may lie up to twice as deep as the deepest shared turn, never above it.
    """
    key = F.element_at("path", -1).alias("key")
    ends = stored(paths.select("conv_id", key), "ends")
    same = stored(paths.groupBy(key).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("path").alias("path"),
        F.first("sizes").alias("sizes")).join(ends_digests(ends), "key"), "sequences")
    depth = F.size("sizes")
    steps = F.filter(F.transform(F.sequence(F.lit(0), F.lit(30)), lambda k: F.pow(F.lit(2), k).cast("int")),
                     lambda d: d <= depth)
    begins = same.select("key", "path", F.explode(steps).alias("at")).select(
        "key", "at", F.get("path", F.col("at")).alias("begin"))
    shared = begins.groupBy("begin").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("begin")
    deepest = begins.join(shared, "begin", "left_semi").groupBy("key").agg(F.max("at").alias("at"))
    return stored(same.join(deepest, "key", "left").withColumns({
        "depth": depth, "top": F.when(F.col("at").isNull(), 0).otherwise(F.least(2 * F.col("at") - 1, depth))}), "sequences")


def _arrivals(sequences: DataFrame) -> DataFrame:
    """Each sequence as it joins the peeling at depth ``top``, with what was cut off below as one child."""
    cut = F.col("depth") > F.col("top")
    below = F.aggregate(F.slice("sizes", F.col("top") + 1, F.greatest(F.col("depth") - F.col("top"), F.lit(0))),
                        F.lit(0).cast("long"), lambda a, x: a + x)
    return sequences.select(
        F.col("top").alias("at"), "conv_id", "n_convs", cut.cast("long").alias("n_children"),
        cut.cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * below).alias("saved_tokens"),
        F.when(~cut, F.col("ends_sha256")).alias("ends_sha256"),
        F.slice("path", 1, F.col("top") + 1).alias("path"), F.slice("sizes", 1, F.col("top")).alias("sizes"))


def _own_ends(sequences: DataFrame) -> DataFrame:
    """The nodes of the cut ends, which belong to one sequence each."""
    node = sequences.where("depth > top").withColumn("at", F.explode(F.sequence(F.col("top") + 1, F.col("depth"))))
    left = F.aggregate(F.slice("sizes", F.col("at"), F.col("depth") - F.col("at") + 1), F.lit(0).cast("long"),
                       lambda a, x: a + x)
    return node.select(
        F.get("path", F.col("at")).alias("key"), F.get("path", F.col("at") - 1).alias("parent"),
        F.col("at").cast("long").alias("depth"), "conv_id", "n_convs",
        (F.col("at") < F.col("depth")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * left).alias("saved_tokens"),
        F.when(F.col("at") == F.col("depth"), F.col("ends_sha256")).otherwise(NO_ENDS).alias("ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    A node of depth d is a distinct sequence of first d turns; the root has
    depth 0. Conversations are ordered by ``turn``, null first; turns with the
    same number by role, then by a digest of their text. A null role or text is empty. Rows without ``conv_id`` are left
    out; repeated rows are turns of their own. ``conversations`` may name ids
    (conv_id) that have no turns; they end at the root. Without any
    conversation there is no node.

    Columns: conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (text bytes that sharing saves in the
    subtree) and ends_sha256 (of the ids that end at the node).
    """
    sequences = _distinct_sequences(conversation_paths(turns, conversations))
    arrivals = stored(_arrivals(sequences), "arrivals")
    deepest = arrivals.agg(F.max("at")).first()[0]
    nodes, alive = [], None
    for depth in range(deepest if deepest is not None else -1, -1, -1):
        here = arrivals.where(F.col("at") == depth).drop("at")
        if alive is not None:
            stripped = alive.select(
                "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
                F.lit(None).cast("string").alias("ends_sha256"), F.slice("path", 1, depth + 1).alias("path"),
                F.slice("sizes", 1, depth).alias("sizes"))
            here = here.union(stripped)
        saved = F.lit(0) if not depth else (F.sum("n_convs") - 1) * F.element_at(F.first("sizes"), depth)
        alive = stored(here.groupBy(F.element_at("path", -1).alias("key")).agg(
            F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), (F.sum("saved_tokens") + saved).alias("saved_tokens"),
            F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"), F.first("path").alias("path"),
            F.first("sizes").alias("sizes")), "nodes")
        nodes.append(alive.select("key", F.get("path", F.lit(depth - 1)).alias("parent") if depth else F.lit(None).cast(
            "binary").alias("parent"), F.lit(depth).cast("long").alias("depth"), *alive.columns[1:7]))
    peeled = sequences.sparkSession.createDataFrame([], NODE)
    for one in nodes:
        peeled = peeled.union(one)
    every = peeled.union(_own_ends(sequences))
    parents = every.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return every.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
