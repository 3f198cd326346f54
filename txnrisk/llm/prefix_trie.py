"""Beginnings that conversations share, as a trie.

A node is a distinct sequence of first turns.  Places between turns are cut in
halves, halves of halves and so on (the order of van Emde Boas).  All pieces
of one size are handled in the same Spark job:

1. Upwards, two neighbouring pieces of a conversation give the digest of the
   piece that holds both.
2. Downwards, the upper half of a piece keeps the name of the turns before it;
   the lower half gets a name made of that one and the upper half's digest.
   In the end every place has a name, equal for equal beginnings.
3. Upwards again, totals of the lower halves' subtrees are grafted onto the
   nodes of the upper halves above them.

The number of steps grows with the logarithm of the longest conversation.  No
step gathers a conversation, a node's members or its children in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.tables import join_groups, stored
from txnrisk.operators.running import running_totals

#: Ids of this range are joined to one string at a time.
ID_BLOCK = 1 << 16

_NODE = ["depth", "name"]


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Build the trie of all conversations.

    ``turns`` has conv_id, turn, role and text; turns are ordered by ``turn``
    (null first), equal ones by a digest of role and text, and repeated rows
    are repeated turns.  A null role or text counts as empty.  ``conversations``
    may add a conv_id column of conversations without turns.  Rows without a
    conv_id belong to no conversation and are left out.

    Returns a row per node: ``conv_id`` (its smallest member), ``depth``
    (number of turns), ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations that begin with it), ``n_children``, ``n_leaves`` (childless
    nodes below it, itself included), ``saved_tokens`` (bytes of text that
    sharing saves in its subtree: those of each node's last text, times its
    members but one) and ``ends_sha256`` (digest of the ids of conversations
    that end there, ascending, with commas).  No conversations, no nodes.
    """
    places = stored(_places(turns, conversations))
    levels = (places.agg(F.max("depth")).first()[0] or 0).bit_length()
    paths = stored(places.join(_names(places, levels), ["conv_id", "depth"]))
    nodes = stored(paths.groupBy(_NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes")))
    # The way from the root to each node, once: that of its smallest member.
    ways = stored(paths.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi")
                  .select("conv_id", *_NODE))

    above = ways.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = nodes.join(above, ["conv_id", "depth"], "left")
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("name"))
                .agg(F.count("*").alias("n_children")))
    nodes = stored(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]))
    parents = (nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
        F.col("n_children").alias("n_siblings")))
    placed = (join_groups(nodes.where("depth > 0"), parents, ["depth", "parent"], "n_siblings").drop("n_siblings")
              .unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))))

    return (placed.join(_subtree_totals(nodes, ways, levels), _NODE).join(_ends(paths), _NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def _digest(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _places(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row per place before, between and after the turns of each conversation.

    ``next`` is the digest of the turn after it (null at the end), ``bytes``
    the size of the text before it.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    known = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct(
            "turn", _digest(F.sha2(role, 256), F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).cast("long").alias("bytes")).alias("said"))
    ranked = running_totals(known, ["conv_id"], "said", {"n": F.count("*")})
    numbered = ranked.select("conv_id", F.explode(F.expr("sequence(cum_n - n, cum_n - 1)")).alias("depth"), "said.*")
    start = known.select("conv_id")
    if conversations is not None:
        start = start.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    ends = F.inline(F.array(
        F.struct(F.col("depth"), F.col("digest").alias("next"), F.lit(0).cast("long").alias("bytes")),
        F.struct((F.col("depth") + 1).alias("depth"), F.lit(None).cast("binary").alias("next"), F.col("bytes"))))
    start = start.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"),
                                    F.lit(None).cast("binary").alias("next"), F.lit(0).cast("long").alias("bytes"))
    return (numbered.select("conv_id", ends).union(start).groupBy("conv_id", "depth")
            .agg(F.max("next").alias("next"), F.max("bytes").alias("bytes")))


def _names(places: DataFrame, levels: int) -> DataFrame:
    """(conv_id, depth, name): equal names for equal turns before a place."""
    pieces = [places.where("next IS NOT NULL").select("conv_id", F.col("depth").alias("piece"),
                                                      F.col("next").alias("digest"))]
    for _ in range(levels - 1):
        halves = pieces[-1].groupBy("conv_id", F.shiftright("piece", 1).alias("piece")).agg(
            F.min_by("digest", "piece").alias("upper"), F.max_by("digest", "piece").alias("lower"),
            F.count("*").alias("n"))
        pieces.append(stored(halves.where("n = 2").select("conv_id", "piece", _digest("upper", "lower").alias("digest"))))
    names = places.where("depth = 0").select("conv_id", F.col("depth").alias("piece"), F.unhex(F.lit("")).alias("name"))
    for level in reversed(pieces[:levels]):
        upper = F.struct(F.col("piece"), F.col("name"))
        lower = F.struct((F.col("piece") + 1).alias("piece"), _digest("name", "digest").alias("name"))
        names = (names.withColumn("piece", F.col("piece") * 2).join(level, ["conv_id", "piece"], "left")
                 .select("conv_id", F.inline(F.when(F.col("digest").isNull(), F.array(upper))
                                             .otherwise(F.array(upper, lower)))))
    return names.withColumnRenamed("piece", "depth")


def _subtree_totals(nodes: DataFrame, ways: DataFrame, levels: int) -> DataFrame:
    """(depth, name, n_leaves, saved_tokens) over the subtree of each node."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    totals = nodes.select(*_NODE, "conv_id", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"))
    for level in range(levels):
        piece = F.shiftright("depth", level)
        tops = (totals.where((piece % 2 == 1) & (F.col("depth") == F.shiftleft(piece, level)))
                .select("conv_id", (piece - 1).alias("piece"), "n_leaves", "saved_tokens"))
        grafts = (ways.withColumn("piece", piece).join(tops, ["conv_id", "piece"])
                  .select(*_NODE, F.lit(None).cast("long").alias("conv_id"), "n_leaves", "saved_tokens"))
        totals = stored(totals.union(grafts).groupBy(_NODE).agg(F.max("conv_id").alias("conv_id"), *sums))
    return totals.drop("conv_id")


def _ends(paths: DataFrame) -> DataFrame:
    """(depth, name, ends_sha256) of the nodes where conversations end.

    A digest needs the ids of a node in order.  They pass through one task as
    strings of some ids each, none of which is kept.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK).alias("block")
    listed = (paths.where("next IS NULL").groupBy(*_NODE, block)
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
                   .alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for depth, name, ids in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if (depth, name) != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (depth, name), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, running.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.string()))],
            [*_NODE, "ends_sha256"])

    ordered = listed.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids")
    return ordered.mapInArrow(digests, "depth long, name binary, ends_sha256 string")
