"""The prefix trie of conversations, and totals over its subtrees.

Conversations that begin with the same turns share a path from the root. A
node is named by its smallest conversation and its depth, and found by a hash
of its turns that can be built up in any order: the exclusive or of one hash
for each turn and its place. So neither long conversations nor prefixes that
many share are ever gathered in one task.

Subtree totals come from a centroid decomposition of the edges from parents to
children. In each round every component with more than ``LIMIT`` nodes is cut
at its centroid, the deepest node with more than half of the component's
weight below it: the centroid's total is added along the path from it to the
component's top, it leaves, and each of its children begins a component. No
part keeps more than half of the weight, so the rounds grow with the logarithm
of the input, also for one very long conversation. Components that are small
enough are summed up whole, many at a time.

Defined results: a null role or text is empty; turns without a number come
first; turns of one conversation with the same number are ordered by role and
text; rows without conv_id belong to no conversation; without conversations
there is no node, not even the root. Only the four columns of a conversation
are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levyline.llm.common import read_table, stored, word_count

#: Nodes that a component may have to be summed up in one piece.
LIMIT = 1_000
#: Turns of one conversation, and ids that end at one node, which are handled together.
BLOCK = 1_000
#: Which conversation lends its first turns to others, and how many: every 20th, up to three.
FAMILY, SHARED = 20, 4


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, words, t1, t2): each turn's place in its conversation, from 0, its words and two hashes of it.

    Rows are sorted over all tasks by ranges that may cut a conversation
    anywhere; a turn's place is its place in its range and the number of the
    conversation's turns in the ranges before.
    """
    full = conversations.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = ["conv_id", "turn", "role"]
    ranged = full.repartitionByRange(*order, F.left("text", F.lit(64))).sortWithinPartitions(*order, "text")
    said = [word_count(F.col("text")).alias("words"), *(F.xxhash64(F.lit(seed), "role", "text").alias(f"t{seed}") for seed in (1, 2))]
    ranged = ranged.select("conv_id", F.monotonically_increasing_id().alias("row"), *said)
    ranged = stored(ranged.withColumn("part", F.shiftright("row", 33)), "turns")
    spans = ranged.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("conv_id", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(spans, ["conv_id", "part"]).select("conv_id", (F.col("row") + F.col("shift")).alias("place"), "words", "t1", "t2")


def share_first_turns(turns: DataFrame, family: int = FAMILY, shared: int = SHARED) -> DataFrame:
    """Numbered turns of conversations whose first turns come from the first of their family, and their number, n_turns.

    A family is ``family`` consecutive ids. A conversation takes fewer than
    ``shared`` turns, by a hash of its id, in place of as many of its own. One
    that has no turn left is a row without a place.
    """
    sizes = turns.groupBy("conv_id").agg((F.max("place") + 1).alias("own"))
    first = F.col("conv_id") - F.col("conv_id") % family
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % shared
    heads = sizes.select(F.col("conv_id").alias("head"), F.col("own").alias("head_turns"))
    plans = sizes.withColumns({"head": first, "taken": taken}).join(heads, "head", "left")
    lent = F.least("taken", F.coalesce("head_turns", F.lit(0)))
    plans = plans.select("conv_id", "head", "taken", lent.alias("lent"), (lent + F.greatest(F.col("own") - F.col("taken"), F.lit(0))).alias("n_turns"))
    plans = stored(plans, "turns")
    own = turns.join(plans, "conv_id").where("place >= taken").withColumn("place", F.col("place") - F.col("taken") + F.col("lent"))
    opening = turns.where(F.col("place") < shared).withColumnRenamed("conv_id", "head")
    borrowed = opening.join(plans, "head").where("place < lent")
    columns = ["conv_id", "n_turns", "place", "words", "t1", "t2"]
    silent = plans.where("n_turns = 0").select("conv_id", "n_turns")
    return own.select(*columns).unionByName(borrowed.select(*columns)).unionByName(silent, allowMissingColumns=True)


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, depth, words, h1, h2, p1, p2): the hashes of the first ``depth`` turns and of one fewer.

    Hashes run up in blocks of turns, and then over the blocks.
    """
    placed = [F.xxhash64("place", f"t{i}").alias(f"x{i}") for i in (1, 2)]
    one = turns.select("conv_id", "n_turns", (F.col("place") + 1).alias("depth"), "words", *placed)
    one = one.withColumn("block", F.floor(F.col("depth") / BLOCK))
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = one.groupBy("conv_id", "block").agg(*(F.bit_xor(f"x{i}").alias(f"b{i}") for i in (1, 2)))
    blocks = blocks.select("conv_id", "block", *(F.coalesce(F.bit_xor(f"b{i}").over(before), F.lit(0)).alias(f"b{i}") for i in (1, 2)))
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    run = one.withColumns({f"h{i}": F.bit_xor(f"x{i}").over(upto) for i in (1, 2)}).join(blocks, ["conv_id", "block"])
    run = run.withColumns({f"h{i}": F.col(f"h{i}").bitwiseXOR(F.col(f"b{i}")) for i in (1, 2)})
    return run.withColumns({f"p{i}": F.col(f"h{i}").bitwiseXOR(F.col(f"x{i}")) for i in (1, 2)}).drop("block", "x1", "x2", "b1", "b2")


def _ends_digest(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256) for ``ends`` (node, depth, conv_id): the digest of each node's ids in order.

    Ids are joined by ranges first; the node's digest then reads these pieces one after the other.
    """
    piece = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = ends.groupBy("node", "depth", F.floor(F.col("conv_id") / BLOCK).alias("range")).agg(piece.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "depth", "ids"))):
                if own != node:
                    done += [(*node, running.hexdigest())] if node else []
                    node, running = own, hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, running.hexdigest())])

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        nodes, depths, digests = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())], ["node", "depth", "ends_sha256"])

    ordered = pieces.repartition("node", "depth").sortWithinPartitions("node", "depth", "range").drop("range")
    return ordered.mapInArrow(digest, "node long, depth long, ends_sha256 string")


def _small_totals(members: pa.Array) -> pa.Array:
    """Adds up each component's subtrees, deepest nodes first, for all components of a batch at once.

    A member is (node, depth, parent, leaves, saved, more_leaves, more_saved);
    the last two are what earlier rounds found below it.
    """
    tree, flat = pc.list_parent_indices(members).to_numpy(), pc.list_flatten(members)
    sizes = np.bincount(tree, minlength=len(members))
    own = {f.name: flat.field(i).to_numpy() for i, f in enumerate(flat.type)}
    totals = {c: own[c].copy() for c in ("leaves", "saved")}
    if len(flat):
        level = own["depth"] - np.minimum.reduceat(own["depth"], np.cumsum(sizes) - sizes)[tree]
        # Names become small numbers, so that a tree, a level and a name fit one number to search for.
        names, code = np.unique(own["node"], return_inverse=True)
        row = tree * (level.max() + 2) + level
        place = row * len(names) + code
        order = np.argsort(place)
        wanted = (row - 1) * len(names) + np.searchsorted(names, own["parent"]).clip(max=len(names) - 1)
        above = order[np.searchsorted(place, wanted, sorter=order).clip(max=len(order) - 1)]
        deepest = np.argsort(-level, kind="stable")
        for rows in np.split(deepest, np.flatnonzero(np.diff(level[deepest])) + 1):
            for total in totals.values() if level[rows[0]] else ():
                np.add.at(total, above[rows], total[rows])
    arrays = [flat.field("node"), flat.field("depth"), *(pa.array(totals[c] + own[f"more_{c}"]) for c in totals)]
    rows = pa.StructArray.from_arrays(arrays, ["node", "depth", "n_leaves", "saved_tokens"])
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), rows)


def subtree_totals(nodes: DataFrame, paths: DataFrame, limit: int = LIMIT) -> DataFrame:
    """(node, depth, n_leaves, saved_tokens) of every node below the root, by centroid decomposition.

    ``nodes`` has node, depth, parent, top (the node at depth 1 above it),
    weight (at least 1, more for what lies above), below (all weight in its
    subtree), leaves and saved. ``paths`` has, for each conversation and
    depth, the node there and its parent.
    """
    none = {f"more_{c}": F.lit(0).cast("long") for c in ("leaves", "saved")}
    state = nodes.withColumns({"comp": F.struct(F.col("top").alias("node"), F.lit(1).cast("long").alias("depth")), **none}).drop("top")
    state, small = stored(state, "trie"), []
    while True:
        sizes = state.groupBy("comp").agg(F.count(F.lit(1)).alias("n"), F.max("below").alias("total"))
        large = stored(sizes.where(F.col("n") > limit).drop("n"), "trie")
        if large.isEmpty():
            break
        small.append(state.join(large, "comp", "left_anti"))
        state = stored(_cut(state.join(large, "comp"), paths), "trie")
    every = reduce(DataFrame.unionByName, small, state)
    member = F.struct("node", "depth", F.coalesce("parent", "node").alias("parent"), "leaves", "saved", "more_leaves", "more_saved")
    kind = "array<struct<node:long,depth:long,n_leaves:long,saved_tokens:long>>"
    gathered = every.groupBy("comp").agg(F.collect_list(member).alias("members"))
    return gathered.select(F.inline(F.arrow_udf(_small_totals, kind)("members")))


def _cut(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Cut every component of ``nodes`` at its centroid; ``total`` is its component's weight."""
    heavy = nodes.where("2 * below > total").groupBy("comp").agg(F.max(F.struct("depth", "node", "below", "leaves", "saved")).alias("centroid"))
    placed = nodes.drop("total").join(stored(heavy, "trie"), "comp")
    # A node's own conversation tells whether its path goes through the centroid, and through which child;
    # the centroid's conversation tells which nodes are above it.
    deeper = F.col("depth") > F.col("centroid.depth")
    via = F.when(deeper, F.col("node")).otherwise(F.col("centroid.node"))
    placed = placed.withColumns({"via": via, "at": F.least("depth", F.col("centroid.depth") + 1)})
    steps = paths.select(F.col("conv_id").alias("via"), F.col("depth").alias("at"), F.struct("node", "depth").alias("step"), F.col("parent").alias("before"))
    under = deeper & (F.col("before") == F.col("centroid.node"))
    above = ~deeper & (F.col("step.node") == F.col("node"))
    itself = above & (F.col("depth") == F.col("centroid.depth"))
    side = F.when(under, "under").when(itself, "centroid").when(above, "above").alias("side")
    found = stored(placed.join(steps, ["via", "at"]).withColumn("side", side).drop("via", "at", "before"), "trie")
    lower = found.where("side = 'under'").groupBy("comp").agg(*(F.sum(c).alias(f"sum_{c}") for c in ("leaves", "saved")))
    found = found.join(lower, "comp", "left")
    changes = {}
    for c in ("leaves", "saved"):
        gain = F.coalesce(f"sum_{c}", F.lit(0))
        gain = F.when(F.col("side") == "centroid", gain).when(F.col("side") == "above", gain + F.col(f"centroid.{c}"))
        changes[f"more_{c}"] = F.col(f"more_{c}") + F.coalesce(gain, F.lit(0))
    changes["comp"] = F.when(F.col("side") == "under", F.col("step")).when(F.col("side") == "centroid", F.struct("node", "depth")).otherwise(F.col("comp"))
    left = F.when(F.col("side") == "above", F.col("below") - F.col("centroid.below")).when(F.col("side") == "centroid", F.col("weight"))
    changes["below"] = F.coalesce(left, F.col("below"))
    return found.withColumns(changes).select(*nodes.drop("total").columns)


def conversation_trie(turns: DataFrame, limit: int = LIMIT) -> DataFrame:
    """One row for each node of the trie of numbered ``turns`` with ``n_turns``, the root included.

    A node is (conv_id, depth). n_convs counts the conversations that begin
    with its turns, n_children its children, n_leaves the childless nodes of
    its subtree. saved_tokens sums, over its subtree, the words that need not
    be read again when every conversation after a node's first reuses its
    prefix. ends_sha256 digests the conversations that end at the node.
    """
    prefix = ["depth", "h1", "h2"]
    every = stored(_prefixes(turns.where("place is not null")), "trie")
    below = F.sum(F.col("n_turns") - F.col("depth") + 1).alias("below")
    counts = [F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), below]
    keyed = stored(every.groupBy(*prefix, "p1", "p2").agg(*counts), "trie")
    parents = keyed.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("node").alias("parent"))
    children = keyed.groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("h1"), F.col("p2").alias("h2")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = keyed.join(parents, ["depth", "p1", "p2"], "left").join(children, prefix, "left")
    nodes = stored(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie")
    paths = stored(every.select("conv_id", "n_turns", *prefix).join(nodes.select(*prefix, "node", "parent"), prefix), "trie")
    tops = paths.where("depth = 1").select(F.col("conv_id").alias("node"), F.col("node").alias("top"))
    own = [F.col("n_convs").alias("weight"), (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")]
    totals = subtree_totals(nodes.join(tops, "node").select("node", "depth", "parent", "top", "below", *own), paths, limit)
    found = stored(nodes.join(totals, ["node", "depth"]).select("node", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens"), "trie")

    first, n_convs = turns.agg(F.min("conv_id"), F.count_distinct("conv_id")).first()
    tree = found.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_leaves", "saved_tokens")))
    named = {"node": F.lit(first), "depth": F.lit(0), "parent": F.lit(None), "n_convs": F.lit(n_convs), "n_leaves": F.greatest("n_leaves", F.lit(1))}
    root = tree.withColumns({c: v.cast("long") for c, v in named.items()}).where("n_convs > 0")
    ends = paths.where("depth = n_turns").select("node", "depth", "conv_id")
    silent = turns.where("place is null").select(F.lit(first).cast("long").alias("node"), F.lit(0).cast("long").alias("depth"), "conv_id")
    found = found.withColumn("parent", F.coalesce("parent", F.lit(first))).unionByName(root)
    found = found.join(_ends_digest(ends.unionByName(silent)), ["node", "depth"], "left")
    columns = [F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of all conversations, each rebuilt with up to three first turns of its family's first one."""
    return conversation_trie(share_first_turns(numbered_turns(read_table(spark, tables_dir, "conversations"))))
