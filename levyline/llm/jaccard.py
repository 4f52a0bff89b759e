"""Link documents whose sets of three-word shingles are nearly equal, without missing a link.

Equal sets are collapsed first. The others are cut by hash into more parts
than two linked sets can differ in, so linked sets agree in a known number of
parts. Documents that share fewer parts with others link with nothing; the rest
are gathered into clusters by the parts they share. Each document is compared
with the one that leads its cluster. Those that do not link to it are queries
against groups of the cluster's documents of about their own size: a group
stores the union of its members' shingles, which bounds how much a query can
share with any of them, and only groups whose bound reaches the threshold are
opened. Links found in a group are handed on as a spanning forest, never as all
pairs, and joined into components.

Defined results: a text without words has an empty set and links with nothing;
a text of one or two words is one shingle; repeated rows of a document are one
document; a row without doc_id is its own, with a null component. Columns that
the functions add replace input columns of the same name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levyline.llm.common import read_table, scratch, stored
from levyline.llm.shingles import among, mix, shingles, word_hashes
from levyline.operators.enrich import bounded_broadcast

WORDS = 3
PERCENT = 90
#: Documents in a group of the token-group matrix, and queries handled with it at a time.
GROUP = 512
#: Rows of ids that may be sent to every task instead of shuffling texts to them: a few tens of megabytes.
SENT_IDS = 1_000_000
CUTS = "cuts array<struct<need:int,parts:array<long>>>"


def linked(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    return 100 * shared >= percent * (a + b - shared)


def set_parts(tokens: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Signatures of the set's parts for two size classes, and how many of them every linked set has too.

    Sizes fall into classes a factor of the threshold apart, so linked sets
    are in the same class or in neighbouring ones; each set is cut for both.
    Linked sets differ in at most ``most`` tokens and so in as many parts. A
    set with more filled parts than that needs no empty ones to be found.
    Sets too small to differ at all have no parts.
    """
    step, found = math.log(100 / percent), []
    own = int(math.log(len(tokens)) / step)
    for size_class in (own, own + 1):
        most = int(2 * math.exp((size_class + 1) * step) * (100 - percent) / (100 + percent) + 1e-9)
        if most:
            sums = np.zeros(2 + most + most // 10, np.uint64)
            np.add.at(sums, (tokens >> np.uint64(20)) % np.uint64(len(sums)), mix(tokens))
            parts = mix(mix(sums) + np.arange(len(sums), dtype=np.uint64) * np.uint64(1_000_003) + np.uint64(size_class << 40))
            filled = parts[sums != 0]
            found.append((len(filled) - most, filled) if len(filled) > most else (1, parts))
    return found


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[np.ndarray]:
    texts = [t.as_py() or b"" for t in batch.column("text").cast(pa.binary())]
    return (np.unique(shingles(hashes, words)) for hashes in word_hashes(texts))


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: n_shingles, two digests of the set, and its parts for each size class."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    cuts = pa.list_(pa.struct([("need", pa.int32()), ("parts", pa.list_(pa.int64()))]))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, parts = [], [], [], []
            for tokens in _sets(batch, words):
                sizes.append(len(tokens))
                first.append(int(tokens.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(mix(tokens).sum(dtype=np.uint64).view(np.int64)))
                found = set_parts(tokens, percent) if len(tokens) else []
                parts.append([{"need": need, "parts": own.view(np.int64)} for need, own in found])
            arrays = [pa.array(c, pa.int64()) for c in (sizes, first, second)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *arrays, pa.array(parts, cuts)], ["doc_id", "n_shingles", "d1", "d2", "cuts"]
            )

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, n_shingles long, d1 long, d2 long, {CUTS}")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for ``edges`` (a, b): root is the smallest node that a path reaches.

    Alternates two steps that hang each node's neighbours on the smallest of
    them, until nothing changes. Neighbours are never gathered in one row.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.where("a != b").distinct(), "links")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        small = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(low.select("a", F.col("low").alias("b")))
        edges = stored(small.where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _shared_parts(cut: DataFrame) -> DataFrame:
    """(doc_id, hub, shared): how many parts a document shares with others, by the smallest document that has them.

    Only documents that share as many parts as a link takes are returned.
    """
    parts = cut.select("doc_id", F.inline("cuts")).select("doc_id", "need", F.explode("parts").alias("part"))
    same = Window.partitionBy("part")
    shared = parts.withColumns({"hub": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)}).where("hub < last")
    near = stored(shared.groupBy("doc_id", "need", "hub").agg(F.count(F.lit(1)).alias("shared")), "links")
    enough = near.groupBy("doc_id", "need").agg(F.sum("shared").alias("shared")).where("shared >= need")
    return stored(near.join(enough.select("doc_id", "need"), ["doc_id", "need"], "left_semi").drop("need"), "links")


def _clusters(representatives: DataFrame) -> DataFrame:
    """(doc_id, cluster, leader, size) of documents that may link with another.

    The leader is the document that shares the most parts. Parts are compared
    twice, the second time only among documents that shared enough the first
    time, so a passage in otherwise different texts doesn't chain them.
    """
    able = _shared_parts(representatives).select("doc_id").distinct()
    near = _shared_parts(representatives.join(bounded_broadcast(able, SENT_IDS), "doc_id", "left_semi"))
    roots = connected(near.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    support = near.groupBy("doc_id").agg(F.sum("shared").alias("shared"))
    placed = support.join(roots, support.doc_id == roots.node, "left").select("doc_id", "shared", F.coalesce("root", "doc_id").alias("cluster"))
    placed = stored(placed, "links")
    lead = F.max(F.struct("shared", (-F.col("doc_id")).alias("id")))
    leaders = placed.groupBy("cluster").agg((-lead.id).alias("leader"), F.count(F.lit(1)).alias("size"))
    return stored(placed.join(leaders, "cluster").select("doc_id", "cluster", "leader", "size"), "links")


def group_links(members: pd.DataFrame, queries: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links of queries to members (doc_id, label, tokens) as a spanning forest: (document, root).

    ``label`` is what a document is known to be linked with already.
    """
    if members.empty or queries.empty:
        return []
    sets = [np.frombuffer(t, np.uint64) for t in members["tokens"]]
    sizes, every = np.array([len(s) for s in sets]), np.concatenate(sets)
    starts, union = np.concatenate(([0], np.cumsum(sizes)[:-1])), np.unique(every)
    labels, root = members["label"].to_numpy(), {}

    def find(node: int) -> int:
        while (above := root.setdefault(node, node)) != node:
            root[node] = node = root.setdefault(above, above)
        return node

    for doc, cell in zip(queries["doc_id"], queries["tokens"]):
        tokens = np.frombuffer(cell, np.uint64)
        if 100 * int(among(tokens, union).sum()) < percent * len(tokens):
            continue
        shared = np.add.reduceat(among(every, tokens).astype(np.int64), starts)
        for label in set(labels[linked(shared, sizes, len(tokens), percent)].tolist()):
            a, b = sorted((find(int(doc)), find(int(label))))
            root[b] = a
    return [(node, find(node)) for node in list(root) if find(node) != node]


def _links(docs: DataFrame, clusters: DataFrame, words: int, percent: int, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Edges (a, b) that connect all linked documents of every cluster; ``store`` keeps their sets meanwhile."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([t.tobytes() for t in _sets(batch, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), tokens], [*keys, "tokens"])

    def shared(one: pa.Array, other: pa.Array) -> pa.Array:
        pairs = ((np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)) for a, b in zip(one, other))
        return pa.array([bool(linked(int(among(a, b).sum()), len(a), len(b), percent)) for a, b in pairs], pa.bool_())

    def open_groups(key: tuple, members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(group_links(members, queries, percent), columns=["a", "b"])

    keys = ["doc_id", "cluster", "leader", "size"]
    texts = docs.select("doc_id", "text").join(bounded_broadcast(clusters, SENT_IDS), "doc_id").select(*keys, "text")
    sets = store(texts.mapInArrow(tokenize, "doc_id long, cluster long, leader long, size long, tokens binary"))
    leaders = sets.where("doc_id = leader").select("cluster", F.col("tokens").alias("lead"))
    led = sets.join(leaders, "cluster").withColumn("near", F.arrow_udf(shared, "boolean")("tokens", "lead"))
    band = F.floor(F.log(F.octet_length("tokens") / 8) / math.log(100 / percent)).cast("int").alias("band")
    led = stored(led.select(*keys, "near", band), "links").distinct()

    # Linked sets are in the same band of sizes or in neighbouring ones, so a query needs no other groups.
    asks = led.where("not near").withColumn("band", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])))
    count = lambda rows, name: rows.groupBy("cluster", "band").agg(F.ceil(F.count(F.lit(1)) / GROUP).cast("int").alias(name))
    open_bands = stored(count(led.where("size > 2"), "groups").join(count(asks, "turns"), ["cluster", "band"]), "links")
    own = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    label = F.when(F.col("near"), F.col("leader")).otherwise(F.col("doc_id")).alias("label")
    placed = lambda rows: rows.join(open_bands, ["cluster", "band"]).select("doc_id", "cluster", "band", label, "groups", "turns")
    tokens = sets.select("doc_id", "tokens")
    members = tokens.join(bounded_broadcast(placed(led), SENT_IDS), "doc_id")
    members = members.withColumn("group", own(F.col("groups"))).withColumn("turn", every("turns"))
    queries = tokens.join(bounded_broadcast(placed(asks), SENT_IDS), "doc_id")
    queries = queries.withColumn("turn", own(F.col("turns"))).withColumn("group", every("groups"))
    key = ["cluster", "band", "group", "turn"]
    columns = [*key, "doc_id", "label", "tokens"]
    pairs = members.select(*columns).groupBy(*key).cogroup(queries.select(*columns).toDF(*columns).groupBy(*key))
    found = pairs.applyInPandas(open_groups, "a long, b long")
    return led.where("near and doc_id != leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).unionByName(found)


def link_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row; component_id is the smallest doc_id that links reach."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    same = ["n_shingles", "d1", "d2"]
    with scratch(docs.sparkSession, "links") as store:
        cut = store(_signed(docs, words, percent))
        signed = stored(cut.drop("cuts"), "links")
        classes = stored(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "links")
        firsts = classes.select(F.col("first").alias("doc_id"))
        clusters = _clusters(cut.where("n_shingles > 0").join(bounded_broadcast(firsts, SENT_IDS), "doc_id", "left_semi"))
    with scratch(docs.sparkSession, "links") as store:
        roots = connected(_links(docs, clusters, words, percent, store))
    labelled = classes.join(roots, classes["first"] == roots["node"], "left").select(*same, F.coalesce("root", "first").alias("root"))
    joined = signed.join(labelled, same, "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set and its component of near copies."""
    return link_documents(read_table(spark, tables_dir, "documents"))
