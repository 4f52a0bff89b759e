"""Mix sources to target weights by thresholds on a hash of each document's id.

Every document gets a fixed 30-bit hash. A histogram sums words by source and
by the hash's first ten bits; the bucket in which a source's budget runs out is
the only one looked at again, by the next ten bits, and then by the last ten.
Documents whose hash lies below the threshold found are taken. Nothing is
sorted, and a larger budget always takes a superset of a smaller one.

Defined results: a null or empty text has size 0 and takes nothing; a null
source is a source of its own, the last in order; repeated rows share a hash
and are taken together; an empty table gives an empty result. Columns that the
functions add replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levyline.llm.common import read_table, stored, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
LEVEL_BITS = 10
LEVELS = 3


def mix_hash(key: Column) -> Column:
    """A document's place in the draw: 30 bits that depend on its id alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 64 - LEVEL_BITS * LEVELS)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Words to take from each source, from ``sizes`` (source, source_size; one row per source).

    Sources in code point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words. No target exceeds ``max_repeats`` times
    its source's size; what is cut off is shared again by weight among the
    others. That fixed point is min(cap, level x weight) with one common level,
    found by going through the sources in the order in which they fill up.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    level = (F.col("_budget") - F.col("_cap_before")) / (F.col("_all_weight") - F.col("_weight_before"))
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("_cap", F.col("source_size") * float(max_repeats))
        .withColumn("_budget", F.sum("source_size").over(everything) * float(share))
        .withColumn("_all_weight", F.sum("_weight").over(everything))
        .withColumn("_cap_before", F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_weight_before", F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_level", level)
        .withColumn("_open", F.when(F.col("_cap") / F.col("_weight") > F.col("_level"), F.col("_level")))
        .withColumn("_level", F.first("_open", ignorenulls=True).over(by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.coalesce(F.least(F.col("_cap"), F.col("_level") * F.col("_weight")), F.col("_cap")))
        .select("source", "source_size", "target")
    )


def mix_plan(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """Per source: source_size, target, ``whole`` copies of every document, and ``cut``.

    ``sized`` has source, size and mix_hash. A document is taken ``whole``
    times, and once more if its hash is below ``cut``. The bucket at the last
    level holds one document, or copies; it is taken if that comes nearer to
    the target.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, share, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("whole", whole.cast("long"))
    plan = plan.withColumn("_left", F.col("target") - F.col("whole") * F.col("source_size")).withColumn("cut", F.lit(0).cast("long"))
    plan = stored(plan, "mix")
    for level in range(LEVELS):
        shift = LEVEL_BITS * (LEVELS - 1 - level)
        prefix = F.shiftright("mix_hash", shift + LEVEL_BITS)
        edge = plan.select(F.col("source").alias("_source"), F.col("cut").alias("_cut"), "_left")
        inside = sized.join(edge, F.col("source").eqNullSafe(F.col("_source")) & (prefix == F.col("_cut")))
        buckets = inside.groupBy("_source", "_cut", "_left", F.shiftright("mix_hash", shift).alias("_bucket")).agg(
            F.sum("size").alias("_size")
        )
        filled = F.sum("_size").over(Window.partitionBy("_source").orderBy("_bucket"))
        crossed = (
            buckets.withColumn("_filled", filled)
            .where((F.col("_filled") > F.col("_left")) & (F.col("_left") > 0))
            .groupBy("_source")
            .agg(F.min(F.struct("_bucket", "_filled", "_size")).alias("_edge"))
        )
        found = plan.join(crossed, F.col("source").eqNullSafe(F.col("_source")), "left")
        rest = F.col("_left") - (F.col("_edge._filled") - F.col("_edge._size"))
        bucket = F.col("_edge._bucket")
        if level == LEVELS - 1:
            bucket = bucket + F.when(rest * 2 > F.col("_edge._size"), 1).otherwise(0)
        plan = stored(
            found.select(
                "source", "source_size", "target", "whole",
                F.coalesce(rest, F.lit(0.0)).alias("_left"),
                F.coalesce(bucket, F.shiftleft("cut", LEVEL_BITS)).cast("long").alias("cut"),
            ),
            "mix",
        )
    return plan.drop("_left")


def copies_taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and ``copies``: how often the mix takes each row (with source and mix_hash)."""
    sources = plan.withColumnRenamed("source", "_source")
    kept = rows.drop("source_size", "target", "copies")
    joined = kept.join(sources, F.col("source").eqNullSafe(F.col("_source")), "left")
    extra = F.when(F.col("mix_hash") < F.col("cut"), 1).otherwise(0)
    return joined.withColumn("copies", (F.col("whole") + extra).cast("long")).drop("_source", "whole", "cut")


def sized_documents(docs: DataFrame) -> DataFrame:
    """The few columns that the mix is planned from: doc_id, source, size (words) and mix_hash."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mix_hash(F.col("doc_id")).alias("mix_hash"))


def mix_documents(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often each counts in an epoch."""
    plan = mix_plan(stored(sized_documents(docs), "mix"), share=share)
    taken = copies_taken(docs.withColumn("mix_hash", mix_hash(F.col("doc_id"))), plan)
    return taken.where("copies > 0").select(*[c for c in docs.columns if c != "copies"], "copies")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed to their weights."""
    sized = stored(sized_documents(read_table(spark, tables_dir, "documents")), "mix")
    taken = copies_taken(sized, mix_plan(sized))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
