"""Joins that attach policy and placement to sale lines.

Each join is a left join on the dimension's key, one-to-one because the
dimension was reduced to one row per key (and per date segment) first. No
broadcast is forced on dimensions that grow with the business (SKUs,
devices): Spark's size estimate and adaptive execution broadcast them while
they are small and fall back to a sort-merge join, with skewed partitions
split, when they are not. Fixed policy tables go through
:func:`bounded_broadcast`, which checks their row count first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.functions.taxability import classify_label


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count reads only the small table. Above the bound the frame is
    returned unchanged and the planner picks a shuffle join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def attach_class(lines: DataFrame, classes: DataFrame, sku: str = "sku") -> DataFrame:
    """Add ``class``, ``label`` and ``taxability`` by SKU; an unknown SKU is Taxable with null class."""
    c = classes.select(F.col("sku").alias("_cls_sku"), "class", "label")
    joined = lines.join(c, F.col(sku) == F.col("_cls_sku"), "left").drop("_cls_sku")
    return joined.withColumn("taxability", classify_label(F.col("label")))


def attach_segment(
    lines: DataFrame,
    segments: DataFrame,
    line_key: str,
    segment_key: str,
    on_date: Column,
    columns: list[str],
    prefix: str,
) -> DataFrame:
    """Left join to the segment of the same key whose [seg_from, seg_to] holds ``on_date``.

    Each key is one row holding its segments as an array, in which the line's
    date finds its own; segments of one key never overlap. So lines meet at
    most one row each, by an equality on the key, and a small table stays
    small enough to be sent to every task whatever it was built from.
    """
    held = F.struct("seg_from", "seg_to", *columns)
    timeline = segments.groupBy(F.col(segment_key).alias(f"{prefix}key")).agg(F.array_sort(F.collect_list(held)).alias(f"{prefix}held"))
    found = F.get(F.filter(f"{prefix}held", lambda s: (on_date >= s.seg_from) & (on_date <= s.seg_to)), F.lit(0))
    joined = lines.join(timeline, F.col(line_key) == F.col(f"{prefix}key"), "left").withColumn(f"{prefix}in", found)
    return joined.withColumns({c: F.col(f"{prefix}in.{c}") for c in columns}).drop(*(f"{prefix}{x}" for x in ("key", "held", "in")))
