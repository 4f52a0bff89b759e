"""Make export lines distinct without shuffling them.

Lines that share (source_file, row_no) are copies, and few lines have one. So
the copied row numbers are looked up first, 64 of them as the bits of one
number, and kept as a small table that Spark sends to the lines. Only copied
lines are then shuffled to be made distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyline.sources.storage import stored

#: Row numbers of a section share one row in the table of copies: 2 to the power of this many.
SECTION_BITS = 14
#: With more copies than this a section counts as copied whole.
LISTED = 256


def copied_rows(lines: DataFrame) -> DataFrame:
    """(copied_file, section, copied): row numbers found more than once, per section of a file; null stands for all."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("row_no").bitwiseAND(F.lit(63)).cast("int"))
    blocks = lines.groupBy("source_file", F.shiftright(F.col("row_no").cast("bigint"), 6).alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(bit).alias("seen"), F.bit_xor(bit).alias("odd")
    )
    # A row number found twice is in ``seen`` and not in ``odd``. If that does not explain all rows, some came more often.
    even = F.col("seen").bitwiseAND(F.bitwise_not("odd"))
    twice = F.when(F.col("n") == F.bit_count("seen") + F.bit_count(even), even).otherwise(F.col("seen"))
    copied = blocks.where(F.col("n") > F.bit_count("seen")).withColumn("twice", twice)
    rows = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("twice", i) == 1), lambda i: F.col("block") * 64 + i
    )
    sections = copied.groupBy(F.col("source_file").alias("copied_file"), F.shiftright("block", SECTION_BITS - 6).alias("section"))
    found = sections.agg(F.flatten(F.collect_list(rows)).alias("copied"))
    return found.withColumn("copied", F.when(F.size("copied") <= LISTED, F.col("copied")))


def distinct_rows(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``lines``, with copies once. Lines without a file or row number are compared by all ``columns``."""
    copied = stored(copied_rows(lines), "copies")
    keyless = F.col("source_file").isNull() | F.col("row_no").isNull()
    section = F.shiftright(F.col("row_no").cast("bigint"), SECTION_BITS)
    marked = lines.join(copied, (F.col("source_file") == F.col("copied_file")) & (section == F.col("section")), "left")
    listed = F.coalesce(F.array_contains("copied", F.col("row_no").cast("bigint")), F.lit(True))
    again = keyless | (F.col("copied_file").isNotNull() & listed)
    return marked.where(~again).select(*columns).unionByName(marked.where(again).select(*columns).distinct())
