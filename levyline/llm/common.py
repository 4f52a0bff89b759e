"""What the corpus operators share: reading tables, stored intermediate results and word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.sources.storage import run_folder, stored, stored_at
from levyline.sources.tables import TableFolder

#: One character of a word: anything but a space, tab, line feed, vertical tab, form feed or return.
WORD_CHAR = r"[^\x20\x09-\x0D]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return TableFolder(spark, tables_dir).read(name)


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function like ``stored`` for large tables that only the block reads; their folders go when it ends."""
    paths: list[str] = []

    def store(df: DataFrame) -> DataFrame:
        paths.append(run_folder(spark, purpose))
        return stored_at(df, paths[-1])

    try:
        yield store
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_CHAR + "+")), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def sample_by_slots(rows: DataFrame, key: str, slots: int, by: str | None = None) -> DataFrame:
    """At most about ``slots`` rows (for each value of ``by``), the same on every run.

    Keys hash into slots and the smallest hash of each slot is chosen. Only
    hashes are compared before the chosen rows are read, and only they reach
    the driver.
    """
    place = F.xxhash64(F.lit("sample"), F.col(key))
    group = [F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).alias("_slot"), *([F.col(by)] if by else [])]
    chosen = rows.groupBy(*group).agg(F.min(place).alias("_place")).collect()
    return rows.where(place.isin([r["_place"] for r in chosen]))
