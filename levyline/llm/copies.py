"""Keep one document of each set of identical texts, by an extendible-hash index in shared files.

Texts hash to 64-bit keys. Only keys that occur twice or more enter the index.
Its directory maps the leading bits of a key to a bucket: it starts with two
slots, and while a bucket holds more text than ``CAPACITY`` the directory
doubles and that bucket splits in two, so common prefixes are dealt out finely
and rare ones share a bucket. Each bucket has one owner task, which reads its
range of keys in order, chains the different texts of a key and compares them
byte for byte. Tasks fold the copies they see before they send a text on, so an
owner gets a text once for each batch of rows, however many copies there are.

Defined results: a null text counts as empty; of equal texts the row with the
largest doc_id stays; rows that repeat this doc_id all stay; a row without
doc_id is counted but never stays, and its ``keep_id`` is null if no copy has
an id; texts without a copy keep themselves. Only ``doc_id`` and ``text`` are
read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm.common import read_table, stored

#: Bytes of different texts that a bucket may hold before it splits.
CAPACITY = 64 << 20
#: Bits of a key that the directory may use at most: 65,536 slots.
DEPTH = 16


def grow_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each directory slot, for the load of each of the finest slots (a power of two, two at least).

    A bucket that is still overfull when the directory cannot double any more
    stays as it is; its owner reads more rows, in order, and needs no more memory.
    """
    slots = np.arange(2)
    while len(slots) < len(loads):
        full = np.bincount(slots, loads.reshape(len(slots), -1).sum(axis=1)) > capacity
        if not full.any():
            break
        slots = np.repeat(slots, 2)
        moved = full[slots] & (np.arange(len(slots)) % 2 == 1)
        slots[moved] = len(full) + np.arange(moved.sum())
    return slots


def _slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth)


def _with_buckets(repeated: DataFrame, capacity: int) -> DataFrame:
    """(key, bucket) of every key in the index; ``repeated`` has each key's bytes."""
    loads = np.zeros(1 << DEPTH)
    for slot, load in repeated.groupBy(_slot(DEPTH)).agg(F.sum("bytes")).collect():
        loads[slot] = load
    slots = grow_directory(loads, capacity)
    directory = repeated.sparkSession.createDataFrame(list(enumerate(slots.tolist())), "slot long, bucket long")
    depth = len(slots).bit_length() - 1
    return repeated.join(F.broadcast(directory), _slot(depth) == F.col("slot")).select("key", "bucket")


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text of a batch: its largest doc_id and how many rows have it."""
    for batch in batches:
        folded = pa.Table.from_batches([batch]).group_by(["bucket", "key", "text"], use_threads=False)
        folded = folded.aggregate([("doc_id", "max"), ([], "count_all")])
        yield from folded.select(["bucket", "key", "text", "doc_id_max", "count_all"]).rename_columns(["bucket", "key", "text", "keep_id", "group_size"]).to_batches()


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come ordered by key; only the different texts of one key are in memory at a time."""
    names = ["key", "text_sha256", "keep_id", "group_size"]
    key, chain = None, []
    for batch in batches:
        done = []
        for own, text, keep, size in zip(*(batch.column(c) for c in ("key", "text", "keep_id", "group_size"))):
            own, text, keep, size = own.as_py(), text.as_buffer(), keep.as_py(), size.as_py()
            if own != key:
                done += [(key, *entry) for entry in chain]
                key, chain = own, []
            entry = next((e for e in chain if text.equals(e[0])), None)
            if entry is None:
                chain.append([text, keep, size])
            else:
                entry[1] = max((i for i in (entry[1], keep) if i is not None), default=None)
                entry[2] += size
        yield _entries(done, batch.schema.field("keep_id").type, names)
    if chain:
        yield _entries([(key, *entry) for entry in chain], batch.schema.field("keep_id").type, names)


def _entries(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    keys, texts, keep, sizes = zip(*rows) if rows else ((), (), (), ())
    digests = [hashlib.sha256(t).hexdigest() for t in texts]
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests, pa.string()), pa.array(keep, kind), pa.array(sizes, pa.int64())], names)


def index_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(key, text_sha256, keep_id, group_size) of every text whose key occurs twice or more, in shared files."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = _keyed(docs)
    repeated = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.max(F.octet_length("text")).alias("bytes")).where("rows > 1")
    placed = stored(_with_buckets(stored(repeated, "copies"), capacity), "copies")
    texts = keyed.join(placed, "key").select("bucket", "key", "text", "doc_id")
    folded = texts.mapInArrow(_fold, f"bucket long, key long, text string, keep_id {kind}, group_size long")
    owned = folded.repartition("bucket").sortWithinPartitions("key").drop("bucket")
    return stored(owned.mapInArrow(_own, f"key long, text_sha256 string, keep_id {kind}, group_size long"), "copies")


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("key"))


def find_copies(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """For every row: keep_id, the copy that stays, group_size, whether the row itself is kept, and its text's digest.

    The texts of a key are told apart by their digests, so no text is sent to the index.
    """
    index = index_copies(docs, capacity)
    rows = _keyed(docs).select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    found = rows.join(index, ["key", "text_sha256"], "left").withColumn("keep_id", keep)
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return found.select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).alias("group_size"), kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each set of identical texts stays."""
    return find_copies(read_table(spark, tables_dir, "documents"))
