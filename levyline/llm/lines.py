"""Drop lines that earlier documents already hold.

Each task hashes the lines of its documents into two Bloom filters, one for
lines seen once and one for lines seen again. Merged over all tasks, the second
filter holds every line of two or more documents, and a few others by chance.
Only lines that it suspects are shuffled, to be confirmed by their exact text
and to find the first document that holds each. Both filters have a fixed size
(``FILTER_BITS``), so what is sent to every task never grows; a corpus that
fills them raises the number of suspects, never changes the result.

Defined results: a null or empty text is one empty line; repeated rows of one
document count as that document; rows without doc_id keep all their lines and
are nobody's first. Columns that the functions add replace input columns of
the same name.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm.common import read_table, scratch, stored

MIN_CHARS = 10
FILTER_BITS = 28
SEGMENT_BITS = 20
#: Line hashes that a task gathers before it hands on what they set in the filters.
GATHERED = 2_000_000
BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line stripped of blanks, A to Z in lower case; None if shorter than ``min_chars`` characters."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return key


def document_keys(content: bytes, min_chars: int) -> set[bytes]:
    return {k for line in content.split(b"\n") if (k := line_key(line, min_chars)) is not None}


def filter_places(hashes: np.ndarray) -> np.ndarray:
    """The two bits of the filter that each 64-bit hash sets."""
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return np.concatenate((hashes & mask, (hashes >> np.uint64(64 - FILTER_BITS)) & mask)).astype(np.uint32)


def _hashes(keys) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), dtype=np.uint64)


def _repeated_bits(docs: DataFrame, min_chars: int) -> DataFrame:
    """The filter of repeated lines in segments: (segment, bits), compressed."""

    def marks(gathered: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        hashes, seen = np.unique(np.concatenate(gathered or [np.empty(0, np.uint64)]), return_counts=True)
        rows: dict[int, list[bytes]] = {}
        for again in (0, 1):
            places = np.unique(filter_places(hashes[(seen > 1) == again]))
            cuts = np.flatnonzero(np.diff(places >> SEGMENT_BITS)) + 1
            for part in np.split(places, cuts):
                if len(part):
                    rows.setdefault(int(part[0] >> SEGMENT_BITS), [b"", b""])[again] = part.tobytes()
        once, twice = [r[0] for r in rows.values()], [r[1] for r in rows.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows, pa.int32()), pa.array(once, pa.binary()), pa.array(twice, pa.binary())], ["segment", "once", "twice"]
        )

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        for batch in batches:
            for cell in batch.column("text").cast(pa.binary()):
                gathered.append(_hashes(document_keys(cell.as_py() or b"", min_chars)))
            if sum(map(len, gathered)) > GATHERED:
                yield from marks(gathered)
                gathered = []
        yield from marks(gathered)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come ordered by segment; one segment's two filters are in memory at a time."""

        def done(segment: int, twice: np.ndarray) -> pa.RecordBatch:
            bits = zlib.compress(np.packbits(twice, bitorder="little").tobytes(), 1)
            return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([bits], pa.binary())], ["segment", "bits"])

        current, seen, twice = None, None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] != current:
                    if current is not None:
                        yield done(current, twice)
                    current = row["segment"]
                    seen, twice = np.zeros(1 << SEGMENT_BITS, bool), np.zeros(1 << SEGMENT_BITS, bool)
                inside = np.uint32((1 << SEGMENT_BITS) - 1)
                once, again = (np.frombuffer(row[c], np.uint32) & inside for c in ("once", "twice"))
                twice[once[seen[once]]] = True
                twice[again] = True
                seen[once] = True
                seen[again] = True
        if current is not None:
            yield done(current, twice)

    partial = docs.select("text").mapInArrow(mark, "segment int, once binary, twice binary")
    by_segment = partial.repartition("segment").sortWithinPartitions("segment")
    return by_segment.mapInArrow(merge, "segment int, bits binary")


def suspected_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, key, hash) of every line that may stand in two or more documents; ``hash`` is that of the key."""
    parts = {r.segment: bytes(r.bits) for r in _repeated_bits(docs, min_chars).collect()}
    repeated = docs.sparkSession.sparkContext.broadcast(parts)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for segment, packed in repeated.value.items():
            start = segment << (SEGMENT_BITS - 3)
            bits[start : start + (1 << (SEGMENT_BITS - 3))] = np.frombuffer(zlib.decompress(packed), np.uint8)
        for batch in batches:
            found, rows, marks = [], [], [np.empty(0, np.uint64)]
            for i, cell in enumerate(batch.column("text").cast(pa.binary())):
                keys = list(document_keys(cell.as_py() or b"", min_chars))
                hashes = _hashes(keys)
                places = filter_places(hashes)
                hit = (bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1
                hit = np.flatnonzero(hit[: len(keys)] & hit[len(keys) :])
                found += [keys[k] for k in hit]
                rows += [i] * len(hit)
                marks.append(hashes[hit])
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            hashes = pa.array(np.concatenate(marks).view(np.int64))
            yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.binary()), hashes], ["doc_id", "key", "hash"])

    rows = docs.where("doc_id is not null").select("doc_id", "text")
    return rows.mapInArrow(suspects, f"doc_id {kind}, key binary, hash long")


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Replace ``text`` by the text without lines that a smaller doc_id holds; add n_lines and n_dropped.

    Lines are compared without surrounding blanks and with A to Z in lower
    case. Lines shorter than ``min_chars`` characters always stay. Documents
    are compared by whole lines; only within a document does a 64-bit hash say
    which of its lines go. Spark sends these hashes to the texts while they are
    few and shuffles both by document when they are not.
    """
    with scratch(docs.sparkSession, "lines") as store:
        suspects = store(suspected_lines(docs, min_chars))
        first = suspects.groupBy("key").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where("_first < _last")
        later = suspects.join(store(first).drop("_last"), "key").where("doc_id > _first")
        dropped = stored(later.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("hash").alias("_gone")), "lines")

    def rewrite(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts.cast(pa.binary()), hashes):
            lines = (text.as_py() or b"").split(b"\n")
            gone = {h % 2**64 for h in gone.as_py() or ()}
            kept = [x for x in lines if xxhash.xxh3_64_intdigest(x.strip(BLANKS).lower()) not in gone] if gone else lines
            out.append((b"\n".join(kept) if gone else text.as_py(), len(lines), len(lines) - len(kept)))
        text, n_lines, n_dropped = zip(*out) if out else ((), (), ())
        arrays = [pa.array(text, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
        return pa.StructArray.from_arrays(arrays, ["text", "n_lines", "n_dropped"])

    rewritten = F.arrow_udf(rewrite, "text string, n_lines long, n_dropped long")
    joined = docs.join(dropped, F.col("doc_id") == F.col("_doc"), "left")
    done = joined.withColumn("_done", rewritten("text", "_gone")).drop("_doc", "_gone")
    return done.withColumns({c: F.col(f"_done.{c}") for c in ("text", "n_lines", "n_dropped")}).drop("_done")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many are repeats of earlier documents, and a digest of what is kept."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
