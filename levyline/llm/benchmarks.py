"""Find benchmark items inside documents, verbatim or nearly so.

Windows as long as an item slide over each document. A window is fingerprinted
by SimHash over its five-word shingles, and blocks of the fingerprint look up
items: two fingerprints within ``RADIUS`` bits differ by at most two bits in
some block, and the index holds every item under each block's value and all
values up to two bits away, so none within the radius is missed. What is found
is verified exactly, by the weighted Jaccard similarity of the shingles, each
weighing as often as it occurs. Windows that hold too few shingles of any item
to pass that test are never fingerprinted. A document shorter than an item is
one window.

Benchmarks are small and searched as queries, ``SLICE`` items at a time, so
what is sent to each task is bounded whatever the benchmark's size.

Defined results: words are compared in lower case without punctuation; items
shorter than five words are too common to prove a leak and are ignored, as are
null ones; a null or short text has no leaks; repeated items are reported
apart. Columns that the functions add replace input columns of the same name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm.common import read_table
from levyline.llm.shingles import BLANKS, PUNCTUATION, among, shingles, word_hashes

WORDS = 5
SIMILARITY = 0.8
BLOCKS = 8
RADIUS = 3 * BLOCKS - 1
SLICE = 20_000
#: Pairs of a window and an item that are looked up at a time.
PAIRS = 1 << 19
#: Windows of a text that are fingerprinted at a time.
WINDOWS = 4096
FOUND = "array<struct<item_id:long,start_word:long,end_word:long,distance:int,similarity:double>>"


def text_words(texts: list[str | None]):
    return word_hashes([(t or "").lower().encode() for t in texts], BLANKS + PUNCTUATION)


def _bit_sums(runs: np.ndarray) -> np.ndarray:
    """Running sums of the shingles' 64 bits, each counted as +1 or -1."""
    bits = np.unpackbits(runs.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1)


def simhash(runs: np.ndarray) -> np.ndarray:
    """Fingerprint of a whole text's shingles, as eight bytes."""
    return _fingerprints(_bit_sums(runs)[-1:])[0]


def weighted_jaccard(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def _window_fingerprints(runs: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of the windows of ``width`` shingles at ``starts``; only their own parts of the text are summed."""
    cuts = np.flatnonzero(np.diff(starts) > width) + 1
    found = []
    for near in np.split(starts, cuts):
        for some in np.split(near, range(WINDOWS, len(near), WINDOWS)):
            sums = _bit_sums(runs[some[0] : some[-1] + width])
            found.append(_fingerprints(sums[some - some[0] + width] - sums[some - some[0]]))
    return np.concatenate(found)


@dataclass
class _Length:
    """Items of one length: their fingerprints, and which of them each block value looks up."""

    ids: list[int]
    counts: list[Counter]
    prints: np.ndarray
    blocks: np.ndarray

    def near(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows and items whose fingerprints are within ``radius``, and their distances."""
        found, step = [], max(1, PAIRS // len(self.ids))
        for first in range(0, len(prints), step):
            some = prints[first : first + step]
            looked_up = self.blocks[0, some[:, 0]]
            for block in range(1, BLOCKS):
                looked_up = looked_up | self.blocks[block, some[:, block]]
            window, item = np.nonzero(looked_up)
            distance = np.bitwise_count(some[window] ^ self.prints[item]).sum(axis=1)
            near = distance <= radius
            found.append((window[near] + first, item[near], distance[near]))
        return tuple(np.concatenate(c) for c in zip(*found))


class BenchmarkIndex:
    def __init__(self, items: list[tuple[int, str]]):
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for (item, _), words in zip(items, text_words([t for _, t in items])):
            if len(words) >= WORDS:
                by_length.setdefault(len(words), []).append((item, shingles(words, WORDS)))
        self._lengths = {n: self._index(found) for n, found in by_length.items()}
        every = [runs for found in by_length.values() for _, runs in found]
        self._known = np.unique(np.concatenate(every)) if every else np.empty(0, np.uint64)
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self._known >> np.uint64(44)] = True

    @staticmethod
    def _index(found: list[tuple[int, np.ndarray]]) -> _Length:
        prints = np.stack([simhash(runs) for _, runs in found])
        blocks = np.zeros((BLOCKS, 256, len(found)), bool)
        near = np.flatnonzero(np.bitwise_count(np.arange(256)) <= 2).astype(np.uint8)
        for block in range(BLOCKS):
            for change in near:
                blocks[block, prints[:, block] ^ change, np.arange(len(found))] = True
        return _Length([i for i, _ in found], [Counter(runs.tolist()) for _, runs in found], prints, blocks)

    def search(self, words: np.ndarray, radius: int = RADIUS, similarity: float = SIMILARITY) -> list[dict]:
        """The best window of each item that the document holds."""
        if len(words) < WORDS or not len(self._known):
            return []
        runs = shingles(words, WORDS)
        hits = np.flatnonzero(self._maybe[runs >> np.uint64(44)])
        hits = hits[among(runs[hits], self._known)]
        if not len(hits):
            return []
        held = np.zeros(len(runs) + 1, np.int64)
        held[hits + 1] = 1
        held, best = np.cumsum(held), {}
        for length, items in self._lengths.items():
            size = length - WORDS + 1
            width = min(size, len(runs))
            starts = np.flatnonzero(held[width:] - held[:-width] >= similarity * size)
            if not len(starts):
                continue
            window, item, distance = items.near(_window_fingerprints(runs, starts, width), radius)
            for w, i, d in sorted(zip(window, item, distance.tolist()), key=lambda x: x[2]):
                if (i, length) in best and best[i, length]["similarity"] == 1.0:
                    continue
                start = int(starts[w])
                score = weighted_jaccard(Counter(runs[start : start + width].tolist()), items.counts[i])
                if score >= similarity and score > best.get((i, length), {"similarity": 0.0})["similarity"]:
                    place = {"item_id": items.ids[i], "start_word": start, "end_word": start + width + WORDS - 1}
                    best[i, length] = place | {"distance": d, "similarity": score}
        return list(best.values())


def _searcher(items: Broadcast):
    """A column function that searches texts for one slice of the benchmark."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = BenchmarkIndex(items.value)
        fields = [("item_id", pa.int64()), ("start_word", pa.int64()), ("end_word", pa.int64())]
        kind = pa.list_(pa.struct([*fields, ("distance", pa.int32()), ("similarity", pa.float64())]))
        for texts in batches:
            yield pa.array([index.search(words) for words in text_words(texts.to_pylist())], kind)

    return F.arrow_udf(search, FOUND)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks``: the benchmark items (item_id, text) that each document's text holds, and where."""
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    slices = 1 + items.count() // SLICE
    found = []
    for k in range(slices):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).orderBy("item_id", "text")
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in own.collect()])
        found.append(_searcher(sent)("text"))
    return docs.withColumn("leaks", F.concat(*found))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold: one row for each document and item."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
