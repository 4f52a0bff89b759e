"""Align the tokens of two tokenizers over the same texts and count which tokens end together.

Everything between the tokenizers and the result works on whole Arrow columns:
token lists are flattened with the row each came from, running sums of token
lengths give each token's end inside its document, and a hash join on
(document, end) finds the pairs that end together. Such pairs cut both
sequences into groups that cover the same bytes. Each task counts its pairs
with an Arrow group-by and Spark adds the counts up.

Tokens that end together are suffixes of one another, so there are never more
distinct pairs than bytes in both vocabularies: the table of pair counts that
every task receives is a few megabytes, whatever the corpus's size.

Defined results: texts that are null, empty or not restored byte for byte by
both tokenizers have no tokens, zero counts and an empty digest; rows that
repeat a document are counted as often as they occur; special tokens written
in a text are plain text. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from levyline.llm.common import read_table, stored

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: How the byte-level tokenizer splits a text before it joins characters.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text aligned at a time, unless a single text is longer.
SLICE = 1 << 20
#: Links read at a time, and distinct pairs that a task gathers before it hands on their counts.
GATHERED = 1_000_000
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_ranks(model: bytes) -> dict[bytes, int]:
    """Bytes and id of every ordinary token; the file writes bytes without a printable character as others."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    content = json.loads(model)
    added = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in added}


def piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


class TokenPair:
    """Both tokenizers with the bytes of every token."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        ranks = byte_level_ranks(byte_level)
        self._byte_level = tiktoken.Encoding("byte level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = SentencePieceProcessor(model_proto=pieces)
        known = {i: b for b, i in ranks.items()}
        self._bytes = [[known.get(i, b"") for i in range(max(known) + 1)], piece_bytes(self._pieces)]
        self._lengths = [np.array([len(b) for b in side], np.int64) for side in self._bytes]
        self._bytes = [pa.array(side, pa.binary()) for side in self._bytes]
        ids = range(max(map(len, self._lengths)))
        self._written = pa.array([f"{i}{mark}" for i in ids for mark in ",|;"], pa.binary())

    def _tokens(self, texts: list[bytes]) -> list[pa.ListArray]:
        """Token ids of each text by either tokenizer; none for texts that one of them doesn't restore."""
        strings = [t.decode() for t in texts]
        coded = [[self._byte_level.encode_ordinary(" " + s) if s else [] for s in strings], self._pieces.encode(strings, num_threads=1)]
        coded = [pa.array(ids, pa.list_(pa.int32())) for ids in coded]
        whole = np.array([len(t) > 0 for t in texts], bool)
        for ids, known in zip(coded, self._bytes):
            joined = known.take(ids.flatten())
            ends = np.frombuffer(joined.buffers()[1], np.int32)[ids.offsets.to_numpy()]
            content = memoryview(joined.buffers()[2] or b"").cast("B")
            whole &= [content[a:b] == b" " + t for a, b, t in zip(ends, ends[1:], texts)]
        return [pc.if_else(pa.array(whole), ids, pa.scalar([], ids.type)) for ids in coded]

    def align(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[str], list[pa.Array]]:
        """For each text: the counts named in ``COUNTS``, the digest of its groups, and the ids that end together, packed."""
        sides, n = [], len(texts)
        for ids, lengths in zip(self._tokens(texts), self._lengths):
            doc, flat = pc.list_parent_indices(ids).to_numpy(), pc.list_flatten(ids).to_numpy()
            ends = np.cumsum(lengths[flat])
            first = np.flatnonzero(np.diff(doc, prepend=-1))
            before = np.repeat(ends[first] - lengths[flat[first]], np.diff(np.append(first, len(doc))))
            sides.append((doc, flat, ends - before))
        tables = [pa.table({"doc": doc, "end": end, name: np.arange(len(doc))}) for name, (doc, _, end) in zip("ab", sides)]
        links = tables[0].join(tables[1], ["doc", "end"], join_type="inner", use_threads=False).sort_by("a")
        last = [links[name].to_numpy() for name in "ab"]
        per_doc = np.bincount(sides[0][0][last[0]], minlength=n)
        sizes = [np.bincount(doc, minlength=n) for doc, _, _ in sides]
        linked = [self._packed(flat[at], per_doc) for (_, flat, _), at in zip(sides, last)]
        return [*sizes, per_doc, per_doc], self._digests([flat for _, flat, _ in sides], last, sizes[0] + sizes[1]), linked

    def _packed(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """One binary cell of ids for each text; two bytes an id where both vocabularies are small enough."""
        ids = ids.astype(np.uint16 if max(map(len, self._lengths)) <= 2**16 else np.uint32)
        ends = np.append(0, np.cumsum(sizes * ids.itemsize)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _digests(self, ids: list[np.ndarray], last: list[np.ndarray], sizes: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``.

        ``last`` holds the places of the tokens that end a group. A group's
        tokens of the first tokenizer stand before those of the second.
        """
        written = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        for side, other in ((0, 1), (1, 0)):
            at = np.arange(len(ids[side]))
            group = np.searchsorted(last[side], at)
            before = np.append(0, last[other] + 1)[group + side]
            marks = np.zeros(len(at), np.int64)
            marks[last[side]] = 1 + side
            written[at + before] = 3 * ids[side].astype(np.int64) + marks
        text = self._written.take(pa.array(written))
        ends = np.frombuffer(text.buffers()[1], np.int32)[np.append(0, np.cumsum(sizes))]
        content = memoryview(text.buffers()[2] or b"")
        return [hashlib.sha256(content[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def token_pair(byte_level: bytes, pieces: bytes) -> TokenPair:
    """Kept by a Python worker from task to task."""
    return TokenPair(byte_level, pieces)


def _slices(sizes: list[int], limit: int) -> Iterator[slice]:
    """Cuts rows into runs of at most ``limit`` in all, unless a single row is larger."""
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield slice(first, i)
            first, total = i, 0
        total += size
    yield slice(first, len(sizes))


def _pairs(n_links: pa.Array, a: pa.Array, b: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """The links of some rows at a time, each as one number: 2**32 times its first id plus its second."""
    sizes = n_links.to_pylist()
    for rows in _slices(sizes, GATHERED):
        packed = [b"".join(x.as_py() for x in side[rows]) for side in (a, b)]
        kind = np.uint16 if len(packed[0]) == 2 * sum(sizes[rows]) else np.uint32
        first, second = (np.frombuffer(x, kind).astype(np.int64) for x in packed)
        yield rows, first * 2**32 + second


def aligned_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per document: token counts, groups, their digest, and the packed ids ``a`` and ``b`` of tokens that end together.

    Both tokenizer files are read where the job is started and sent to the
    executors, a few megabytes at most.
    """
    models = []
    for path in (byte_level_path, piece_path):
        with open(path, "rb") as file:
            models.append(file.read())
    sent = docs.sparkSession.sparkContext.broadcast(tuple(models))
    names = ["doc_id", *COUNTS, "groups_sha256", "a", "b"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(*sent.value)
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column("text").cast(pa.binary())]
            for part in _slices([len(t) for t in texts], SLICE):
                counts, digests, linked = pair.align(texts[part])
                columns = [batch.column("doc_id")[part], *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, *linked], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(align, f"doc_id {kind}, {longs}, groups_sha256 string, a binary, b binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many links hold each pair of ids, and whether none with the same second id has more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.table({"pair": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        for batch in batches:
            for _, pairs in _pairs(*batch.columns):
                new = pa.table({"pair": pairs}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
                known = pa.concat_tables([known, new.rename_columns(["pair", "n"])]).group_by("pair", use_threads=False)
                known = known.aggregate([("n", "sum")]).rename_columns(["pair", "n"])
                if len(known) > GATHERED:
                    yield from known.to_batches()
                    known = known[:0]
        yield from known.to_batches()

    partial = aligned.select("n_links", "a", "b").mapInArrow(count, "pair long, n long")
    counts = partial.groupBy("pair").agg(F.sum("n").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.col("pair") % 2**32)))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace the linked ids by n_best, the links whose pair is its second id's commonest, and count_sum over all links."""
    table = counts.toArrow().sort_by("pair")
    sent = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

    def score(n_links: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        known, n, best = sent.value
        sums = [[], []]
        for rows, pairs in _pairs(n_links, a, b):
            at = np.searchsorted(known, pairs)
            ends = np.append(0, np.cumsum(n_links[rows].to_numpy()))
            for found, values in zip(sums, (best, n)):
                found.append(np.diff(np.append(0, np.cumsum(values[at], dtype=np.int64))[ends]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(s)) for s in sums], ["n_best", "count_sum"])

    scored = aligned.withColumn("_score", F.arrow_udf(score, "n_best long, count_sum long")("n_links", "a", "b"))
    return scored.select("doc_id", *COUNTS, "_score.n_best", "_score.count_sum", "groups_sha256")


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Counts, digest and link scores of every document; aligned ids are stored, so no text is tokenized twice."""
    aligned = stored(aligned_tokens(docs, byte_level_path, piece_path), "alignment")
    return score_links(aligned, pair_counts(aligned))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (BYTE_LEVEL_FILE, PIECE_FILE)]
    return align_tokenizers(read_table(spark, tables_dir, "documents"), *paths)
