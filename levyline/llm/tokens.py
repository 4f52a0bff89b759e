"""Exact token counts of whole texts, kept for every prefix.

The tokenizer merges pairs of neighbouring symbols by rank. What it makes of a
prefix follows from what it makes of shorter ones: the last token of a prefix
is the only vocabulary entry ending there that the merges keep apart from the
last token before it. One pass over a word therefore gives the exact count at
the end of each of its characters, and no prefix is ever encoded. White space
is dropped and nothing is merged across it, so the counts at the ends of words
are running sums; truncation and budget questions are searches in them, and in
the characters of the one word that a cut falls into. Only such words need the
pass over their characters. Words repeat, so a Python worker keeps the count of
each distinct word while its bounded cache lasts.

Defined results: a null text counts as empty, 0 bytes and 0 tokens. Special
tokens written in a text are counted as the tokenizer's library does by
default. A text without white space is one long word. A prefix never ends
between a letter and its combining marks. Columns that the functions add
replace input columns of the same name.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate
from unicodedata import combining, is_normalized

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from levyline.llm.common import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
LIMIT = 2048
#: Distinct words whose counts a Python worker remembers; beyond that it starts anew.
CACHED_WORDS = 1_000_000
#: Pairs of neighbouring tokens that a Python worker remembers; beyond that it starts anew.
CACHED_PAIRS = 1_000_000
NEVER = 1 << 60


class Merges:
    """The tokenizer's merges, asked which tokens can end a prefix."""

    def __init__(self, model: dict):
        self._end = model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._made = {a + b: (a, b) for a, b in reversed(pairs)}
        self._apart: dict[tuple[str, str], bool] = {}
        self._rights: dict[str, list[tuple[str, int]]] = {}
        self._lefts: dict[str, list[tuple[str, int]]] = {}
        ends: dict[str, list[str | None]] = {}
        for token in model["vocab"]:
            if self._reached(token):
                last = token.endswith(self._end)
                ends.setdefault(token.removesuffix(self._end), [None, None])[last] = token
        self._tokens = ahocorasick.Automaton()
        for text, found in ends.items():
            self._tokens.add_word(text, (len(text), *found))
        self._tokens.make_automaton()

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """Symbols that stand at one edge of a token while it is merged, and the rank of the merge that ends each."""
        known = (self._lefts, self._rights)[side]
        if token not in known:
            edge, until, symbol = [], NEVER, token
            while True:
                edge.append((symbol, until))
                if symbol not in self._made:
                    break
                parts = self._made[symbol]
                until, symbol = self._ranks[parts], parts[side]
            known[token] = edge
        return known[token]

    def _crossed(self, left: str, right: str, before: int) -> bool:
        """Whether a merge of a rank below ``before`` joins symbols of two neighbouring tokens.

        Equal pairs merge from the left, so the left token's own merge wins a tie and the right one's loses it.
        """
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = self._ranks.get((a, b), NEVER)
                if rank < before and rank < a_until and rank <= b_until:
                    return True
        return False

    def _reached(self, token: str) -> bool:
        """Whether the merges make this token of its own text."""
        parts = self._made.get(token)
        return parts is None or not self._crossed(*parts, self._ranks[parts])

    def _follow(self, left: str, right: str) -> bool:
        """Whether both tokens stay as they are side by side."""
        if len(self._apart) > CACHED_PAIRS:
            self._apart.clear()
        found = self._apart[left, right] = not self._crossed(left, right, NEVER)
        return found

    def counts(self, symbols: str) -> list[int]:
        """Tokens of every prefix of one piece of a word, from the empty one on."""
        size, known = len(symbols) + 1, self._apart.get
        # Up to each symbol: the last token and the count while the word goes on, and the count if it ends there.
        lasts, inner, whole = [""] * size, [0] * size, [0] * size
        for at, (length, inside, last) in self._tokens.iter(symbols):
            end = at + 1
            start = end - length
            before = lasts[start]
            if start and not before:
                continue
            if inside and not inner[end]:
                if not start or (known((before, inside)) or (known((before, inside)) is None and self._follow(before, inside))):
                    lasts[end], inner[end] = inside, inner[start] + 1
            if last and not whole[end]:
                if not start or (known((before, last)) or (known((before, last)) is None and self._follow(before, last))):
                    whole[end] = inner[start] + 1
        return whole


class WordCounts(dict):
    """Tokens of one word (bytes without ASCII white space), encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        described = json.loads(tokenizer.to_str())
        if described["model"]["type"] != "BPE" or not described["model"]["end_of_word_suffix"]:
            raise ValueError("Prefix counts need a byte-pair tokenizer that marks the ends of words")
        if tokenizer.encode("a \n a", add_special_tokens=False).ids != 2 * tokenizer.encode("a", add_special_tokens=False).ids:
            raise ValueError("Prefix counts need a tokenizer that drops white space")
        self._tokenizer, self._model = tokenizer, described["model"]
        self._normal, self._split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in described["added_tokens"]), key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self]
        texts = [w.decode("utf-8", "replace") for w in new]
        for word, coded in zip(new, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self[word] = len(coded)

    def __missing__(self, word: bytes) -> int:
        self.learn({word})
        return self[word]

    @cached_property
    def _merges(self) -> Merges:
        return Merges(self._model)

    def prefixes(self, word: bytes) -> list[int]:
        """Tokens at the end of each character of a word, from the empty prefix on."""
        text = word.decode("utf-8", "replace")
        found, start = [0], 0
        for special in self._special.finditer(text):
            # A prefix that cuts a special token is ordinary text.
            plain = self._plain(text[start : special.end() - 1])
            before = found[-1]
            found += [before + n for n in plain[1:]]
            found.append(before + plain[special.start() - start] + 1)
            start = special.end()
        rest = self._plain(text[start:])
        return found + [found[-1] + n for n in rest[1:]]

    def _plain(self, text: str) -> list[int]:
        """Tokens of every prefix of a text without special tokens; inside a combined letter, those before it."""
        normal, places = self._normal(text), None
        if not text.isascii() and (len(normal) != len(text) or not is_normalized("NFC", text)):
            normal, places = self._aligned(text)
        counts, before, filled = [0] * (len(normal) + 1), 0, 0
        for piece, (start, end) in self._split(normal):
            for i in range(filled + 1, start + 1):
                counts[i] = before
            own = self._merges.counts(piece)
            ends = range(1, len(own)) if len(piece) == end - start else accumulate(len(c.encode()) for c in normal[start:end])
            counts[start + 1 : end + 1] = [before + own[at] for at in ends]
            if end - start > 2 and normal[start] == "'" and normal[start + 1].isalpha():
                # A contraction that is cut is an apostrophe and a letter, not one piece.
                counts[start + 2] = before + sum(self._merges.counts(p)[-1] for p, _ in self._split(normal[start : start + 2]))
            before, filled = before + own[-1], end
        for i in range(filled + 1, len(counts)):
            counts[i] = before
        return counts if places is None else [counts[p] for p in places]

    def _aligned(self, text: str) -> tuple[str, list[int]]:
        """The normal form, and the place in it that each prefix of the text reaches."""
        parts, places, size, start = [], [0], 0, 0
        for i in range(1, len(text) + 1):
            if i < len(text) and (combining(text[i]) or 0x1160 <= ord(text[i]) < 0x1200):
                places.append(size)
                continue
            parts.append(self._normal(text[start:i]))
            size, start = size + len(parts[-1]), i
            places.append(size)
        return "".join(parts), places


_known: dict[int, WordCounts] = {}


def word_counts(model: str) -> WordCounts:
    """The counts that this Python worker has gathered for a tokenizer, kept from task to task."""
    key = hash(model)
    if key not in _known:
        _known.clear()
        _known[key] = WordCounts(Tokenizer.from_str(model))
    return _known[key]


class PrefixCounts:
    """Exact token counts of one text at every prefix that a question may ask for."""

    def __init__(self, text: bytes, counts: WordCounts):
        self._text = text
        self._words = text.split()
        self._counts = counts
        sizes = np.fromiter(map(counts.__getitem__, self._words), dtype=np.int64, count=len(self._words))
        self.upto = np.concatenate(([0], np.cumsum(sizes)))

    @property
    def total(self) -> int:
        return int(self.upto[-1])

    def at(self, n_bytes: int) -> int:
        """Tokens of the whole characters in the first ``n_bytes`` bytes."""
        words = self._text[:n_bytes].decode("utf-8", "ignore").encode().split()
        if not words:
            return 0
        cut = self._counts.prefixes(self._words[len(words) - 1])
        return int(self.upto[len(words) - 1]) + cut[len(words[-1].decode())]

    def words_within(self, budget: int) -> int:
        """How many whole words from the start fit into ``budget`` tokens."""
        return bisect_right(self.upto, budget) - 1

    def cut_word(self, budget: int) -> str:
        """What still fits of the first word that doesn't fit as a whole."""
        words = self.words_within(budget)
        if words == len(self._words):
            return ""
        left, counts = budget - int(self.upto[words]), self._counts.prefixes(self._words[words])
        fits = next(i for i in range(len(counts) - 1, -1, -1) if counts[i] <= left)
        return self._words[words].decode("utf-8", "replace")[:fits]


def token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = LIMIT) -> DataFrame:
    """Add n_bytes, n_tokens, over_limit and what fits the limit.

    ``words_within_limit`` counts the whole words that fit from the start, and
    ``cut_word`` is the part of the next word that still does. The tokenizer
    file is read where the job is started and sent to the executors, a few
    megabytes at most.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("words_within_limit", pa.int64()), ("cut_word", pa.string())]

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        counts = word_counts(model.value)
        for batch in batches:
            rows = []
            for cell in batch.cast(pa.binary()):
                content = cell.as_py() or b""
                if len(counts) > CACHED_WORDS:
                    counts.clear()
                counts.learn(set(content.split()))
                prefixes = PrefixCounts(content, counts)
                rows.append((len(content), prefixes.total, prefixes.words_within(limit), prefixes.cut_word(limit)))
            columns = list(zip(*rows)) or [()] * len(fields)
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields)], [n for n, _ in fields])

    counted = F.arrow_udf(count, "n_bytes long, n_tokens long, words_within_limit long, cut_word string")
    out = docs.withColumn("_counted", counted(F.col(text)))
    return out.withColumns(
        {name: F.col(f"_counted.{name}") for name, _ in fields} | {"over_limit": F.col("_counted.n_tokens") > limit}
    ).drop("_counted")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token count of every document, and which exceed a context of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit", "words_within_limit", "cut_word")
