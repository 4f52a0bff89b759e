"""Token alignment against a plain loop over both libraries, on small rows made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from levyline.llm import alignment

TEXTS = [
    "The cat sat.", "The cat sat.", "", None, "  two  spaces\n\n\tand tabs ", "naïve café – 東京 🙂", "a ▁ b", "<|endoftext|> <s> <0x41>", "nul\0l",
    " ".join(f"word{i}" for i in range(200)), "y" * 1_000, " ", "ﬁne é", "don't stop",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (alignment.BYTE_LEVEL_FILE, alignment.PIECE_FILE)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)


def byte_level_bytes(token):
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    return bytes(table[c] for c in token)


def tokens_of(text, a, b):
    """(id, end) of both token sequences; empty where a library doesn't restore the text."""
    pieces = b.encode(text)
    piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    ids = a.encode(" " + text, add_special_tokens=False).ids
    sides = [[(i, byte_level_bytes(a.id_to_token(i))) for i in ids], [(i, piece(i)) for i in pieces]]
    if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in sides):
        return [], []
    out = []
    for side in sides:
        end, found = 0, []
        for i, token in side:
            end += len(token)
            found.append((i, end))
        out.append(found)
    return out


def expected(texts, paths):
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    both = [tokens_of(t or "", a, b) for t in texts]
    links = []
    for x, y in both:
        at = {end: j for j, end in y}
        links.append([(i, at[end]) for i, end in x if end in at])
    counts = Counter(pair for found in links for pair in found)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    rows = []
    for (x, y), found in zip(both, links):
        cuts = sorted({e for _, e in x} & {e for _, e in y})
        inside = lambda side, low, high: ",".join(str(i) for i, e in side if low < e <= high)
        groups = ";".join(f"{inside(x, low, high)}|{inside(y, low, high)}" for low, high in zip([0, *cuts], cuts))
        digest = hashlib.sha256(groups.encode()).hexdigest() if x else ""
        n_best = sum(counts[p] == best[p[1]] for p in found)
        rows.append((len(x), len(y), len(cuts), len(found), n_best, sum(counts[p] for p in found), digest))
    return rows


@pytest.mark.parametrize("size", [1, alignment.SLICE])
def test_alignment_equals_a_plain_loop(docs, paths, monkeypatch, size):
    monkeypatch.setattr(alignment, "SLICE", size)
    found = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *paths).collect()}
    assert [found[i] for i in range(len(TEXTS))] == expected(TEXTS, paths)


def test_no_documents_have_no_tokens(docs, paths):
    assert alignment.align_tokenizers(docs.where("false"), *paths).count() == 0
