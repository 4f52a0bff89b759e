"""The conversation trie against plain dictionaries, on chat turns made up for the tests."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from levyline.llm import turns

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def rows():
    talks = [(c, t, "user" if t % 2 else "system", f"turn {(c // (40 if t < 3 else 7)) % 3} {t % 5} of it") for c in range(90) for t in range(c % 6)]
    long = [(100, t, "user", f"a b {t}") for t in range(60)] + [(101, t, "user", f"a b {t}" if t < 40 else "other") for t in range(50)]
    odd = [(102, None, "user", "first"), (102, 0, None, None), (102, 0, "user", None), (102, 0, "user", None), (107, 5, None, ""), (None, 1, "user", "nobody's")]
    return [(*r, "clash") for r in talks + long + odd]


def expected(said):
    own = defaultdict(list)
    for c, turn, role, text, _ in said:
        if c is not None:
            own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(found)] for c, found in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
    built = {c: own.get(c - c % 20, [])[: taken[c]] + own[c][taken[c] :] for c in own}
    members = defaultdict(list)
    for c, talk in built.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(found) - 1) * len(node[-1][1].split()) if node else 0
    return {
        (min(found), len(node)): (
            min(members[node[:-1]]) if node else None, len(found), children.get(node, 0), leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(found) if len(built[c]) == len(node)).encode()).hexdigest(),
        )
        for node, found in members.items()
    }


@pytest.mark.parametrize(("limit", "block"), [(3, 4), (turns.LIMIT, turns.BLOCK)])
def test_trie_equals_plain_dictionaries(spark, monkeypatch, limit, block):
    monkeypatch.setattr(turns, "BLOCK", block)
    said = spark.createDataFrame(rows(), COLUMNS).repartition(5)
    found = turns.conversation_trie(turns.share_first_turns(turns.numbered_turns(said)), limit)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected(rows())


def test_no_conversations_have_no_trie(spark):
    said = spark.createDataFrame([], COLUMNS)
    assert turns.conversation_trie(turns.share_first_turns(turns.numbered_turns(said))).count() == 0
