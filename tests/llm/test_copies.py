"""Exact copies against a plain grouping, on small rows made up for the tests."""

import hashlib

import numpy as np
import pytest

from levyline.llm import copies

COLUMNS = "doc_id long, text string, keep_id string"
TEXTS = ["one text", "One text", "one text ", None, "", "other", "one text", "été", "x" * 100_000, "x" * 100_000, "", *["common"] * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "other", "clash"), (None, "alone", "clash"), (5, "other", "clash")]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["text"] or "", []).append(r["doc_id"])
    found = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), i is not None and i == keep, digest) for i in ids]
    return sorted(found, key=str)


@pytest.mark.parametrize("capacity", [1, copies.CAPACITY])
def test_copies_equal_a_plain_grouping(docs, capacity):
    found = copies.find_copies(docs, capacity)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs.collect())


def test_texts_with_the_same_key_are_told_apart(spark, docs, monkeypatch):
    """All keys are made equal here, so every text is in one chain."""
    from pyspark.sql import functions as F

    monkeypatch.setattr(copies.F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    found = copies.find_copies(docs)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs.collect())


def test_no_documents_have_no_copies(docs):
    assert copies.find_copies(docs.where("false")).count() == 0


def test_overfull_buckets_split_and_the_directory_doubles():
    loads = np.array([9, 9, 0, 0, 1, 1, 1, 1.0])
    assert copies.grow_directory(loads, 100).tolist() == [0, 1]
    assert copies.grow_directory(loads, 10).tolist() == [0, 2 + 1, 2, 2, 1, 1, 1, 1]
    assert copies.grow_directory(loads, 4).tolist()[4:] == [1, 1, 1, 1]
