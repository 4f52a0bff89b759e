"""What the search for near copies leaves on disk, on small rows made up for the tests."""

import time
from pathlib import Path

from levyline.llm import jaccard
from levyline.sources.storage import shared_root, stored


def _folders(spark) -> set[Path]:
    return set(Path(shared_root(spark).removeprefix("file:")).glob("levyline/links/*"))


def test_set_parts_do_not_outlive_the_search(spark):
    texts = [" ".join(f"w{i * k % 89}" for i in range(150)) for k in (1, 1, 3, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = _folders(spark)
    assert jaccard.link_documents(docs).count() == 4
    left = _folders(spark) - before
    assert left and not [f for f in left if "cuts" in spark.read.parquet(str(f)).columns]


def test_storing_a_table_deletes_the_shuffle_files_of_earlier_ones(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: {b for b in disk.getAllBlocks().mkString("\n").split("\n") if b.startswith("shuffle_")}
    before = shuffled()
    first = stored(spark.range(1000).repartition(5, "id"), "test")
    of_first, until = shuffled() - before, time.monotonic() + 20
    assert of_first
    while of_first & shuffled() and time.monotonic() < until:
        stored(first, "test")
        time.sleep(0.2)
    assert not of_first & shuffled()
