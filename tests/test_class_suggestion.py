"""Held-out accuracy of the class suggestion: train on 80% of mapped catalog SKUs, score the other 20%."""

from pyspark.sql import functions as F

from levyline.operators import dimensions as dims, suggest
from levyline.plans import files
from levyline.sources.tables import TableFolder
from tests.conftest import data_root


def test_held_out_accuracy(spark):
    tables = TableFolder(spark, str(data_root() / "sf0.1"))
    examples = suggest.catalog_examples(tables.product_catalog(), dims.sku_classes(tables.sku_tax_class()))
    held_out = (F.abs(F.xxhash64("sku")) % 5) == 0
    word_stats, class_stats = suggest.train(examples.filter(~held_out))
    test = examples.filter(held_out)
    pred = suggest.suggest(test.select(F.col("sku").alias("key"), "description"), word_stats, class_stats)
    rows = pred.join(test.select(F.col("sku").alias("key"), F.col("class").alias("truth")), "key").collect()
    assert len(rows) >= 20
    accuracy = sum(r.suggested_class == r.truth for r in rows) / len(rows)
    assert accuracy >= 0.85
    assert all(0.0 <= r.confidence <= 1.0 for r in rows)


def test_every_unmapped_sold_sku_gets_one_suggestion(spark, sf01):
    out = files.class_suggestion(spark, sf01).collect()
    fact_unmapped = {r.sku for r in spark.read.parquet(f"{sf01}/order_details.parquet").select(
        F.trim("sku").alias("sku")).distinct().collect()}
    assert len({r.sku for r in out}) == len(out)
    assert all(r.sku in fact_unmapped and r.suggested_class for r in out)
