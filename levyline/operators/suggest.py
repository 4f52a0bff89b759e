"""Suggest a tax class for unmapped products from their descriptions.

A multinomial naive Bayes model over description words, trained and applied
with joins and aggregations only. Training counts words per class; scoring a
product joins its words to those counts, so only classes that share a word
with the description are scored and no product is paired with every class.
A product sharing no word with any class gets the most common class.
Confidence is the winning class's share of the softmax over scored classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyline.functions import text

# Words of a description: runs of three or more letters, lower-cased (so
# pack and size marks such as "oz", "ct" or "pk" are not words).
WORD_PATTERN = r"\p{L}{3,}"


def words(description: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(description), F.lit(WORD_PATTERN), 0))


def train(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word and class statistics from (description, class) examples.

    Returns (word_stats: word, class, log_weight) and (class_stats: class,
    log_prior, log_norm). ``log_weight`` is the smoothed log-likelihood of the
    word given the class less the log-likelihood of an unseen word, so a
    product's score is ``log_prior + n_words * log_norm + sum(log_weight)``.
    The vocabulary size and the number of classes are scalars computed up
    front; a word's weight is also scaled by its inverse class frequency.
    """
    ex = examples.select("class", words("description").alias("w")).filter(F.col("class").isNotNull())
    tokens = ex.select("class", F.explode("w").alias("word"))
    vocab = max(tokens.select("word").distinct().count(), 1)
    per_class = ex.groupBy("class").agg(F.count(F.lit(1)).alias("docs"))
    per_class_words = tokens.groupBy("class").agg(F.count(F.lit(1)).alias("n_words"))
    all_classes = Window.partitionBy()
    class_stats = per_class.join(per_class_words, "class", "left").select(
        "class",
        F.log(F.col("docs") / F.sum("docs").over(all_classes)).alias("log_prior"),
        (-F.log(F.coalesce(F.col("n_words"), F.lit(0)) + F.lit(vocab))).alias("log_norm"),
    )
    n_classes = max(ex.select("class").distinct().count(), 1)
    per_word = Window.partitionBy("word")
    counted = tokens.groupBy("word", "class").agg(F.count(F.lit(1)).alias("n"))
    # A word seen with many classes (a brand) says little about the class:
    # its weight is scaled by its inverse class frequency.
    idf = F.log(F.lit(float(n_classes)) / F.count(F.lit(1)).over(per_word))
    word_stats = counted.select("word", "class", (F.log1p(F.col("n")) * (F.lit(1.0) + idf)).alias("log_weight"))
    return word_stats, class_stats


def suggest(products: DataFrame, word_stats: DataFrame, class_stats: DataFrame) -> DataFrame:
    """Best class and confidence per product (``key``, ``description``) row."""
    prods = products.select("key", "description", words("description").alias("w"))
    n_words = prods.select("key", F.size("w").alias("n"))
    hits = prods.select("key", F.explode("w").alias("word")).join(word_stats, "word", "inner")
    partial = hits.groupBy("key", "class").agg(F.sum("log_weight").alias("lw"))
    scored = partial.join(class_stats, "class", "inner").join(n_words, "key", "inner").select(
        "key", "class", (F.col("log_prior") + F.col("n") * F.col("log_norm") + F.col("lw")).alias("score")
    )
    w = Window.partitionBy("key")
    with_soft = scored.withColumn("_e", F.exp(F.col("score") - F.max("score").over(w)))
    with_soft = with_soft.withColumn("_p", F.col("_e") / F.sum("_e").over(w))
    best = with_soft.groupBy("key").agg(
        F.max_by(F.struct("class", "_p"), F.struct("score", F.col("class"))).alias("b")
    )
    top = class_stats.orderBy(F.col("log_prior").desc(), F.col("class")).first()
    fallback = F.lit(top["class"] if top is not None else None).cast("string")
    out = products.select("key", "description").join(best, "key", "left")
    return out.select(
        "key", "description",
        F.coalesce(F.col("b.class"), fallback).alias("suggested_class"),
        F.coalesce(F.col("b._p"), F.lit(0.0)).cast("double").alias("confidence"),
    )


def catalog_examples(product_catalog: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct (description, class) of catalog SKUs that have a class; class trimmed and upper-cased."""
    cat = product_catalog.select(text.clean_or_null("sku").alias("sku"), "description")
    c = classes.select(F.col("sku").alias("_c_sku"), F.upper(text.clean_or_null("class")).alias("class"))
    return cat.join(c, F.col("sku") == F.col("_c_sku"), "inner").filter(F.col("class").isNotNull()).select(
        "sku", "description", "class"
    ).distinct()
