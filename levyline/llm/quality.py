"""Quality rules whose cutoffs are safe for good documents.

Each rule rejects documents in which one measure is too high. How high is too
high is learned from labelled documents, apart for each language: of a fixed
list of cutoffs the strictest is chosen for which the labelled good documents
prove, by the exact binomial distribution, that at most ``MAX_LOSS`` of all
good documents are lost. The proof's error chance is divided by the number of
cutoffs tried (Bonferroni), and the loss by the number of rules, so the promise
holds for all rules together. Too few labels prove nothing: the rule then
rejects nothing.

Defined results: a null or empty text has no words and fails the base rule; a
null language is a stratum of its own; labels without a document are ignored,
repeated labels count once. Columns that the functions add replace input
columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from levyline.llm.common import WORD_CHAR, read_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOSS = 0.04
ERROR_CHANCE = 0.05
#: Each rule's measure, as SQL over the counts, and the cutoffs that it may use, loosest first.
RULES = {
    "symbols": ("n_symbols / n_words", (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05)),
    "repeated_lines": ("n_dup_lines / n_lines", (0.9, 0.7, 0.5, 0.3, 0.2, 0.1)),
    "repeated_words": ("n_repeat_words / n_words", (0.5, 0.4, 0.3, 0.2, 0.15, 0.1)),
    "long_words": ("word_chars / n_words", (20.0, 15.0, 12.0, 10.0, 9.0, 8.0)),
}


def repeated_words(text: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""

    def covered(words: Column) -> Column:
        n = F.size(words)
        windows = F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
        )
        return F.when(n > 3, F.transform(F.array(F.sort_array(windows)), _covered)[0]).otherwise(0)

    def _covered(windows: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(windows, i).h == F.get(windows, j).h, F.lit(False))
        again = F.filter(windows, lambda w, k: same(k, k - 1) | same(k, k + 1))
        places = F.sort_array(F.transform(again, lambda w: w.i))
        start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
        step = lambda done, i: F.struct((done["n"] + F.least(F.lit(3), i - done["last"])).alias("n"), i.alias("last"))
        return F.aggregate(places, start, step, lambda done: done["n"])

    words = F.regexp_extract_all(text, F.lit(WORD_CHAR + "+"), F.lit(0))
    return F.transform(F.array(words), covered)[0]


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and base_failed."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n", -1), lambda x: x.rlike(WORD_CHAR))
    repeats = F.transform(F.array(lines), lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d")))[0]
    counted = docs.withColumns(
        {
            "n_words": F.regexp_count(content, F.lit(WORD_CHAR + "+")).cast("long"),
            "word_chars": F.length(F.translate(content, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": (F.length(content) - F.length(F.translate(content, "#*$%&|<>", ""))).cast("long"),
            "_lines": repeats,
            "n_repeat_words": repeated_words(content).cast("long"),
        }
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumns(
        {
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": (F.col("_lines.n") - F.col("_lines.d")).cast("long"),
            "base_failed": failed,
        }
    ).drop("_lines")


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` hits in ``n`` draws at rate ``p``, summed term by term in logarithms."""
    odds = F.log(F.lit(p / (1 - p)))
    start = F.struct((n * F.log(F.lit(1 - p))).alias("term"), (n * F.log(F.lit(1 - p))).alias("sum"))

    def step(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(term, done["sum"])
        return F.struct(term.alias("term"), (top + F.log(F.exp(term - top) + F.exp(done["sum"] - top))).alias("sum"))

    draws = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k >= n, 1.0).otherwise(F.exp(F.aggregate(draws, start, step, lambda done: done["sum"])))


def safe_cutoffs(good: DataFrame, stratum: str, max_loss: float = MAX_LOSS, error: float = ERROR_CHANCE) -> DataFrame:
    """Per stratum, a map from rule to its strictest proven cutoff, from counts of labelled good documents."""
    tried = [(rule, cut, measure) for rule, (measure, cuts) in RULES.items() for cut in cuts]
    lost = [F.count_if(F.expr(f"{measure} > {cut}D")).alias(f"c{i}") for i, (_, cut, measure) in enumerate(tried)]
    counts = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), *lost)
    cells = [F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff"), F.col(f"c{i}").alias("k")) for i, (r, c, _) in enumerate(tried)]
    strata = F.greatest(F.lit(1), F.count(stratum).over(Window.partitionBy(F.lit(1))) + 1)
    cell = counts.select(stratum, "n", strata.alias("strata"), F.explode(F.array(*cells)).alias("t")).select(stratum, "n", "strata", "t.*")
    chance = binomial_at_most(F.col("k"), F.col("n"), max_loss / len(RULES))
    proven = cell.where(chance <= error / (len(tried) * F.col("strata")))
    best = proven.groupBy(stratum, "rule").agg(F.min("cutoff").alias("cutoff"))
    return best.groupBy(stratum).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_quality(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to documents with their counts."""
    limits = cutoffs.withColumnRenamed(stratum, "_stratum")
    joined = counted.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    failed = [F.when(F.expr(f"n_words > 0 and {m} > cutoffs['{rule}']"), F.lit(rule)) for rule, (m, _) in RULES.items()]
    judged = joined.withColumn("failed_rules", F.array_compact(F.array(*failed)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("_stratum", "cutoffs")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    counted = stored(text_counts(docs).drop("text"), "quality")
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct()
    cutoffs = stored(safe_cutoffs(counted.where("not base_failed").join(good, "doc_id"), "lang"), "quality")
    return judge_quality(counted, cutoffs, "lang").drop("lang", "n_lines")
