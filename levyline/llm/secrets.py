"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Three patterns find assignments (``password = ...``), access keys and long
hexadecimal strings. Strings without such a sign are judged by two character
models, one of random strings and one of ordinary words, which hold how likely
each character follows another. A string whose characters are far likelier
under the first model is a secret too. Both models are counted from labelled
samples; a fifth of them is held out to choose how much likelier, on average
over its characters, that must be.

Defined results: a null text counts as empty and has no spans; spans of one
kind never overlap; a string that touches a pattern's span is not reported
again; without samples of both kinds only the patterns count. Positions are in
characters, the end exclusive. Columns that the functions add replace input
columns of the same name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm.common import read_table, sample_by_slots

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_MIN = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: What the character models judge: unbroken strings of the characters that keys are written in.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Share of held-out strings of either kind that may lie beyond the bound chosen for it.
TAIL = 0.001
SAMPLED_DOCS = 512
SAMPLED_STRINGS = 4096
CODES = 128
#: Observed steps from a character that weigh as much as what is known of all characters.
PRIOR_STEPS = 20


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, kind, end, string) of every match, leftmost first, kind as its place in KINDS."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    both = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("string"))

    def step(done: Column, part: Column) -> Column:
        start = done.end + F.length(part.gap)
        end = start + F.length(part.string)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part.string.alias("string"))
        more = F.when(part.string.isNotNull(), F.concat(done.spans, F.array(span))).otherwise(done.spans)
        return F.struct(more.alias("spans"), F.coalesce(end, done.end).alias("end"))

    none = F.from_json(F.lit("[]"), "array<struct<start:int,kind:int,end:int,string:string>>")
    spans = F.aggregate(both, F.struct(none.alias("spans"), F.lit(0).alias("end")), step, lambda done: done.spans)
    return F.when(F.size(found) > 0, spans).otherwise(none)


def random_strings(spark: SparkSession, count: int = SAMPLED_STRINGS) -> DataFrame:
    """Strings that are random by construction: digests in hexadecimal and in base 64."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    return spark.range(count).select(F.explode(F.array(digest, F.rtrim(F.base64(F.unhex(digest)), F.lit("=")))).alias("string"))


def log_ratios(samples: DataFrame) -> list[float] | None:
    """For each pair of ASCII codes, the log-likelihood ratio of the step between them.

    ``samples`` has string and is_random. Only counts of character pairs leave
    the executors, at most CODES x CODES of each kind.
    """
    chars = F.transform(F.split("string", ""), lambda c: F.ascii(c))
    steps = samples.select("is_random", chars.alias("c")).select(
        "is_random", F.explode(F.arrays_zip(F.col("c").alias("a"), F.slice("c", 2, F.greatest(F.size("c"), F.lit(1))).alias("b"))).alias("s")
    )
    counts = steps.where(f"s.a between 1 and {CODES - 1} and s.b between 1 and {CODES - 1}").groupBy("is_random", "s.a", "s.b").count()
    pairs: dict[bool, dict[tuple[int, int], int]] = {True: {}, False: {}}
    for row in counts.collect():
        pairs[row["is_random"]][row["a"], row["b"]] = row["count"]
    if not pairs[True] or not pairs[False]:
        return None
    after = {k: [sum(n for (a, _), n in found.items() if a == code) for code in range(CODES)] for k, found in pairs.items()}
    seen = {k: [sum(n for (_, b), n in found.items() if b == code) for code in range(CODES)] for k, found in pairs.items()}

    def chance(kind: bool, a: int, b: int) -> float:
        """Of ``b`` after ``a``; where ``a`` was rarely seen, of ``b`` anywhere."""
        anywhere = (seen[kind][b] + 0.5) / (sum(seen[kind]) + 0.5 * CODES)
        return (pairs[kind].get((a, b), 0) + PRIOR_STEPS * anywhere) / (after[kind][a] + PRIOR_STEPS)

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(CODES) for b in range(CODES)]


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of an ASCII string: random against ordinary."""
    table = F.split(F.lit(",".join(f"{r:.3f}" for r in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last"))

    def step(done: Column, code: Column) -> Column:
        ratio = F.when(done["last"] > 0, F.get(table, done["last"] * CODES + code)).otherwise(0.0)
        return F.struct((done["sum"] + ratio).alias("sum"), code.alias("last"))

    return F.aggregate(codes, start, step, lambda done: done["sum"])


def least_ratio(samples: DataFrame, ratios: list[float], tail: float = TAIL) -> float:
    """The mean log-likelihood ratio a character from which a string counts as random.

    It lies half-way between what nearly all ordinary strings stay below and
    nearly all random ones stay above, and never below the former.
    """
    judged = samples.where(F.col("string").rlike(f"^{STRING}$"))
    mean = log_ratio(F.col("string"), ratios) / F.length("string")
    bound = lambda is_random, share: F.percentile_approx(F.when(F.col("is_random") == is_random, mean), share, 10_000)
    ordinary, random = judged.agg(bound(False, 1 - tail), bound(True, tail)).first()
    return max(ordinary or 0.0, ((ordinary or 0.0) + (random or 0.0)) / 2)


def find_secrets(docs: DataFrame, samples: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (by pattern) and ``all_spans``, each an ordered array of (start, kind, end, string)."""
    held_out = F.pmod(F.xxhash64("string"), F.lit(5)) == 0
    ratios = log_ratios(samples.where(~held_out))
    content = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(matches(content, ASSIGN, "assign"), lambda s: F.length(F.regexp_extract(s.string, ASSIGN, 2)) >= ASSIGN_MIN)
    base = F.array_sort(F.concat(assign, matches(content, ACCESS, "access"), matches(content, HEX, "hex")))
    found = docs.withColumn("base_spans", base)
    if ratios is None:
        return found.withColumn("all_spans", F.col("base_spans"))
    least = least_ratio(samples.where(held_out), ratios)
    apart = lambda s: ~F.exists("base_spans", lambda b: (b.start < s.end) & (s.start < b.end))
    added = F.filter(matches(content, STRING, "random"), lambda s: apart(s) & (log_ratio(s.string, ratios) > least * F.length(s.string)))
    return found.withColumn("all_spans", F.array_sort(F.concat("base_spans", added)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def identifiers(words: Column) -> Column:
    """Names as code and paths write them, made of every three consecutive words of an array."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - 2, F.lit(3)), lambda i: F.slice(words, i, 3))

    def styles(run: Column) -> Column:
        title = F.transform(run, lambda w: F.initcap(w))
        snake = F.concat_ws("_", run)
        return F.array(snake, F.upper(snake), F.concat_ws("", title), F.concat_ws("", F.lower(run[0]), F.slice(title, 2, 2)), F.concat_ws("/", run), F.concat_ws("-", run))

    return F.when(F.size(words) >= 3, F.flatten(F.transform(runs, styles)))


def corpus_samples(docs: DataFrame) -> DataFrame:
    """Labelled samples: random strings by construction, and words and identifiers from a bounded sample of documents."""
    ordinary = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    words = sample_by_slots(docs, "doc_id", SAMPLED_DOCS).select(F.regexp_extract_all(ordinary, F.lit("[A-Za-z0-9]+"), F.lit(0)).alias("words"))
    named = words.select(F.explode(F.concat("words", F.coalesce(identifiers(F.col("words")), F.array().cast("array<string>")))).alias("string"))
    return random_strings(docs.sparkSession).select("string", F.lit(True).alias("is_random")).unionByName(
        named.select("string", F.lit(False).alias("is_random"))
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, corpus_samples(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans_text(F.col("base_spans")), 256).alias("base_sha256"),
        spans_text(F.col("all_spans")).alias("spans"),
    )
