"""Judge urls by listed hosts and paths, through a cascade of Bloom filters.

A rule is a host and a path prefix, and fits the host's subdomains too. Every
url is cut into the keys that a rule could have (its last labels, the first
characters of its path). The first filter holds all listed keys; the corpus's
own keys that pass it by mistake go into a second filter, the listed keys that
pass that one into a third, and so on until no mistake is left. For every key
of the corpus, listed or not, the cascade's answer is then exact, and judging a
url needs no join: the filters are small arrays, sized by the list and by the
mistakes, not by the corpus.

Defined results: a null url, or one without ``://``, has an empty host and
path, fits no rule and is allowed; of several fitting rules the longest wins; a
rule listed both as allow and block blocks; without rules everything is
allowed. Columns that the functions add replace input columns of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm.common import lower_ascii, read_table, stored

RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
BITS_PER_KEY = 12
HASHES = 4
MAX_LEVELS = 40


def url_host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> list[Column]:
    """The url's keys: its last ``labels`` labels with the first ``length`` characters of its path."""
    return [
        F.when(host != "", F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))
        for labels, length in shapes
    ]


def _places(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(f"{level}.{i}"), key), F.lit(n_bits)) for i in range(HASHES)]


class Cascade:
    """Exact membership of ``listed`` (key), for keys of ``universe`` (key, repeats allowed) and of the list."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self._levels: list[tuple[DataFrame, int]] = []
        inside, outside = stored(listed.select("key").distinct(), "urls"), universe.select("key")
        members, count = inside, inside.count()
        while count:
            if len(self._levels) == MAX_LEVELS:
                raise ValueError("the filters do not separate the listed keys from the others")
            level, n_bits = len(self._levels), 64 * (1 + count * BITS_PER_KEY // 64)
            self._levels.append((self._filter(inside, level, n_bits), n_bits))
            mistaken = outside.where(self._passes(F.col("key"), level)).distinct()
            if not level:
                mistaken = mistaken.join(members, "key", "left_anti")
            mistaken = stored(mistaken, "urls")
            inside, outside, count = mistaken, inside, mistaken.count()

    @staticmethod
    def _filter(keys: DataFrame, level: int, n_bits: int) -> DataFrame:
        """One row: the filter as an array of 64-bit words."""
        place = keys.select(F.explode(F.array(*_places(F.col("key"), level, n_bits))).alias("place"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") % 64).cast("int"))
        words = place.groupBy(F.floor(F.col("place") / 64).alias("id")).agg(F.bit_or(bit).alias("word"))
        every = keys.sparkSession.range(n_bits // 64).join(words, "id", "left")
        in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))))
        return stored(every.agg(F.transform(in_order, lambda x: x.word).alias("words")), "urls")

    def _passes(self, key: Column, level: int) -> Column:
        rows, n_bits = self._levels[level]
        words, passed = rows.scalar(), F.lit(True)
        for place in _places(key, level, n_bits):
            word = F.get(words, F.floor(place / 64).cast("int"))
            passed = passed & (F.call_function("shiftright", word, (place % 64).cast("int")).bitwiseAND(F.lit(1)) == 1)
        return passed

    def contains(self, key: Column) -> Column:
        answer = F.lit(False)
        for level in reversed(range(len(self._levels))):
            answer = self._passes(key, level) & ~answer
        return answer


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Add host, path, rule (the longest that fits, or null) and verdict (allow or block).

    ``rules`` has host, path and verdict; hosts in lower case.
    """
    listed = rules.select("verdict", "host", "path", F.concat("host", "path").alias("key"))
    labels = F.size(F.split("host", r"\."))
    shapes = [(r[0], r[1]) for r in listed.select(labels, F.length("path")).distinct().collect()]
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = candidate_keys(F.col("host"), F.col("path"), shapes)
    universe = parsed.select(F.explode(F.array(*keys)).alias("key")).where("key is not null")
    blocked = Cascade(listed.where("verdict = 'block'"), universe)
    allowed = Cascade(listed.where("verdict = 'allow'"), universe)
    fitting = [F.when(blocked.contains(k) | allowed.contains(k), F.struct(F.length(k), k.alias("key"))) for k in keys]
    judged = parsed.withColumn("rule", F.array_max(F.array(*fitting)).key)
    block = F.coalesce(blocked.contains(F.col("rule")), F.lit(False))
    return judged.withColumn("verdict", F.when(block, "block").otherwise("allow"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, spark.createDataFrame(list(RULES), "host string, path string, verdict string")).drop("url")
