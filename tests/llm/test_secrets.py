"""Character models on identifiers and random strings that they were not trained on; all of them are made up for the test."""

import random
from itertools import product

from pyspark.sql import functions as F

from levyline.llm import secrets
from levyline.llm.common import read_table

WORDS = "account archive buffer cache client config counter database default device export filter handler invoice manager message network order parser payment product record request response schedule server session settings storage summary".split()


def names():
    rng = random.Random(5)
    for _ in range(150):
        run = rng.sample(WORDS, rng.randint(3, 5))
        yield from ("_".join(run), "_".join(run).upper(), "".join(w.title() for w in run), run[0] + "".join(w.title() for w in run[1:]), "/".join(run), "-".join(run))


def keys():
    rng = random.Random(6)
    alphabets = ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz0123456789")
    return ["".join(rng.choices(a, k=n)) for a, n, _ in product(alphabets, (28, 40), range(60))]


def test_random_strings_are_told_from_identifiers(spark, sf01):
    samples = secrets.corpus_samples(read_table(spark, sf01, "documents"))
    rows = [(t, False) for t in names() if len(t) >= 20] + [(t, True) for t in keys()]
    found = secrets.find_secrets(spark.createDataFrame(rows, "text string, secret boolean"), samples)
    flagged = {r.secret: r.share for r in found.groupBy("secret").agg(F.avg((F.size("all_spans") > 0).cast("int")).alias("share")).collect()}
    assert flagged[False] < 0.01 and flagged[True] > 0.9, flagged


def test_positions_count_characters_and_spans_stay_apart(spark):
    text = 'é password: "abcdefgh12" AKIA' + "Z9" * 8 + " " + "0a" * 20 + ' token=short api_key=' + "k" * 9
    docs = spark.createDataFrame([(text,)], "text string")
    row = secrets.find_secrets(docs, secrets.corpus_samples(docs.withColumn("doc_id", F.lit(1)).limit(0))).select(secrets.spans_text(F.col("base_spans"))).first()
    spans = [(text.index("password"), text.index('" AKIA'), "assign"), (text.index("AKIA"), text.index(" 0a0a"), "access")]
    spans += [(text.index("0a0a"), text.index(" token"), "hex"), (text.index("api_key"), len(text), "assign")]
    assert row[0] == ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
