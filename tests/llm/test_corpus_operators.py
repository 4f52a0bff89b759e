"""Corpus operators against brute force, on small rows made up for the tests."""

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from levyline.llm import benchmarks, chat, jaccard, language, lines, mixing, quality, secrets, tokens, urls
from levyline.llm.shingles import shingles, word_hashes

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_lines string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"w{i * i % 97}x{i % 31}" for i in range(120))
#: Invented texts: copies, near copies, blanks, nulls, one very long word, junk and a made-up credential.
TEXTS = [
    PROSE, PROSE, PROSE.upper(), PROSE + " end", PROSE.replace("w4x2 ", "other "), None, "", " \n\t\n", "one", "one two", "One  two",
    "x" * 50_000, "a repeated line\nA repeated LINE \nshort\nshort", "a repeated line\nanother line here", "### $$ %% & | <>\n",
    'so password = "hunter2hunter2" and token: short', "key Zq7Rk2Xv9LpW4sTn8BcY1mHd6Gf3 stands alone", "été à <|endoftext|> l'eau's ünï",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", len(t or ""), "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(4)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_tokens_equal_the_library_on_texts_and_prefixes(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False))
    found = by_id(tokens.token_counts(docs, path, limit=100))
    assert {i: r["n_tokens"] for i, r in found.items()} == {i: count(t or "") for i, t in enumerate(TEXTS)}
    assert found[0]["over_limit"] and count(" ".join(PROSE.split()[: found[0]["words_within_limit"]])) <= 100
    prefixes = tokens.PrefixCounts(PROSE.encode(), tokens.WordCounts(library))
    assert [prefixes.at(n) for n in range(0, 200, 7)] == [count(PROSE[:n]) for n in range(0, 200, 7)]
    fitting = max(n for n in range(len(PROSE)) if count(PROSE[:n]) <= 100)
    assert " ".join([*PROSE.split()[: found[0]["words_within_limit"]], found[0]["cut_word"]]) == PROSE[:fitting]
    assert tokens.token_counts(none, path).count() == 0


def test_every_prefix_of_odd_words_has_the_count_of_the_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER_FILE))
    counts, random = tokens.WordCounts(library), np.random.default_rng(5)
    words = ["don't've", "x<|endoftext|>y's", "<|startoftext|><|endoftext|>", "İstanbul", "ΣΑΣ", "한글", "a\u00a0b", "aaaaaaaaaaa", "😀!!'ll"]
    words += ["".join(random.choice(list("aabethin'rsv.,!12é各<|>"), size)) for size in random.integers(1, 15, 500)]
    for word in words:
        expected = [len(library.encode(word[:n], add_special_tokens=False)) for n in range(len(word) + 1)]
        assert counts.prefixes(word.encode()) == expected, word
    assert counts.prefixes("e\u0301a".encode())[2:] == [len(library.encode(t)) for t in ("é", "éa")]


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="ends of words"):
        tokens.WordCounts(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_repeated_lines_stay_in_the_first_document(docs, none):
    found = by_id(lines.drop_repeated_lines(docs))
    assert found[12]["text"] == TEXTS[12] and found[13]["text"] == "another line here"
    assert (found[0]["n_dropped"], found[1]["n_dropped"], found[2]["text"], found[2]["n_lines"]) == (0, 1, "", 1)
    assert found[5]["n_lines"] == 1 and found[6]["n_dropped"] == 0 and found[11]["text"] == TEXTS[11]
    assert lines.drop_repeated_lines(none).count() == 0


def shingle_set(text, size):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_links_equal_all_pairs(spark, docs, none, size, percent):
    words = PROSE.split()
    edited = [" ".join("new%d" % i if i in range(k, 120, 40) else w for i, w in enumerate(words)) for k in range(0, 40, 3)]
    chain = [" ".join(words[k : k + 100]) for k in range(0, 20, 2)]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(edited + chain)], "doc_id long, text string")
    every = docs.select("doc_id", "text").unionByName(more)
    sets = {r["doc_id"]: shingle_set(r["text"], size) for r in every.collect()}
    component = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    found = by_id(jaccard.link_documents(every, size, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {i: (len(sets[i]), component[i]) for i in sets}


def test_a_group_is_opened_only_for_what_its_union_may_hold():
    import pandas as pd

    sets = [np.unique(shingles(next(word_hashes([t.encode()])), 3)) for t in (PROSE, PROSE + " end", "quite another text than that")]
    rows = pd.DataFrame({"doc_id": [1, 2, 3], "label": [1, 2, 3], "tokens": [s.tobytes() for s in sets]})
    assert jaccard.group_links(rows.iloc[:1], rows.iloc[1:], 90) == [(2, 1)]
    assert jaccard.group_links(rows.iloc[:0], rows, 90) == []


def test_benchmark_items_are_found_verbatim_and_nearly(spark, docs, none):
    item = " ".join(PROSE.split()[20:70])
    rows = [(1, item), (2, "Nothing of this stands in any of the texts here."), (3, None), (4, "one two"), (5, item.upper() + "!")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = {i: {leak["item_id"] for leak in r["leaks"]} for i, r in by_id(benchmarks.find_leaks(docs, benchmark)).items()}
    assert all(found[i] == {1, 5} for i in (0, 1, 2, 3)) and not any(found[i] for i in range(5, len(TEXTS)))
    assert benchmarks.find_leaks(docs, benchmark.where("false")).where("size(leaks) > 0").count() == 0
    assert benchmarks.find_leaks(none, benchmark).count() == 0


def test_documents_shorter_than_an_item_are_compared_whole():
    words = PROSE.split()[:59]
    index = benchmarks.BenchmarkIndex([(1, " ".join(words))])
    search = lambda text: index.search(next(benchmarks.text_words([text])))
    (leak,) = search(" ".join(words[:-1]))
    assert (leak["start_word"], leak["end_word"], leak["similarity"]) == (0, 58, 54 / 55)
    assert search(" ".join(words[:40])) == [] and search(" ".join(words[:3])) == []


def test_fingerprints_within_the_radius_are_looked_up():
    (items,) = benchmarks.BenchmarkIndex([(1, PROSE)])._lengths.values()
    rng = np.random.default_rng(1)
    for _ in range(300):
        bits = np.unpackbits(items.prints[0])
        bits[rng.choice(64, benchmarks.RADIUS, replace=False)] ^= 1
        window, item, distance = items.near(np.packbits(bits)[None], benchmarks.RADIUS)
        assert (window.tolist(), item.tolist(), distance.tolist()) == ([0], [0], [benchmarks.RADIUS])


def test_similar_passages_with_distant_fingerprints_are_found():
    words = PROSE.split()[:59]
    index = benchmarks.BenchmarkIndex([(1, " ".join(words))])
    (leak,) = index.search(next(benchmarks.text_words([" ".join([*words[:23], "other38", *words[24:]])])))
    assert (leak["distance"], leak["similarity"]) == (18, 50 / 60)


def test_languages_are_told_apart_and_letterless_texts_are_not(spark, none):
    kinds = {"aa": "the house and the garden of their mother ", "bb": "das haus und der garten ihrer mutter "}
    rows = [(i, text * (1 + i % 4), lang) for lang, text in kinds.items() for i in range(ord(lang[0]) * 50, ord(lang[0]) * 50 + 20)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None, None), (2, "12 !! 34", None)], "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(labelled)
    assert all(r["lang"] == r["lang_pred"] and not r["lang_rejected"] for r in language.identify_language(labelled, learned).collect())
    assert {r["lang_pred"] for r in language.identify_language(odd, learned).collect()} == {"und"}
    assert language.learn_dictionaries(none) == {}


def test_secrets_by_pattern_and_by_likelihood(docs, none):
    samples = secrets.corpus_samples(docs.where("doc_id != 16"))
    found = by_id(secrets.find_secrets(docs, samples).withColumn("spans", secrets.spans_text(F.col("all_spans"))))
    assert found[15]["spans"].startswith("assign:3:") and found[15]["spans"].count(":") == 2
    assert found[16]["spans"] == "random:4:32"
    assert all(found[i]["spans"] == "" for i in range(len(TEXTS)) if i not in (15, 16))
    assert secrets.find_secrets(none, secrets.corpus_samples(none)).count() == 0


def test_text_counts_equal_a_plain_count(docs):
    for i, row in by_id(quality.text_counts(docs)).items():
        words = WORD.findall(TEXTS[i] or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, run in enumerate(runs) if Counter(runs)[run] > 1 for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again))


def test_cutoffs_keep_the_promised_share_of_good_documents(spark):
    chance = spark.range(1).select(quality.binomial_at_most(F.lit(3).cast("long"), F.lit(100).cast("long"), 0.05)).first()[0]
    assert chance == pytest.approx(0.2578387, abs=1e-6)
    counts = "id % 500 = 0 as bad, 100L as n_words, 500L as word_chars, 10L as n_lines, 0L as n_dup_lines, 0L as n_repeat_words"
    good = spark.range(4000).selectExpr("'en' as lang", *counts.split(", ")).selectExpr("*", "if(bad, 45L, 0L) as n_symbols")
    cutoffs = quality.safe_cutoffs(good, "lang").first()["cutoffs"]
    assert cutoffs["symbols"] == 0.05 and quality.safe_cutoffs(good.limit(50), "lang").count() == 0


def test_url_rules(spark):
    cases = {
        "http://a.example.net/en/1?x": ("example.net/en/", "allow"), "http://A.Example.NET/de/": ("net/", "block"),
        "https://example.com/de/x#y": ("example.com/de/", "block"), "http://notexample.com/de/": (None, "allow"),
        "http://x.net": (None, "allow"), "x.net/": (None, "allow"), None: (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, verdict string")
    rules = spark.createDataFrame(list(urls.RULES), "host string, path string, verdict string")
    assert {r["url"]: (r["rule"], r["verdict"]) for r in urls.filter_urls(pages, rules).collect()} == cases
    assert urls.filter_urls(pages, rules.where("false")).where("verdict = 'allow'").count() == len(cases)


def test_sources_meet_their_targets(spark, docs, none):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 2 + (i % 10 == 0)] if i % 11 else None) for i in range(6000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.mix_documents(many).withColumn("words", F.size(F.split(F.trim("text"), " ")) * F.col("copies"))
    sources = {r["source"]: r["words"] for r in taken.groupBy("source").agg(F.sum("words").alias("words")).collect()}
    plan = mixing.mix_plan(mixing.sized_documents(many)).collect()
    assert sum(r["target"] for r in plan) == pytest.approx(1.5 * sum(r["source_size"] for r in plan))
    assert all(abs(sources[r["source"]] - r["target"]) <= 7 and r["target"] <= 2 * r["source_size"] for r in plan)
    assert mixing.mix_documents(none).count() == 0 and mixing.mix_documents(docs).where("copies > 2").count() == 0


def test_transcripts_are_read_back(spark):
    talk = [("user", "Where is it?\nI looked."), ("assistant", "In the drawer: left."), ("user", "Thanks!")]
    marks = {"user": "User: ", "assistant": "Bot: "}
    text = "\n".join(marks[r] + t for r, t in talk)
    rows = [{"role": r, "opens": i == 0, "line": x} for r, t in talk for i, x in enumerate((marks[r] + t).split("\n"))]
    labelled = spark.createDataFrame([(rows,)] * 20, "lines array<struct<role:string,opens:boolean,line:string>>")
    raw = spark.createDataFrame([(1, text), (2, None), (3, " ")], "id long, transcript string")
    found = {r["id"]: [(t["role"], t["text"]) for t in r["turns"]] for r in chat.format_transcripts(raw, labelled).collect()}
    assert found == {1: talk, 2: [], 3: []}


def test_lines_of_unknown_role_teach_nothing(spark):
    # Chat lines made up for the test.
    rows = [("user", True, "User: one"), (None, True, "two"), ("user", True, "User: three"), ("user", False, "four")]
    labelled = spark.createDataFrame([(rows,)], "lines array<struct<role:string,opens:boolean,line:string>>")
    found = {(r["kind"], r["a"], r["b"]): r["n"] for r in chat.count_features(labelled).collect()}
    assert {k[1:]: n for k, n in found.items() if k[0] == "next"} == {("start", "user+"): 1, ("user+", "user"): 1}
    assert sum(n for k, n in found.items() if k[0] == "marker") == 3
