"""Tell a text's language by which language's dictionary compresses it best.

Each language has a dictionary of raw sample text. A text's letters, in lower
case, are compressed once with each of them, in blocks so that the dictionary
helps throughout a long text, and the smallest total wins. A narrow margin over the runner-up means
that the text does not look like any one language, and it is rejected.

Defined results: a null text, or one without any letter, is ``und`` with score
0 and rejected; without labelled texts every text is ``und``. Equal sizes go to
the language first by code, and are rejected. Columns that the functions add
replace input columns of the same name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyline.llm.common import read_table, sample_by_slots

UNKNOWN = "und"
#: Labelled texts sampled for each language, and how much of each enters its dictionary.
SAMPLED_TEXTS = 32
SAMPLED_CHARS = 512
BLOCK_BYTES = 8192
#: Matches as short as three bytes matter here: most endings and short words are no longer.
LEVEL, MIN_MATCH = 6, 3
#: Least share by which the best language must beat the runner-up.
MIN_MARGIN = 0.005
HELD_OUT_FOLDS = 5
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The text's letters in lower case, anything between them as one space."""
    return _NOT_LETTERS.sub(" ", (text or "").lower()).strip().encode()


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Raw dictionary content by language, from a bounded sample of (doc_id, text, lang)."""
    sample = sample_by_slots(labelled.where("lang is not null"), "doc_id", SAMPLED_TEXTS, by="lang")
    texts: dict[str, list[bytes]] = {}
    for row in sample.select("lang", F.substring("text", 1, SAMPLED_CHARS).alias("text")).orderBy("lang", "doc_id").collect():
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    joined = {lang: b" ".join(found) for lang, found in texts.items()}
    return {lang: content for lang, content in joined.items() if len(content) >= 8}


class CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self._coders = {}
        for lang in sorted(dictionaries):
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, source_size=BLOCK_BYTES, dict_size=len(dictionaries[lang]), min_match=MIN_MATCH, write_content_size=0
            )
            content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(compression_params=settings)
            self._coders[lang] = zstandard.ZstdCompressor(dict_data=content, compression_params=settings)

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and the margin, the share by which it beats the runner-up."""
        if not self._coders or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        content = letters(text)
        blocks = [content[i : i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
        sizes = {lang: sum(len(coder.compress(b)) for b in blocks) for lang, coder in self._coders.items()}
        best, *others = sorted(sizes, key=sizes.__getitem__)
        return best, (1 - sizes[best] / sizes[others[0]]) if others else 1.0


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add lang_pred, score (the margin, 0 to 1) and lang_rejected, judged by ``text`` alone."""
    learned = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = CompressionClassifier(learned.value)
        for texts in batches:
            found = [classifier.classify(t.as_py()) for t in texts]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    judged = docs.withColumn("_judged", F.arrow_udf(judge, "lang string, score double")("text"))
    return judged.withColumns(
        {
            "lang_pred": F.col("_judged.lang"),
            "score": F.col("_judged.score"),
            "lang_rejected": (F.col("_judged.lang") == UNKNOWN) | (F.col("_judged.score") < min_margin),
        }
    ).drop("_judged")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four of five folds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS
    docs = docs.withColumn("held_out", fold == 0)
    dictionaries = learn_dictionaries(docs.where(~F.col("held_out")))
    return identify_language(docs.drop("lang"), dictionaries).drop("text")
