"""Find licence notices in documents with a trained paragraph classifier.

A multinomial logistic regression over the words and word pairs of a paragraph tells the licence
families apart. It learns from known notices with some words left out. Notices with most words
left out teach it the class ``unknown``, and the probability that a family must reach is
calibrated on them. A prediction is then confirmed by comparing the paragraph with the notices
of that family.

Only words that occur in notices are features, so a paragraph without any is unknown by
definition and is left out before it is scored. Everything runs as DataFrame operations.

A notice may stand within a long paragraph. Longer paragraphs are therefore also judged in
overlapping windows, where the words around a notice hardly count.
"""

from __future__ import annotations

import re
from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.licence_notices import NOTICES

UNKNOWN = "unknown"
VARIANTS = 24
FALSE_ALARMS = 0.01
MIN_SIMILARITY = 0.6
#: Words in a window, for short notices and for long ones. Each window starts half a window after the one before.
WINDOWS = (16, 80)
#: Every notice has one of these words, and ordinary prose hardly ever.
SIGNS = ("licen[sc]e[ds]?", "copyright(?:ed)?", "reserved", "permission", "redistribut(?:e|ion)", "distribute", "unencumbered", "cc0")
#: What a notice says of its licence: the name before "license", and the version or kind.
_STATED = (
    r"([a-z0-9-]+)\s+(?:public\s+)?licen[sc]e\b",
    r"\b(?:version|v\.?|licen[sc]e,?)\s*([0-9]+(?:\.[0-9]+)*)",
    r"\bcc[ -]((?:by|nc|nd|sa|[0-9.]+|[ -])+)",
    r"\battribution[a-z-]*\s+([0-9.]+)",
)
_WORD = r"[a-z0-9]+(?:\.[0-9]+)*"


def _words(paragraph: Column, stop_words: list[str]) -> Column:
    """Lower-case words and numbers in order, without stop words. Version 3.0 is the same as 3."""
    found = F.regexp_extract_all(F.lower(paragraph), F.lit(_WORD), F.lit(0))
    return F.filter(F.transform(found, lambda x: F.regexp_replace(x, r"\.0$", "")), lambda x: ~x.isin(stop_words))


def _stated(paragraph: Column, stop_words: list[str]) -> Column:
    """The words by which a paragraph names its licence."""
    phrases = F.concat(*(F.regexp_extract_all(F.lower(paragraph), F.lit(x), F.lit(1)) for x in _STATED))
    return _words(F.array_join(phrases, " "), stop_words)


def _terms(words: Column) -> Column:
    """The different words and pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def _windows(paragraph: Column) -> Column:
    """whole and paragraph: the paragraph itself, and its windows if it has more words than the smallest."""
    piece = lambda words, size, start: F.struct(F.lit(False).alias("whole"), F.array_join(F.slice(words, start + 1, size), " ").alias("paragraph"))
    starts = lambda words, size: F.sequence(F.lit(0), F.greatest(F.size(words) - size // 2 - 1, F.lit(0)), F.lit(size // 2))
    of_size = lambda words, size: F.transform(starts(words, size), lambda start: piece(words, size, start))
    cut = lambda words: F.concat(*(of_size(words, size) for size in WINDOWS))
    whole = F.array(F.struct(F.lit(True).alias("whole"), paragraph.alias("paragraph")))
    # The words are the variable of an outer transform, so that a paragraph is split once.
    several = F.transform(F.array(F.split(F.trim(paragraph), r"\s+")), lambda x: F.when(F.size(x) > WINDOWS[0], cut(x)).otherwise(F.slice(cut(x), 1, 0)))
    return F.concat(whole, F.flatten(several))


def _any_of(words: list[str]) -> str:
    """A pattern for texts that may hold one of the words, which are tried by first letter."""
    starts = groupby(sorted(words), lambda x: x[0])
    return rf"\b(?:{'|'.join(f'{first}(?:{"|".join(re.escape(x[1:]) for x in some)})' for first, some in starts)})\b"


class LicenceClassifier:
    """Logistic regression over the terms of notices, with the least probability that counts."""

    def __init__(self, spark: SparkSession):
        self.stop_words = StopWordsRemover.loadDefaultStopWords("english")
        rows = [(i, text) for i, x in enumerate(NOTICES) for text in NOTICES[x]]
        notices = spark.createDataFrame(rows, "label int, text string").withColumn("words", _words(F.col("text"), self.stop_words))
        self.notices = notices.withColumn("terms", _terms(F.col("words")))
        terms = sorted(x["term"] for x in self.notices.select(F.explode("terms").alias("term")).distinct().collect())
        self.known_words = [x for x in terms if " " not in x]
        self.may_match = _any_of(self.known_words)
        vectorizer = CountVectorizerModel.from_vocabulary(terms, "terms", "features")
        vectorizer.setBinary(True)
        examples = vectorizer.transform(self._examples()).select("label", "features").coalesce(1)
        regression = LogisticRegression(maxIter=60, regParam=0.001, family="multinomial").fit(examples)
        self.model = PipelineModel([vectorizer, regression])
        false = regression.transform(examples.where(F.col("label") == len(NOTICES))).select(self._chances().alias("p"))
        self.min_probability = min(max(false.agg(F.percentile(F.array_max("p"), F.lit(1 - FALSE_ALARMS))).first()[0], 0.5), 0.9)

    def _examples(self) -> DataFrame:
        """label and terms: notices with up to a third of their words left out, and ``unknown`` ones with few left."""
        variants = self.notices.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))))
        chance = lambda x, i: F.pmod(F.xxhash64(x, i, "variant", "text"), F.lit(100))
        kept = F.filter("words", lambda x, i: chance(x, i) >= F.col("variant") % 4 * 10)
        lost = F.filter("words", lambda x, i: chance(x, i) >= 88)
        known = variants.select("label", _terms(kept).alias("terms"))
        return known.union(variants.select(F.lit(len(NOTICES)), _terms(lost)))

    @staticmethod
    def _chances() -> Column:
        return F.slice(vector_to_array(F.col("probability")), 1, len(NOTICES))

    def classify(self, paragraphs: DataFrame) -> DataFrame:
        """``paragraphs`` (paragraph, whole) that hold a word of a notice, with licence, probability, similarity and matched.

        similarity is the share of a whole paragraph's notice terms that a notice of the predicted
        licence has; for a window, the share of a notice's terms that the window has. licence is
        ``unknown`` if the probability or the similarity is too low, or if the paragraph states a
        name or version that no notice of the licence has. matched are the terms that
        the notices of the licence have as well.
        """
        words = _words(F.col("paragraph"), self.stop_words)
        known = F.array(*map(F.lit, self.known_words))
        likely = paragraphs.where(F.lower("paragraph").rlike(self.may_match))
        found = likely.withColumn("words", words).where(F.arrays_overlap("words", known)).withColumn("terms", _terms(F.col("words")))
        best = self.model.transform(found).withColumn("chances", self._chances()).withColumn("probability", F.array_max("chances"))
        best = best.withColumn("label", (F.array_position("chances", F.col("probability")) - 1).cast("int"))
        notices = self.notices.groupBy("label").agg(F.collect_list("terms").alias("notices"), F.flatten(F.collect_list("terms")).alias("every"))
        best = best.join(F.broadcast(notices), "label")
        told = F.size(F.array_intersect("terms", F.array(*map(F.lit, self.model.stages[0].vocabulary))))
        shared = F.array_max(F.transform("notices", lambda x: F.size(F.array_intersect("terms", x))))
        held = F.array_max(F.transform("notices", lambda x: F.size(F.array_intersect("terms", x)) / F.size(x)))
        names = F.array(*map(F.lit, NOTICES))
        best = best.withColumn("similarity", F.when(F.col("whole"), shared / told).otherwise(held))
        other = F.array_except(_stated(F.col("paragraph"), self.stop_words), F.col("every"))
        sure = (F.col("probability") >= self.min_probability) & (F.col("similarity") >= MIN_SIMILARITY) & (F.size(other) == 0)
        licence = F.when(sure, F.get(names, F.col("label"))).otherwise(UNKNOWN)
        best = best.withColumns({"licence": licence, "matched": F.array_intersect("terms", "every")})
        return best.select(*paragraphs.columns, "licence", "probability", "similarity", "matched")


def scan_licences(docs: DataFrame) -> DataFrame:
    """doc_id, licences (different ones, in order) and notices (line, licence, probability, similarity) of every document.

    Each line of a text is a paragraph; lines count from 0. A line names each licence once, with
    the most similar place. What also belongs to a fuller notice of another licence in the same
    line, such as wording that related licences share, is no notice of its own. Documents without a notice, and null
    or empty texts, have empty lists. Rows that repeat a doc_id are all returned, each with the
    notices of all of them; a null doc_id has none. Other columns are not read.
    """
    classifier = LicenceClassifier(docs.sparkSession)
    signs = rf"\b(?:{'|'.join(SIGNS)})\b"
    likely = docs.where(F.col("doc_id").isNotNull() & F.lower("text").rlike(signs))
    lines = likely.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
    pieces = lines.where(F.lower("paragraph").rlike(signs)).select("doc_id", "line", F.explode(_windows(F.col("paragraph"))).alias("piece"))
    found = classifier.classify(pieces.select("doc_id", "line", "piece.*")).where(F.col("licence") != UNKNOWN)
    best = F.max_by(F.struct("probability", "similarity", "matched"), F.struct("whole", "similarity", "probability"))
    found = found.groupBy("doc_id", "line", "licence").agg(best.alias("best")).select("doc_id", "line", "licence", "best.*")
    found = found.groupBy("doc_id", "line").agg(F.collect_list(F.struct("licence", "probability", "similarity", "matched")).alias("every"))
    fuller = lambda x, y: (F.size(y["matched"]) > F.size(x["matched"])) & (F.size(F.array_except(x["matched"], y["matched"])) == 0)
    own = F.filter("every", lambda x: ~F.exists("every", lambda y: fuller(x, y)))
    found = found.select("doc_id", "line", F.explode(own).alias("found")).select("doc_id", "line", "found.*")
    notice = F.struct("line", "licence", "probability", "similarity")
    found = found.groupBy("doc_id").agg(F.array_sort(F.collect_list(notice)).alias("notices"))
    none = F.array().cast("array<struct<line:int,licence:string,probability:double,similarity:double>>")
    every = docs.select("doc_id").join(found, "doc_id", "left").withColumn("notices", F.coalesce("notices", none))
    return every.select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices")


def run_licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document announces, with the lines that say so."""
    return scan_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
