"""Group spelling variants: words that differ in one letter from a much more frequent word.

The words' prefixes are the nodes of a trie, and their suffixes those of a trie of the reversed
words. A word is given by any pair of a prefix node and the suffix node that follows it. The
dictionary lists these pairs for every word, and also the pairs around each letter, which skip it. Two
words with the same skipping pair differ in that letter. A skipping pair that is another word's
plain pair shows that the other word has one letter less. Each near pair of words is found exactly once,
and as many words share a pair as there are letters, so no group grows with the number of words.

A node's number is a hash of its path, so tasks number nodes without asking each other, and a word
of a million letters costs a million numbers and not as many strings. What the join finds is
checked on the words themselves.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import raw, slices, span_hashes
from tessera.session import checkpoint_root

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
MIN_RATIO = 2
#: One of so many occurrences loses a letter when words are read with ``noise``.
NOISE = 97

_NODES = "id long, at int, prefix long, suffix long, skips boolean, last boolean"


def _without_letter(run: Column, at: Column) -> Column:
    return F.concat(F.left(run, at), F.substring(run, at + 2, F.char_length(run)))


def count_words(docs: DataFrame, noise: int = NOISE) -> DataFrame:
    """word and n, how often it occurs in the texts (doc_id, text).

    Words are the longest runs of Latin-1 letters, A-Z read as a-z. To try how well variants are found, a
    letter is left out of about one in ``noise`` occurrences, chosen by a checksum of doc_id and
    word; 0 leaves the words as they are. A null text has no words; a null doc_id counts as empty text.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    run = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    if not noise:
        return runs.groupBy(run.alias("word")).agg(F.count("*").alias("n"))
    runs = runs.select(run.alias("run"), F.crc32(F.concat_ws(":", "doc_id", run).cast("binary")).alias("h"))
    at = (F.col("h") % F.char_length("run")).cast("int")
    word = F.when(F.col("h") % noise == 0, _without_letter(F.col("run"), at)).otherwise(F.col("run"))
    return runs.groupBy(word.alias("word")).agg(F.count("*").alias("n"))


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of nodes around every gap between letters of a word, and around every letter."""
    for batch in batches:
        for first, words in slices(batch.column(1), limit=1 << 17):
            ids = batch.column(0).slice(first, len(words)).to_numpy()
            # Every letter is one byte in Latin-1.
            data, bounds = raw(pa.array([x.encode("latin-1") for x in words.to_pylist()], pa.binary()))
            size = np.diff(bounds)
            for skips in (False, True):
                places = size + (not skips)
                row = np.repeat(np.arange(len(size)), places)
                at = np.arange(len(row)) - np.repeat(np.cumsum(places) - places, places)
                start, end, here = bounds[row], bounds[row + 1], bounds[row] + at
                prefix, suffix = span_hashes(data, start, here), span_hashes(data, here + skips, end)
                last = np.ones(len(row), dtype=bool)
                if skips:
                    # Leaving out any of several equal letters in a row gives the same word; the last one stands for all.
                    inner = here + 1 < end
                    last[inner] = data[here[inner]] != data[here[inner] + 1]
                columns = [pa.array(ids[row]), pa.array(at.astype(np.int32)), pa.array(prefix.view(np.int64)), pa.array(suffix.view(np.int64)), pa.array(np.full(len(row), skips)), pa.array(last)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "at", "prefix", "suffix", "skips", "last"])


def near_words(words: DataFrame) -> DataFrame:
    """id and near, the ids of two words (id, word) that differ by one inserted, deleted or replaced letter; in both directions.

    Words must be distinct and made of Latin-1 letters. They may have any length.
    """
    pairs = words.select("id", "word").mapInArrow(_pairs, _NODES)
    skipping, plain = pairs.where("skips"), pairs.where("NOT skips")
    other = lambda x: x.select("prefix", "suffix", F.col("id").alias("near"))
    replaced = skipping.join(other(skipping), ["prefix", "suffix"]).where("id != near").select("id", "near", "at", F.lit(1).alias("gap"))
    shorter = skipping.where("last").join(other(plain), ["prefix", "suffix"]).select("id", "near", "at", F.lit(0).alias("gap"))
    found = replaced.where("id < near").unionByName(shorter)

    named = found.join(words.select("id", "word"), "id").join(words.select(F.col("id").alias("near"), F.col("word").alias("near_word")), "near")
    rest = lambda x, after: F.substring(x, after + 1, F.char_length(x))
    same = (F.left("word", F.col("at")) == F.left("near_word", F.col("at"))) & (rest(F.col("word"), F.col("at") + 1) == rest(F.col("near_word"), F.col("at") + F.col("gap")))
    return named.where(same).select(F.explode(F.array(F.struct("id", "near"), F.struct(F.col("near").alias("id"), F.col("id").alias("near")))).alias("link")).select("link.*")


def _follow(words: DataFrame) -> DataFrame:
    """id and root, the last word reached from each word (id, next) by going on to the next; itself if there is none.

    Every round doubles the steps taken, and a step at least doubles the count, so a few rounds are enough.
    """
    links = words.select("id", F.coalesce("next", "id").alias("root")).checkpoint()
    while True:
        onward = links.where("id != root").select(F.col("id").alias("root"), F.col("root").alias("onward"))
        longer = links.join(onward, "root", "left").select("id", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved")).checkpoint()
        links = longer.select("id", "root")
        if longer.where("moved").isEmpty():
            return links


def group_variants(counts: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word (word, n) that is long and frequent enough.

    form is the most frequent of the words that differ in one letter, the first in code-point order
    of several; null unless it is at least ``min_ratio`` times as frequent as the word. form_n is its
    count. root is the last word reached by going from form to form, the word itself if it has none.
    n_near is the number of words that differ in one letter. Words must be distinct.
    """
    checkpoint_root(counts.sparkSession)
    chosen = counts.where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    words = chosen.select("word", "n").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    near = near_words(words).join(words.select(F.col("id").alias("near"), F.col("word").alias("form"), F.col("n").alias("form_n")), "near")
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("fewest"), "form", "near")).alias("best"))
    known = words.join(best, "id", "left")
    enough = -F.col("best.fewest") >= min_ratio * F.col("n")
    known = known.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("best")).alias("best")).checkpoint()
    last = _follow(known.select("id", F.col("best.near").alias("next"))).withColumnRenamed("root", "last")
    named = last.join(words.select(F.col("id").alias("last"), F.col("word").alias("root")), "last").select("id", "root")
    return known.join(named, "id").select("word", "best.form", "root", "n", "n_near", (-F.col("best.fewest")).alias("form_n"))


def run_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usual spellings of the words in all documents, some of which lose a letter first."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return group_variants(count_words(docs))
