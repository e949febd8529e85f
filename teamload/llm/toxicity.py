"""Toxicity classifier: boosted trees over a few dense features of a text.

The lexicon is learned from the labels: words that toxic documents use far more
often than others. A text is then described by how dense lexicon words are, how
near they stand to words that address the reader, by capitals and punctuation,
and by words written with digits or signs inside. The trees' output is calibrated
by isotonic regression on rows that the trees have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.llm.corpus import id_remainder, mix, read_corpus, span_sums, text_slices, words_of
from teamload.llm.labelled import measured, text_statistics, training_texts
from teamload.sources.tables import new_folder

#: Words that address the reader, in English, German, French and Spanish.
YOU = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre usted tus ti vosotros".split()
#: Digits that stand for letters in disguised words.
DISGUISE = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
#: Words of the lexicon at most, how many toxic texts must use one, and how much more often than others.
LEXICON, LEAST_TEXTS, TIMES = 200, 5, 8.0


def bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words without the signs around them and with disguises undone: hash, text number, and if written oddly."""
    letter = np.zeros(256, bool)
    letter[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    table = np.arange(256, dtype=np.uint8)
    for digit, meant in DISGUISE.items():
        table[ord(digit)] = ord(meant)
    _, text, starts, ends = words_of(data, offsets)
    inside = letter[data]
    last = np.maximum.accumulate(np.where(inside, np.arange(len(data)), -1))
    following = np.minimum.accumulate(np.where(inside, np.arange(len(data)), len(data))[::-1])[::-1]
    first, end = following[starts], last[ends - 1] + 1
    real = first < end
    first, end, text = first[real], end[real], text[real]
    sums, down = span_sums(table[data], True)
    hashes = mix((sums[end] - sums[first]) * down[first] + (end - first).astype(np.uint64))
    odd = np.append(0, np.cumsum(~inside | ((data >= 48) & (data < 58))))
    signs = odd[end] - odd[first]
    return hashes, text, (signs > 0) & (signs < end - first)


def hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.unique(bare_words(data, np.array([0, len(data)]))[0])


def toxicity_features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """Lexicon count and density, hits near an address, odd spellings, and the general statistics."""
    texts = len(offsets) - 1
    hashes, text, odd = bare_words(data, offsets)
    hit, you = np.isin(hashes, lexicon), np.flatnonzero(np.isin(hashes, hash_words(YOU)))
    at = np.flatnonzero(hit)
    near = np.zeros(len(at), bool)
    for shift in (-1, 0):
        if len(you):
            other = you[np.clip(np.searchsorted(you, at) + shift, 0, len(you) - 1)]
            near |= (np.abs(other - at) <= 5) & (text[other] == text[at])
    count = lambda which: np.bincount(text[which], minlength=texts)
    words = np.maximum(np.bincount(text, minlength=texts), 1)
    return np.column_stack([count(hit), count(hit) / words, np.bincount(text[at[near]], minlength=texts), count(odd) / words, text_statistics(data, offsets)])


def learn_lexicon(texts: DataFrame) -> np.ndarray:
    """Hashes of the words that mark toxic texts, from the share of texts of either label that use them."""

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).to_numpy()
            for a, _, data, offsets in text_slices(batch.column(1)):
                hashes, text, _ = bare_words(data, offsets)
                once = np.unique(mix(hashes ^ mix(text.astype(np.uint64))), return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(labels[a + text[once]]), pa.array(hashes[once].view(np.int64))], ["label", "word"])

    words = texts.select(F.col("label").cast("long"), "text").mapInArrow(used, "label long, word long")
    totals = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, clean = F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ratio = (F.col("toxic") / totals.get(1, 1)) / ((F.col("clean") + 1) / totals.get(0, 1))
    marked = words.groupBy("word").agg(toxic.alias("toxic"), clean.alias("clean")).filter((F.col("toxic") >= LEAST_TEXTS) & (ratio >= TIMES))
    return np.array([r.word for r in marked.orderBy(F.desc(ratio), "word").limit(LEXICON).collect()], np.int64).view(np.uint64)


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """``doc_id`` and ``score`` of every document: the calibrated probability that it is toxic.

    Fitted on a bounded number of labelled documents outside fold 0. Null texts
    count as empty; with labels of one kind only, or none, all scores are equal.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "toxicity")
    training_texts(documents, labels, "toxic", folds).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    lexicon = learn_lexicon(texts)
    measure = partial(toxicity_features, lexicon=lexicon)
    measured(texts, measure).write.parquet(f"{folder}/features")
    known = spark.read.parquet(f"{folder}/features").withColumn("vector", array_to_vector("features"))
    calibration = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    kinds = {(r.part, r.label) for r in known.select(calibration.alias("part"), "label").distinct().collect()}
    if len(kinds) < 4:
        share = known.agg(F.avg("label")).head()[0]
        return documents.select("doc_id", F.lit(0.0 if share is None else float(share)).alias("score"))
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=3, seed=7).fit(known.filter(~calibration))
    chance = vector_to_array("probability")[1]
    seen = trees.transform(known.filter(calibration)).select(chance.alias("chance"), F.col("label").cast("double").alias("label"))
    steps = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(seen)
    scored = measured(documents.select("doc_id", "text"), measure).withColumn("vector", array_to_vector("features"))
    return steps.transform(trees.transform(scored).withColumn("chance", chance)).select("doc_id", "score")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out of the fit."""
    scores = toxicity_scores(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
    return scores.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
