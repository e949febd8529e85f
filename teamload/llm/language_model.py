"""Language model scoring with a hashed maximum-entropy model over word classes.

A word's probability is that of its class given the words before, times that of
the word within its class. Classes are word endings, which carry most of a text's
language and grammar. The class model is a softmax over hashed features: the word
before, the pair of classes before, and a pair further back that skips the last
two words. Tasks update their own copy of the weights by gradient steps on small
batches; the copies are averaged by the tokens they have seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.llm.corpus import byte_values, id_remainder, read_corpus, text_slices, words_of
from teamload.sources.tables import new_folder

CLASSES, BUCKETS, FEATURES = 64, 4096, 3
#: Rounds of training, each on its own share of the documents, and tokens of a gradient step.
ROUNDS, BATCH, RATE = 2, 16_384, 0.5
#: Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 500_000
#: Weights are added up in blocks of so many rows.
BLOCK = 512
END = np.uint64(1)


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts with an end after each text: hash, class and text number."""
    words, text, starts, ends = words_of(data, offsets, fold_case=True)
    texts = len(offsets) - 1
    tokens, classes = np.full(len(words) + texts, END), np.zeros(len(words) + texts, np.int64)
    at = np.arange(len(words)) + text
    tokens[at] = words
    values = byte_values(True)
    last = values[data[ends - 1]]
    before = np.where(ends - starts > 1, values[data[np.maximum(ends - 2, 0)]], np.uint64(0))
    classes[at] = ((last * np.uint64(3) + before) >> np.uint64(40)) % np.uint64(CLASSES - 1) + np.uint64(1)
    return tokens, classes, np.repeat(np.arange(texts), np.bincount(text, minlength=texts) + 1)


def feature_rows(tokens: np.ndarray, classes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows of the weights that the words before each token select; nothing reaches into another text."""

    def back(values: np.ndarray, steps: int) -> np.ndarray:
        moved = np.zeros(len(values), np.int64)
        moved[steps:] = np.where(text[steps:] == text[:-steps], values[:-steps], 0) if len(values) > steps else 0
        return moved

    word = back((tokens >> np.uint64(52)).astype(np.int64), 1)
    return np.stack([word, BUCKETS + back(classes, 1) * CLASSES + back(classes, 2), 2 * BUCKETS + back(classes, 3) * CLASSES + back(classes, 4)])


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights[rows[0]]
    for row in rows[1:]:
        logits += weights[row]
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def train_round(documents: DataFrame, weights: np.ndarray) -> np.ndarray:
    """The weights after every task has gone once through its documents, averaged by tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = shared.value.copy(), 0
        squares = np.full(len(own), 1.0, np.float32)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                tokens, classes, text = tokens_of(data, offsets)
                rows = feature_rows(tokens, classes, text)
                for a in range(0, len(tokens), BATCH):
                    part = rows[:, a : a + BATCH]
                    slope = class_chances(own, part)
                    slope[np.arange(part.shape[1]), classes[a : a + BATCH]] -= 1
                    for row in part.astype(np.int16):
                        by = np.argsort(row, kind="stable")
                        new = np.flatnonzero(np.append(True, np.diff(row[by])))
                        change, touched = np.add.reduceat(slope[by], new), row[by][new]
                        squares[touched] += (change**2).sum(1)
                        own[touched] -= RATE * change / np.sqrt(squares[touched])[:, None]
                seen += len(tokens)
        own *= seen
        blocks = [own[a : a + BLOCK].tobytes() for a in range(0, len(own), BLOCK)] if seen else []
        yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([seen] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())], ["block", "seen", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float32).astype(float) for x in rows["sums"]) / rows["seen"].sum()
        return pd.DataFrame({"block": rows["block"][:1], "sums": [total.astype(np.float32).tobytes()]})

    updates = documents.select("text").mapInArrow(run, "block int, seen long, sums binary")
    result = weights.copy()
    for row in updates.groupBy("block").applyInPandas(add, "block int, sums binary").collect():
        result[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.sums, np.float32).reshape(-1, CLASSES)
    return result


def count_words(documents: DataFrame) -> DataFrame:
    """How often every token occurs: rows (token, class, count)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                tokens, classes, _ = tokens_of(data, offsets)
                found, first, count = np.unique(tokens, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(classes[first]), pa.array(count)], ["token", "class", "count"])

    return documents.select("text").mapInArrow(run, "token long, class long, count long").groupBy("token", "class").agg(F.sum("count").alias("count"))


class Model(NamedTuple):
    """Class weights, tokens and kinds of tokens in each class, and the written counts of all tokens."""

    weights: np.ndarray
    tokens: np.ndarray
    kinds: np.ndarray
    counts: DataFrame


def fit_language_model(documents: DataFrame) -> Model:
    """Counts and class weights from all the given texts."""
    folder = new_folder(documents.sparkSession, "language-model")
    count_words(documents).write.parquet(folder)
    counts = documents.sparkSession.read.parquet(folder)
    tokens, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("class").agg(F.sum("count").alias("tokens"), F.count("*").alias("kinds")).collect():
        tokens[row["class"]], kinds[row["class"]] = row.tokens, row.kinds
    weights = np.zeros((FEATURES * BUCKETS, CLASSES), np.float32)
    weights[:] = np.log((tokens + 1) / (tokens.sum() + CLASSES)) / FEATURES
    for turn in range(ROUNDS):
        weights = train_round(documents.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == turn), weights)
    return Model(weights, tokens, kinds, counts)


def language_scores(documents: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text under the model and under plain word counts.

    Null texts have the end token only. Each class keeps room for one unseen
    word, as the plain counts do, so texts with unknown words have a score too.
    """
    spark = documents.sparkSession
    held = model.counts.orderBy(F.desc("count"), "token").limit(HELD_WORDS).select("token", "count").toArrow()
    names, counts = held["token"].to_numpy().view(np.uint64), held["count"].to_numpy()
    by = np.argsort(names)
    shared = spark.sparkContext.broadcast((model.weights, np.append(names[by], np.uint64(2**64 - 1)), np.append(counts[by], 0)))
    room = np.log10(model.tokens + model.kinds + 1)
    base_room = np.log10(model.tokens.sum() + model.kinds.sum() + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, names, counts = shared.value
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(1)):
                tokens, classes, text = tokens_of(data, offsets)
                rows, chance = feature_rows(tokens, classes, text), np.empty(len(tokens))
                for i in range(0, len(tokens), BATCH):
                    part = class_chances(weights, rows[:, i : i + BATCH])
                    chance[i : i + BATCH] = part[np.arange(len(part)), classes[i : i + BATCH]]
                at = np.searchsorted(names, tokens)
                found = names[at] == tokens
                known = np.where(found, np.log10(counts[at] + 1), 0)
                total = lambda values: pa.array(np.bincount(text, values, minlength=b - a))
                rest = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(np.bincount(text[~found], minlength=b - a))).astype(np.int32)), pa.array(tokens[~found].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(np.bincount(text, minlength=b - a)), pa.array(np.bincount(text[found], minlength=b - a)),
                     total(known - base_room), total(known - room[classes] + np.log10(np.maximum(chance, 1e-30))), rest],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score", "rest"],
                )

    folder = new_folder(spark, "language-scores")
    shape = "doc_id long, n_tokens long, n_known long, base_score double, score double, rest array<long>"
    parts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, shape)
    parts.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    parts = spark.read.parquet(folder)
    rare = parts.select("row", F.explode("rest").alias("token")).join(model.counts, "token")
    rare = rare.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1)).alias("gain"))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return parts.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(int(model.tokens.sum())).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document; a seventh of the ids is held out of the training."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    fold = id_remainder(F.col("doc_id"), 7)
    scores = language_scores(documents, fit_language_model(documents.filter(fold != 2)))
    return scores.withColumn("held_out", fold == 2)
