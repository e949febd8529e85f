"""Text statistics of whole documents, and labelled rows to fit classifiers on."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from teamload.llm.corpus import id_remainder, mix, text_slices, words_of

#: Labelled documents that a classifier is fitted on at most.
FIT_ROWS = 20_000
#: Bytes whose share of the text is a statistic of its own.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#$%&*@^~", b"|<>{}[]\\_=", b".,;:", b"\n", bytes(range(128, 256))]

Measure = Callable[[np.ndarray, np.ndarray], np.ndarray]


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Length, word and character statistics: a row of numbers for each text, zeros where it has no words."""
    texts = len(offsets) - 1
    kind = np.zeros(256, np.int64)
    for i, group in enumerate(GROUPS, 1):
        kind[list(group)] = i
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    shares = np.bincount(owner * (len(GROUPS) + 1) + kind[data], minlength=texts * (len(GROUPS) + 1)).reshape(texts, -1)[:, 1:]
    words, text, starts, ends = words_of(data, offsets, fold_case=True)
    count = np.bincount(text, minlength=texts)
    different = np.unique(mix(words ^ mix(text.astype(np.uint64))), return_index=True)[1]
    distinct = np.bincount(text[different], minlength=texts)
    again = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    repeated = np.bincount(text[1:][again], minlength=texts)
    some, size = np.maximum(count, 1), np.maximum(np.diff(offsets), 1)
    return np.column_stack([
        np.log1p(count),
        np.log1p(np.bincount(text, ends - starts, minlength=texts) / some),
        np.log((distinct + 1) / (some + 1)) / np.log(some + 2),
        np.log(repeated / some + 0.01),
        np.log(shares / size[:, None] + 0.003),
    ])


def measured(documents: DataFrame, measure: Measure) -> DataFrame:
    """``measure`` of every text as an array column ``features``, other columns kept; ``text`` comes last and goes."""
    kept = [c for c in documents.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_slices(batch.column(len(kept))):
                found = measure(data, offsets)
                values = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel(), pa.float64()))
                yield pa.RecordBatch.from_arrays([*(batch.column(i)[a:b] for i in range(len(kept))), values], [*kept, "features"])

    ordered = documents.select(*kept, "text")
    return ordered.mapInArrow(run, StructType([*ordered.schema[:-1], StructField("features", ArrayType(DoubleType()))]))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int = 0, rows: int = FIT_ROWS) -> DataFrame:
    """Texts with their label, at most ``rows``, picked by a hash of the id; the held-out fold is left out.

    The picked labels are bounded by ``rows``, so they are sent to every task and
    the documents stay where they are.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (id_remainder(F.col("doc_id"), folds) != held_out))
    picked = known.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text")
