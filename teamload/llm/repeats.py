"""Removing long byte strings that occur earlier in the corpus, exactly.

Equality of all 100-byte strings is what a suffix array, cut at 100 bytes, would
tell. Sorting every suffix costs many times the text in shuffles, so, as in
difference-cover sorting, only a sample of places is named and compared, and the
others are settled through the sample:

1. The sample is chosen by content. Each 100-byte string is assigned to the place
   of its smallest 32-byte hash, so equal strings have equal samples. The run of
   strings around one sampled place is named by a hash of all its bytes.
2. Equal names are sorted next to each other: all but the earliest repeat.
3. Samples whose surroundings differ are the rest. Their runs, and only theirs, are
   brought together with the bytes they cover, and their strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teamload.llm.corpus import mix, read_corpus, span_sums, text_slices
from teamload.sources.tables import new_folder

#: Bytes of a repeated string, and of the grams that choose the sample.
LENGTH, GRAM = 100, 32
#: Bits of the filter that marks the runs to compare string by string: a fixed 32 MB.
FILTER_BITS = 1 << 28
#: Different surroundings of one sample that are compared in one task.
CROWD = 20_000
#: A place is the first byte, below a few bits that tell texts with the same id apart.
FIRST_BITS = 40
NO_ID = -(1 << 63)
RANGES = "doc long, place long, run long"


def span_names(sums: np.ndarray, down: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def sampled_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring 100-byte strings with the same sampled place.

    Returns the place's name, first and last string of each run, the text number,
    a place for each text's first byte, and the sums to name further spans with.
    """
    sums, down = span_sums(data, False)
    sizes = np.diff(offsets)
    texts = span_names(sums, down, offsets[:-1], offsets[1:]) >> np.uint64(FIRST_BITS + 1)
    strings = np.maximum(sizes - LENGTH + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), strings)
    at = np.arange(len(owner)) + (offsets[:-1] - np.cumsum(strings) + strings)[owner]
    if not len(at):
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none, none, none, texts.astype(np.int64), sums, down
    places = np.uint64((1 << int(len(data)).bit_length()) - 1)
    grams = len(data) - GRAM + 1
    hashes = (sums[GRAM:] - sums[:grams]) * down[:grams]
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    least = hashes & ~places | np.arange(grams, dtype=np.uint64)
    width, window = 1, LENGTH - GRAM + 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - window + width], least[window - width :])
    sample = (least[at] & places).astype(np.int64)
    new = np.flatnonzero(np.append(True, (sample[1:] != sample[:-1]) | (owner[1:] != owner[:-1])))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    names = span_names(sums, down, sample[new], sample[new] + GRAM)
    return names, first, last, owner[new], texts.astype(np.int64), sums, down


def earliest(names: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which rows are at the earliest place with their name; a document that comes twice has each place twice."""
    by = np.lexsort((place, doc, names))
    new = np.append(True, names[by][1:] != names[by][:-1])[: len(by)]
    first = by[new][np.cumsum(new) - 1]
    result = np.zeros(len(by), bool)
    result[by] = (doc[by] == doc[first]) & (place[by] == place[first])
    return result


def repeated_runs(documents: DataFrame) -> DataFrame:
    """Runs of strings that repeat as a whole, and samples whose surroundings differ (``anchor`` set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, _, data, offsets in text_slices(batch.column(1)):
                names, first, last, owner, texts, sums, down = sampled_runs(data, offsets)
                context = span_names(sums, down, first, last + LENGTH)
                doc, place = ids[a + owner], (texts[owner] << FIRST_BITS) + first - offsets[owner]
                new = earliest(context, doc, place)
                # What repeats within the slice is known here and needs no company.
                names = np.where(new, names, mix(context + place.view(np.uint64) + doc.view(np.uint64)))
                columns = [names.view(np.int64), context.view(np.int64), doc, place, last - first + 1]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(~new)], ["anchor", "context", "doc", "place", "run", "known"])

    rows = documents.mapInArrow(run, f"anchor long, context long, {RANGES}, known boolean")
    alike = Window.partitionBy("anchor")
    # Rows at the same place have the same rank, so copies of a document don't repeat each other.
    again = F.col("known") | (F.rank().over(Window.partitionBy("anchor", "context").orderBy("doc", "place")) > 1)
    same = F.when(~F.col("known"), F.col("context"))
    differs = F.min(same).over(alike) != F.max(same).over(alike)
    # Dealt by anchor once, for both windows.
    ranked = rows.repartition("anchor").withColumn("again", again)
    judged = ranked.withColumn("differs", F.coalesce(differs, F.lit(False))).filter("again or differs")
    return judged.select("doc", "place", "run", F.when(~F.col("again"), F.col("anchor")).alias("anchor"))


def runs_to_compare(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """The given runs with the bytes that their strings cover, dealt by ``key``: equal strings share it.

    The runs are marked in a filter of fixed size. A run that is marked by chance
    adds a row to compare, nothing else. A run travels whole, at a tenth of what its strings
    would take one by one; only at samples in more than ``CROWD`` surroundings each string
    goes alone, named by its hash, so that no task gets a whole crowd.
    """
    spark = documents.sparkSession
    bit = F.pmod(F.col("anchor").bitwiseXOR(F.col("doc")).bitwiseXOR(F.col("place")), F.lit(FILTER_BITS))
    bits = runs.select(F.floor(bit / 32).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int")).alias("bit"))
    words = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    held = np.zeros(FILTER_BITS // 32, np.uint32)
    held[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)
    # One sample in many thousand runs at most.
    crowds = runs.groupBy("anchor").count().filter(F.col("count") > CROWD).select("anchor").toArrow()["anchor"].to_numpy()
    shared = spark.sparkContext.broadcast((held, crowds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, crowds = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for a, _, data, offsets in text_slices(batch.column(1)):
                names, first, last, owner, texts, sums, down = sampled_runs(data, offsets)
                names, place = names.view(np.int64), (texts[owner] << FIRST_BITS) + first - offsets[owner]
                bit = (names ^ ids[a + owner] ^ place) % FILTER_BITS
                some = held[bit >> 5] >> (bit & 31).astype(np.uint32) & 1 == 1
                crowded = some & np.isin(names, crowds)
                whole, count = np.flatnonzero(some & ~crowded), last - first + 1
                raw = data.tobytes()
                covered = [raw[i:j] for i, j in zip(first[whole].tolist(), (last[whole] + LENGTH).tolist())]
                row, step = steps(np.flatnonzero(crowded), count)
                at = first[row] + step
                columns = [
                    np.append(names[whole], span_names(sums, down, at, at + LENGTH).view(np.int64)), ids[a + np.append(owner[whole], owner[row])],
                    np.append(place[whole], place[row] + step), np.append(count[whole], np.ones(len(row), np.int64)),
                ]
                covered = pa.array(covered + [None] * len(row), pa.binary())
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), covered], ["key", "doc", "place", "run", "covered"])

    return documents.mapInArrow(run, f"key long, {RANGES}, covered binary")


def steps(rows: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the rows as often as ``count`` says, and the numbers from 0 for each."""
    count = count[rows]
    return np.repeat(rows, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def later_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings that occur earlier, as runs, among rows that come sorted by key; strings of the last key are kept for the next batch."""
    key, kept = None, (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, docs, places, runs = (batch.column(c).to_numpy() for c in range(4))
        if keys[0] != key:
            kept = tuple(column[:0] for column in kept)
        covered = batch.column(4).cast(pa.large_binary())
        offsets = np.frombuffer(covered.buffers()[1], np.int64)[covered.offset : covered.offset + len(covered) + 1]
        sums, down = span_sums(np.frombuffer(covered.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], False)
        row, step = steps(np.arange(len(keys)), runs)
        names, alone = keys.view(np.uint64)[row], covered.is_null().to_numpy(False)[row]
        at = (offsets[row] - offsets[0] + step)[~alone]
        names[~alone] = span_names(sums, down, at, at + LENGTH)
        strings = [np.append(old, new) for old, new in zip(kept, (names, docs[row], places[row] + step))]
        new = earliest(*strings)
        again = ~new[len(kept[0]) :]
        starts = np.flatnonzero(again & np.append(True, ~again[:-1] | (row[1:] != row[:-1])))
        ends = np.flatnonzero(again & np.append(~again[1:] | (row[1:] != row[:-1]), True))
        yield pa.RecordBatch.from_arrays([*map(pa.array, (docs[row[starts]], places[row[starts]] + step[starts], ends - starts + 1))], ["doc", "place", "run"])
        of_last = np.append(np.full(len(kept[0]), keys[0] == keys[-1]), keys[row] == keys[-1])
        key, kept = keys[-1], tuple(column[new & of_last] for column in strings)


def repeated_strings(documents: DataFrame, runs: DataFrame) -> DataFrame:
    """Strings that repeat among those of the given runs, neighbours in one row."""
    rows = runs_to_compare(documents, runs).repartition("key").sortWithinPartitions("key", "doc", "place")
    return rows.mapInArrow(later_strings, RANGES)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document's text without the bytes of 100-byte strings that occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one; a null id comes first. Rows with equal id and text are one document.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (bytes).
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "repeats")
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    repeated_runs(texts).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    repeated_strings(texts, runs.filter("anchor is not null")).write.parquet(f"{folder}/strings")
    ranges = runs.filter("anchor is null").drop("anchor").union(spark.read.parquet(f"{folder}/strings"))
    by_doc = ranges.groupBy("doc").agg(F.collect_list("place").alias("places"), F.collect_list("run").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = []
            for a, b, data, offsets in text_slices(batch.column(1)):
                sums, down = span_sums(data, False)
                variants = (span_names(sums, down, offsets[:-1], offsets[1:]) >> np.uint64(FIRST_BITS + 1)).astype(np.int64)
                for i in range(b - a):
                    text = data[offsets[i] : offsets[i + 1]]
                    edges = np.zeros(len(text) + 1, np.int64)
                    if batch.column(2)[a + i].is_valid:
                        places, lengths = (batch.column(c)[a + i].values.to_numpy() for c in (2, 3))
                        own = places >> FIRST_BITS == variants[i]
                        first = places[own] & ((1 << FIRST_BITS) - 1)
                        np.add.at(edges, first, 1)
                        np.add.at(edges, first + lengths[own] + LENGTH - 1, -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                    result.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
            columns = list(zip(*result)) or [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(by_doc, "doc", "left").select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "text", "places", "runs")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    left = remove_repeats(read_corpus(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
