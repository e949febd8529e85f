"""Near-duplicate groups by SimHash fingerprints, found with a Golay code.

Documents with alike shingles have 64-bit fingerprints that differ in few bits. To
find these without comparing all pairs, a fingerprint is cut into three segments of
two halves each. The perfect Golay code of 23 bits has a codeword within three bits
of any segment, and two segments that differ in at most two bits share one of the
codewords within four bits of each. So the index of a nearby codeword is a key that
tolerates errors.

Up to four errors fall so that one segment has at most two and two of the other four
halves have none. Every fingerprint is therefore stored under each nearby codeword of
each segment, joined with each two halves of the others: about 96 keys of 33 bits or
more. Linked fingerprints always share a key, others hardly ever do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from teamload.llm.corpus import LOWER, UPPER, read_corpus
from teamload.llm.similarity import components
from teamload.sources.tables import new_folder

#: Words of a shingle, and the most bits in which linked fingerprints differ.
WORDS, ERRORS = 4, 4
#: First bit and number of bits of the six halves; two neighbours make a segment.
HALVES = ((0, 11), (11, 11), (22, 11), (33, 10), (43, 11), (54, 10))
#: Generator polynomial of the Golay code, with 11 check bits.
GOLAY, CHECK_BITS = 0b101011100011, 11
#: Shingles hashed at once, and fingerprints under one key that one task compares.
HASHED, BUCKET = 1 << 16, 20_000
CASE = bytes.maketrans(UPPER.encode(), LOWER.encode())


def fingerprint(text: bytes | None) -> int:
    """SimHash of a text: the majority of each bit over the hashes of its word shingles."""
    words = (text or b"").translate(CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(WORDS, len(words)) - 1 :].tolist()
    starts, ones = starts[: len(last)].tolist(), np.zeros(64, np.int64)
    for at in range(0, len(last), HASHED):
        hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[at : at + HASHED], last[at : at + HASHED])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of the upper 12 bits, and for each syndrome the errors of up to four bits with their number."""
    upper = np.zeros(1 << 12, np.int64)
    for value in range(1 << 12):
        rest = value << CHECK_BITS
        while rest >> CHECK_BITS:
            rest ^= GOLAY << (rest.bit_length() - CHECK_BITS - 1)
        upper[value] = rest
    errors, counts = np.zeros((1 << CHECK_BITS, 6), np.int64), np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            syndrome = upper[error >> CHECK_BITS] ^ (error & ((1 << CHECK_BITS) - 1))
            errors[syndrome, counts[syndrome]] = error
            counts[syndrome] += 1
    return upper, errors, counts


def nearby_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within four bits of each 23-bit segment, and which of the six places are used."""
    upper, errors, counts = golay_tables()
    syndromes = upper[segments >> CHECK_BITS] ^ (segments & ((1 << CHECK_BITS) - 1))
    return (segments[:, None] ^ errors[syndromes]) >> CHECK_BITS, np.arange(6) < counts[syndromes][:, None]


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all fingerprints, and the row of each key's fingerprint."""
    halves = [((prints >> np.uint64(first)) & np.uint64((1 << bits) - 1)).astype(np.int64) for first, bits in HALVES]
    keys, rows = [], []
    for segment in range(3):
        low, high = 2 * segment, 2 * segment + 1
        codewords, used = nearby_codewords(halves[low] | halves[high] << HALVES[low][1])
        row, place = np.nonzero(used)
        for a, b in combinations([h for h in range(6) if h not in (low, high)], 2):
            exact = ((segment * 6 + a) * 6 + b) << 22 | halves[a] << 11 | halves[b]
            keys.append(exact[row] << 12 | codewords[row, place])
            rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def near_groups(prints: np.ndarray) -> np.ndarray:
    """Smallest fingerprint that each of the distinct fingerprints is linked to, directly or through others."""
    least, left = prints.copy(), np.arange(len(prints))
    while len(left):
        waiting, left, group = [left[0]], left[1:], [left[0]]
        while waiting and len(left):
            near = np.bitwise_count(prints[left] ^ prints[waiting.pop()]) <= ERRORS
            found = left[near].tolist()
            waiting += found
            group += found
            left = left[~near]
        least[group] = prints[group].min()
    return least


def bucket_links(keyed: DataFrame) -> DataFrame:
    """Pairs (a, b) of fingerprints that tie together what is linked under the same key.

    Takes rows (key, print) sorted by key within each partition. Keys with more than
    ``BUCKET`` fingerprints are not compared here but returned with their key.
    """
    names = ["a", "b", "key"]

    def rows(a: np.ndarray, b: np.ndarray | None, key: np.ndarray | None) -> pa.RecordBatch:
        columns = [a.view(np.int64), b, key]
        return pa.RecordBatch.from_arrays([pa.nulls(len(a), pa.int64()) if c is None else pa.array(c.view(np.int64)) for c in columns], names)

    def link(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        """Links of whole runs of equal keys."""
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(first, len(keys)))
        two = first[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= ERRORS]
        one, other = [np.maximum(prints[two], prints[two + 1])], [np.minimum(prints[two], prints[two + 1])]
        for at, size in zip(first[sizes > 2], sizes[sizes > 2]):
            run = np.unique(prints[at : at + size])
            least = near_groups(run)
            one.append(run[run != least])
            other.append(least[run != least])
        pairs = np.unique(np.stack([np.concatenate(one), np.concatenate(other)]), axis=1)
        return rows(pairs[0], pairs[1], None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, large = np.zeros(0, np.int64), np.zeros(0, np.uint64), None
        for batch in batches:
            if not len(batch):
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            if large is not None:
                end = np.searchsorted(keys, large, "right")
                yield rows(prints[:end], None, keys[:end])
                keys, prints = keys[end:], prints[end:]
                large = large if not len(keys) else None
            if not len(keys):
                continue
            # The last key may go on in the next batch.
            end = np.searchsorted(keys, keys[-1])
            if end:
                yield link(keys[:end], prints[:end])
            keys, prints = keys[end:], prints[end:]
            if len(keys) > BUCKET:
                yield rows(prints, None, keys)
                large, keys, prints = keys[-1], keys[:0], prints[:0]
        if len(keys):
            yield link(keys, prints)

    return keyed.mapInArrow(run, "a long, b long, key long")


def block_links(large: DataFrame) -> DataFrame:
    """Links under the keys (key, a) that have very many fingerprints, whose blocks meet pairwise."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        prints = np.unique(rows["a"].to_numpy().view(np.uint64))
        least = near_groups(prints)
        changed = prints != least
        return pd.DataFrame({"a": prints[changed].view(np.int64), "b": least[changed].view(np.int64)})

    blocks = large.groupBy("key").agg(F.ceil(2 * F.count("*") / BUCKET).alias("blocks"))
    own = F.pmod(F.xxhash64("a"), F.col("blocks"))
    met = large.join(blocks, "key").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    # With one block or more, a block meets itself whenever it meets another.
    met = met.filter("own != other or blocks = 1").withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return met.select("key", "low", "high", "a").groupBy("key", "low", "high").applyInPandas(link, "a long, b long")


def fingerprint_groups(documents: DataFrame) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it is in.

    Takes ``doc_id`` and ``text``; other columns are left out. ``fingerprint`` is a
    64-bit number as a long, and ``component_id`` the smallest id of all documents
    linked to it, directly or through others. Null, empty and wordless texts have the
    fingerprint 0, so they are copies of each other; repeated rows are too, and each
    comes back. A very long text counts whole, and an empty table gives no rows.
    """
    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "fingerprints")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            keys, row = fingerprint_keys(prints.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[row])], ["key", "print"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, print long")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    firsts = rows.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    keyed = firsts.select("print").mapInArrow(spread, "key long, print long")
    bucket_links(keyed.repartition("key").sortWithinPartitions("key")).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    links = found.filter("key is null").select("a", "b").union(block_links(found.filter("key is not null").select("key", "a")))
    groups = components(spark, links).select(F.col("a").alias("print"), "b")
    named = firsts.join(groups, "print", "left").withColumn("group", F.coalesce("b", "print"))
    smallest = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    keyed = named.join(smallest, "group").select("print", "component_id")
    return rows.join(keyed, "print", "left").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def fingerprint_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and near-duplicate group of every document."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return fingerprint_groups(read_corpus(spark, tables_dir, "documents")).withColumn("fingerprint", digits)
