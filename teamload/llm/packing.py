"""Packing token sequences for training with as little padding as possible.

Every document is tokenized once and cut into full windows and one rest. Only
the number of rests of each length, a bounded table, reaches the driver. There
minimum bin slack fills window after window: a subset-sum over bit sets finds
the multiset of lengths that comes closest to the capacity, and the multiset is
reused while its lengths last. Tasks then look up each piece's place by its
length and its rank among the pieces of that length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from teamload.llm.corpus import read_corpus
from teamload.sources.tables import new_folder

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's token that the rank file leaves out.
SPECIAL = {"<|endoftext|>": 50256}
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACES = PIECES + ", sequence_id long, offset long"


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level vocabulary with its special token."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def whole_tokenizer(ranks_file: str) -> Tokenizer:
    """The same vocabulary from its JSON file, which lies beside the rank file."""
    return Tokenizer.from_file(os.path.splitext(ranks_file)[0] + ".json")


def token_ids(text: str, ranks_file: str) -> list[int]:
    """Ids of a text. The fast encoder gives up on very long runs of white space, the slower one doesn't."""
    try:
        return encoder(ranks_file).encode(text, allowed_special="all")
    except ValueError:
        return whole_tokenizer(ranks_file).encode(text, add_special_tokens=False).ids


def token_pieces(documents: DataFrame, ranks_file: str, size: int, end_id: int) -> DataFrame:
    """Each document's ids and an end id, cut every ``size`` ids; a null text has the end id only."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(text.as_py() or "", ranks_file), end_id], "<u4")
                rows += [
                    (doc_id, at, len(part := ids[at : at + size]), zlib.crc32(part.tobytes()), len(ids))
                    for at in range(0, len(ids), size)
                ]
            columns = list(zip(*rows)) or [[]] * 5
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, with their numbers, whose sum comes closest to ``room`` from below.

    Bit s of a set says that the sum s can be reached. The search ends as soon as
    the room is filled exactly; the sets kept on the way give the numbers back.
    """
    mask, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, part = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            take = min(part, left)
            steps.append((length, take, reached))
            reached |= reached << (take * length) & mask
            left, part = left - take, part * 2
        if reached >> room & 1:
            break
    total, chosen = reached.bit_length() - 1, {}
    for length, take, earlier in reversed(steps):
        if not earlier >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


def slack_plan(counts: dict[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go: rows of length, first rank, sequence, number in it, offset.

    ``counts`` has the number of pieces of each length from 1 to ``size``. Each
    window starts with the longest length left, so the plan has few multisets.
    """
    left, used = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        others = {k: n - (k == longest) for k, n in left.items() if n > (k == longest)}
        chosen = fullest(others, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[k] // n for k, n in chosen.items()), 0
        for length, number in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], sequence, number, offset))
            used[length] += number * times
            left[length] -= number * times
            offset += number * length
            if not left[length]:
                del left[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "number", "offset"]).sort_values(["length", "rank"])


def pack(documents: DataFrame, ranks_file: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents with the sequence and the offset where each one lies.

    Takes ``doc_id`` and ``text``; other columns don't matter. Null and empty
    texts have one piece with the end id, repeated rows are packed as often as
    they come, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "packing")
    token_pieces(documents, ranks_file, size, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    plan = slack_plan({r.length: r["count"] for r in pieces.groupBy("length").count().collect()}, size)

    # Ranks among equal lengths: within salted groups first, so that a frequent length is many groups.
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(4 * spark.sparkContext.defaultParallelism)))
    group = Window.partitionBy("length", "salt")
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = salted.groupBy("length", "salt").count()
    firsts = sizes.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = salted.withColumn("within", F.row_number().over(group.orderBy("doc_id", "start"))).join(firsts, ["length", "salt"])

    key = plan["length"].to_numpy() * (1 << 50) + plan["rank"].to_numpy()
    values = plan[["rank", "sequence", "number", "offset"]].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rank, length = batch.pop("rank").to_numpy(), batch["length"].to_numpy()
            first, sequence, number, offset = values[np.searchsorted(key, length * (1 << 50) + rank, "right") - 1].T
            yield batch.assign(
                sequence_id=sequence + (rank - first) // number, offset=offset + (rank - first) % number * length
            )

    columns = [c.split()[0] for c in PIECES.split(", ")]
    return ranked.select(*columns, (F.col("first") + F.col("within") - 1).alias("rank")).mapInPandas(place, PLACES)


def default_ranks() -> str:
    """The vocabulary's rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(read_corpus(spark, tables_dir, "documents"), default_ranks())
