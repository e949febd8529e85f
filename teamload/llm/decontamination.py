"""Finding benchmark passages in documents, word for word.

Every item is a set of windows of ten words. A window can only occur where its
rarest word occurs, so that one word, picked by how often all documents use each
word, is the prefix that candidates are joined on. The place of the word in the
window bounds where the window could start, and the words around it are then
compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.llm.corpus import lower_ascii, read_corpus
from teamload.sources.tables import new_folder

#: What separates words: every ASCII character but digits and letters.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Prefix words that one pass over the documents looks for; more take more passes.
BLOCK_WORDS = 20_000


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAK), "")


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Every run of ``size`` words of an item; a shorter item with words is one run."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words_of(F.col("text")).alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))).alias("at")
    placed = words.filter(F.size("words") > 0).select("item_id", "words", starts)
    return placed.select("item_id", F.slice("words", F.col("at"), size).alias("window")).distinct()


def with_prefix(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Windows with their rarest word over all documents, its place, and the block it is looked up in."""
    counts = documents.select(F.explode(words_of(F.col("text"))).alias("word")).groupBy("word").count()
    placed = windows.select("item_id", "window", F.posexplode("window").alias("place", "word"))
    used = placed.select("word").distinct().join(counts, "word", "left")
    rarest = F.min_by(F.struct("word", "place"), F.struct(F.coalesce("count", F.lit(0)), "word", "place"))
    chosen = placed.join(used, "word").groupBy("item_id", "window").agg(rarest.alias("rarest")).select("item_id", "window", "rarest.*")
    return chosen.withColumn("block", F.pmod(F.xxhash64("word"), F.lit(1 << 20)))


def contamination(documents: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Words of each document inside benchmark windows, one row for each input row.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``. ``items`` lists the
    ids, as text, of the items with a window in the document. Null texts have no
    words; without items nothing is hit; items without an id count as one.
    """
    spark = documents.sparkSession
    folder = new_folder(spark, "decontamination")
    with_prefix(item_windows(items, size), documents).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    prefixes = windows.select("word", "block").distinct()
    blocks = max(1, -(-prefixes.count() // BLOCK_WORDS))

    # An empty word behind the others stands for the document itself and is always found.
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    placed = texts.select("*", F.posexplode(F.concat("words", F.array(F.lit("")))).alias("at", "word"))
    first = F.greatest(F.col("at") - size + 2, F.lit(1))
    for block in range(blocks):
        wanted = [r.word for r in prefixes.filter(F.col("block") % blocks == block).select("word").collect()]
        placed.filter(F.col("word").isin("", *wanted)).select(
            "row", "doc_id", "text_hash", "word", (F.col("at") + 1).alias("at"), first.alias("first"),
            F.when(F.col("word") != "", F.slice("words", first, 2 * size - 1)).alias("near"),
        ).write.parquet(f"{folder}/places/block={block}")
    found = spark.read.parquet(f"{folder}/places")

    near = found.filter("word != ''").select("row", "word", "at", "first", "near")
    start = F.col("at") - F.col("place")
    occurs = (start >= F.col("first")) & (F.slice("near", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("window")) == F.col("window"))
    hits = near.join(windows.drop("block"), "word").filter(occurs).select(
        "row", "item_id", F.struct(start.alias("start"), (start + F.size("window")).alias("end")).alias("span")
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("total"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["total"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("total"),
            F.greatest(s["end"], a["end"]).alias("end"),
        ),
        lambda a: a["total"],
    )
    by_row = hits.groupBy("row").agg(F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("items"))
    return (
        found.filter("block = 0 and word = ''").select("row", "doc_id", "text_hash", (F.col("at") - 1).cast("long").alias("n_words"))
        .join(by_row, "row", "left")
        .select(
            "doc_id", "text_hash", "n_words",
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
            F.array_sort(F.coalesce("items", F.array().cast("array<string>"))).alias("items"),
        )
    )


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark."""
    found = contamination(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
