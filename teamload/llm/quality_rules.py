"""Quality rules applied as a cascade that stops at the first rejection.

The rules are timed and counted on a bounded sample. Those that reject most
documents per second of work come first, so that costly rules only see what the
cheap ones let through. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.llm.corpus import read_corpus
from teamload.sources.tables import new_folder

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\x0c\r"


class Rule(NamedTuple):
    """A name and the condition under which a document is rejected."""

    name: str
    rejects: Column


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts of words, characters and repetitions of every text.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice. A window's hash and place share one integer, so that sorting
    plain integers brings equal windows together; the words themselves are then
    compared, so a clash of hashes counts nothing. Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.btrim(text, F.lit(SPACE_CHARS))
    split = documents.select("doc_id", text.alias("text"), F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE + "+")).alias("words"))
    sized = split.withColumn("mask", F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size("words")))) - 1)
    sized = sized.withColumn("keep", F.bitwise_not("mask"))

    def window(word: Column, place: Column) -> Column:
        hashed = F.xxhash64(word, F.get("words", place + 1), F.get("words", place + 2))
        return hashed.bitwiseAND(F.col("keep")).bitwiseOR(place)

    windows = F.sort_array(F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), window))
    hashed = sized.withColumn("windows", windows)

    def equal_to(step: int) -> Column:
        """Windows that equal the one ``step`` places on in the sorted array."""
        words = lambda x: F.slice("words", (x.bitwiseAND(F.col("mask")) + 1).cast("int"), 3)

        def same(x: Column, i: Column) -> Column:
            y = F.get("windows", i + step)
            return (x.bitwiseOR(F.col("mask")) == y.bitwiseOR(F.col("mask"))) & (words(x) == words(y))

        return F.filter("windows", same)

    hashed = hashed.withColumn("again", equal_to(1))
    again = F.when(F.size("again") > 0, F.concat("again", equal_to(-1))).otherwise(F.col("again"))
    starts = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.col("mask"))))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct((a["total"] + s + 3 - F.greatest(s, a["end"])).alias("total"), (s + 3).alias("end")),
        lambda a: a["total"],
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    counts = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )
    # inline() keeps later filters on the counts above this point. Pushed below it, a
    # filter would split the whole text again for every single window.
    return hashed.withColumns({"n_repeat_words": covered, "lines": lines}).select("doc_id", "text", F.inline(F.array(counts)))


def default_rules() -> list[Rule]:
    """Rules over the columns of ``text_measures``; clean prose in any language passes them."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return [
        Rule("symbols", F.col("n_symbols") * 10 > chars),
        Rule("repeated lines", F.col("n_dup_lines") * 10 > F.col("n_lines") * 3),
        Rule("word length", (chars < words * 2) | (chars > words * 20)),
        Rule("capitals", F.regexp_count("text", F.lit(r"\p{Lu}")) * 2 > chars),
        Rule("exclamations", F.regexp_count("text", F.lit("[!?]")) * 5 > words * 2),
    ]


def order_rules(documents: DataFrame, rules: list[Rule], sample_rows: int = 1000, sample_bytes: int = 1 << 14) -> list[Rule]:
    """The rules by rejected documents per second, found on a sample.

    The sample is at most ``sample_rows`` texts of at most ``sample_bytes`` each. It is
    fetched from the first partitions that have enough of them; ``limit`` would write as
    many rows from every partition of the corpus.
    """
    spark = documents.sparkSession
    texts = [row.text for row in documents.select("text").filter(F.octet_length("text") <= sample_bytes).take(sample_rows)]
    fetched = spark.range(1).select(F.lit(0).alias("doc_id"), F.explode(F.lit(texts).cast("array<string>")).alias("text"))
    folder = new_folder(spark, "quality-sample")
    text_measures(fetched).write.parquet(folder)
    sample = spark.read.parquet(folder)

    def cost(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).head()[0]
        return time.perf_counter() - began, rejected

    idle = min(cost(F.lit(True))[0] for _ in range(2))
    gains = []
    for rule in rules:
        seconds, rejected = cost(rule.rejects)
        gains.append(rejected / max(seconds - idle, 1e-3))
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gains[i])]


def judge(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds ``kept`` and ``rejected_by``, the first of the rules to reject a document."""
    verdict = F.when(F.lit(False), "")
    for rule in rules:
        verdict = verdict.when(rule.rejects, F.lit(rule.name))
    return measured.withColumn("rejected_by", verdict).withColumn("kept", F.col("rejected_by").isNull())


def quality_rules(documents: DataFrame) -> DataFrame:
    """Counts and verdict for every document, one row each.

    Texts under 50 words, or with over half of their words in repeated windows,
    fail whatever the other rules say. Null and empty texts have no words and fail.
    """
    words = F.col("n_words")
    base = (words < 50) | (F.col("n_repeat_words") * 100 > words * 50)
    measured = text_measures(documents).withColumn("base_failed", base)
    rules = [Rule("short or repetitive", F.col("base_failed")), *order_rules(documents, default_rules())]
    return judge(measured, rules).drop("text")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_rules(read_corpus(spark, tables_dir, "documents"))
