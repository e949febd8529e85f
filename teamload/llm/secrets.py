"""Finding credentials in text, alone and in parts that only together give access.

Some patterns are strong enough to report by themselves. Others, such as a
40-character key or a service address, are everywhere in clean text. Those weak
parts are joined with the identifiers, secrets and addresses whose place in the
same text is near, and only reported when a complementary part lies within the scope.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.llm.corpus import read_corpus
from teamload.sources.tables import new_folder


class Pattern(NamedTuple):
    """A kind of secret: its expression, the group whose length counts, and the least length."""

    kind: str
    regex: str
    group: int
    least: int


#: Reported wherever they match; matches of a kind don't overlap and are found from the left.
STRONG = [
    Pattern("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Pattern("access", "AKIA[A-Z0-9]+", 0, 16),
    Pattern("hex", "[0-9a-f]{32,}", 0, 32),
]
#: Reported near a complementary part only: a bare 40-character key, and the address of a service.
WEAK = [
    Pattern("key", r"(?<![A-Za-z0-9+/=_-])(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Z0-9+/]{0,39}[a-z])(?=[A-Za-z+/]{0,39}[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", 0, 40),
    Pattern("endpoint", r"""(?:https?|s3|ftp|postgres|mysql|redis|mongodb)://[^\s"'<>]+""", 0, 8),
]
#: What each kind gives of an access; parts with different roles complement each other. Long hex
#: numbers have none, since checksums stand beside download addresses.
ROLES = {"access": "identifier", "assign": "secret", "key": "secret", "endpoint": "endpoint"}
#: Characters around a part in which the others are looked for.
SCOPE = 400
#: Length of the lists that matches are gathered in.
SHORT = 128

SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string>"


def cut(items: Column) -> Column:
    """A list as a list of short lists, so that what is appended to never gets long.

    Appending copies the list, which would take time with the square of the matches.
    """
    first = lambda item_list: F.sequence(F.lit(1), F.greatest(F.size(item_list), F.lit(1)), F.lit(SHORT))
    pieces = lambda item_list: F.transform(first(item_list), lambda i: F.slice(item_list, i, F.lit(SHORT)))
    return given(items, pieces)


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where it is used inside of a lambda."""
    return F.transform(F.array(value), use)[0]


def spans_of(text: Column, pattern: Pattern, rank: int) -> Column:
    """Places of a pattern's matches, in code points and end exclusive.

    The text between the matches and the matches themselves are two lists whose
    running length gives the places.
    """
    listed = lambda group: F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern.regex).alias("gap"), listed(0).alias("hit"), listed(pattern.group).alias("value"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(pattern.kind).alias("kind"))
        fits = F.coalesce(F.length(part["value"]) >= pattern.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(fits, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def add(done: Column, some: Column) -> Column:
        begin = F.struct(done["at"].alias("at"), none.alias("spans"))
        return F.aggregate(some, begin, step, lambda last: F.struct(last["at"].alias("at"), F.array_append(done["lists"], last["spans"]).alias("lists")))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("lists"))
    found = F.aggregate(cut(parts), begin, add, lambda done: F.flatten(done["lists"]))
    return F.when(F.regexp_like(text, F.lit(pattern.regex)), found).otherwise(none)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def link_parts(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak spans with a part of another role in the same ``row`` at most ``scope`` characters away.

    The join is on stretches of the text as long as the scope: every part is put
    into its own stretch and both neighbours, so a text full of parts is many
    small groups.
    """
    stretch = F.floor(F.col("start") / scope)
    near = F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch")
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    parts = found.filter(F.size("weak") > 0).select("row", F.inline(F.concat("strong", "weak"))).withColumn("role", role)
    others = parts.filter("role is not null").select("row", F.col("start").alias("other_start"), F.col("role").alias("other_role"), near)
    weak = found.select("row", F.inline("weak")).withColumns({"stretch": stretch, "role": role})
    close = (F.abs(F.col("start") - F.col("other_start")) <= scope) & (F.col("role") != F.col("other_role"))
    linked = weak.join(others, ["row", "stretch"]).filter(close).select("row", F.struct("start", "rank", "end", "kind").alias("span"))
    return linked.groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("linked"))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets of every document: counts and spans, one row for each input row.

    Takes ``doc_id`` and ``text``; null texts have no secrets. ``strong`` holds
    the spans reported by themselves and ``spans`` all of them, by start and then
    by kind. What the patterns find is written once, with a number for each row,
    so that repeated documents stay apart in the join of the parts.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    each = lambda patterns, first: F.array_sort(F.concat(*[spans_of(F.col("text"), p, first + i) for i, p in enumerate(patterns)]))
    strong, weak = each(STRONG, 0), each(WEAK, len(STRONG))
    folder = new_folder(spark, "secrets")
    texts = documents.select("doc_id", text.alias("text"), F.xxhash64("text").alias("text_hash"))
    parts = texts.select("doc_id", "text_hash", strong.alias("strong"), weak.alias("weak"))
    parts.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    found = spark.read.parquet(folder)
    linked = found.join(link_parts(found), "row", "left")
    return linked.select(
        "doc_id", "text_hash", "strong",
        F.when(F.col("linked").isNull(), F.col("strong")).otherwise(F.array_sort(F.concat("strong", "linked"))).alias("spans"),
    )


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """The given documents, all columns, with every secret in ``text`` replaced by ``mask``.

    Spans that overlap are replaced together. Only the texts with a secret are
    matched by id and text hash; all others stay as they are, null texts too.
    """
    found = find_secrets(documents).filter(F.size("spans") > 0).select(F.struct("doc_id", "text_hash").alias("key"), "spans").dropDuplicates(["key"])
    rows = documents.select(F.struct("*").alias("document"), F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"))
    text = F.col("document.text")

    def add(done: Column, some: Column) -> Column:
        """Mask some spans in the stretch of text that they take up."""
        size = F.array_max(F.transform(some, lambda span: span["end"])) - done["at"]

        def masked_stretch(stretch: Column) -> Column:
            def step(last: Column, span: Column) -> Column:
                start = span["start"] - done["at"]
                before = F.concat(last["out"], F.substring(stretch, (last["at"] + 1).cast("int"), (start - last["at"]).cast("int")), F.lit(mask))
                out = F.when(start >= last["at"], before).otherwise(last["out"])
                return F.struct(out.alias("out"), F.greatest(last["at"], span["end"] - done["at"]).alias("at"))

            begin = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
            return F.aggregate(some, begin, step, lambda last: F.struct(F.array_append(done["out"], last["out"]).alias("out"), (done["at"] + last["at"]).alias("at")))

        return given(F.substring(text, (done["at"] + 1).cast("int"), size.cast("int")), masked_stretch)

    begin = F.struct(F.array().cast("array<string>").alias("out"), F.lit(0).cast("long").alias("at"))
    rest = lambda done: F.substring(text, (done["at"] + 1).cast("int"), F.length(text))
    masked = F.aggregate(cut(F.col("spans")), begin, add, lambda done: F.concat(F.array_join(done["out"], ""), rest(done)))
    joined = rows.join(found.withColumnRenamed("key", "found_key"), F.col("key").eqNullSafe(F.col("found_key")), "left")
    changed = F.when(F.col("spans").isNull(), text).otherwise(masked)
    return joined.select(*[(changed if c == "text" else F.col("document").getField(c)).alias(c) for c in documents.columns])


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(p.kind).alias(f"n_{p.kind}") for p in STRONG],
        F.sha2(written(F.col("strong")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
