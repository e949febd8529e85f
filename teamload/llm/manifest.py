"""Merkle manifest of a document table, with a proof for every document.

Each document is a leaf, the digest of its fields. The leaves of a language form a
binary tree in the order of their ids, and the roots of the languages form another,
whose root stands for the whole table. Whoever knows that root can check a single
document with its proof, the sibling digests on the way up.

The trees are stored by content: a record leads from a digest to the nodes up to
``LEVELS`` levels below it, so a few joins reach the leaves of any table. Proofs are
read from the root down. Requests that share the first digits of their rank descend
together, collect the children they don't take, and part where their digits differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamload.operators.ordering import with_positions
from teamload.sources.tables import new_folder

#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Tree levels in one record, so a record has up to 2 ** LEVELS children.
LEVELS = 8


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of one document: every field with its length in bytes, a dash for null."""
    texts = [fields[name].cast("string") for name in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def shifted(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftright", value, F.lit(bits) if isinstance(bits, int) else bits)


def subtree(children: Column, height: Column) -> Column:
    """The children and every level above them, ``height`` levels; an odd last node has a parent of its own."""

    def parents(level: Column) -> Column:
        pair = lambda node, i: F.when(i % 2 == 0, F.sha2(F.concat(node, F.coalesce(F.get(level, i + 1), F.lit(""))), 256))
        return F.array_compact(F.transform(level, pair))

    steps = F.array_repeat(F.lit(0), height)
    return F.aggregate(steps, F.array(children), lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def siblings(levels: Column, child: Column) -> Column:
    """Left or right neighbour of every node on the way down to a child; both null where there is none."""
    below_top = F.slice(F.reverse(levels), 2, 64)

    def neighbour(level: Column, i: Column) -> Column:
        place = shifted(child, (F.size(levels) - 2 - i).cast("int"))
        left = F.when(place % 2 == 1, F.get(level, place - 1))
        return F.struct(left.alias("left"), F.when(place % 2 == 0, F.get(level, place + 1)).alias("right"))

    return F.transform(below_top, neighbour)


def grow(nodes: DataFrame, tallest: int, folder: str) -> DataFrame:
    """All records above the nodes (tree, place, height, digest), with ``height`` at most 0 where a tree ends.

    ``height`` is the number of levels between the node and the root of its tree,
    and ``tallest`` the largest. Every turn is written out, so no join repeats it.
    """
    spark, turns = nodes.sparkSession, max(1, -(-tallest // LEVELS))
    for turn in range(turns):
        ordered = F.sort_array(F.collect_list(F.struct("place", "digest")))
        records = nodes.groupBy("tree", shifted(F.col("place"), LEVELS).alias("block")).agg(F.max("height").alias("height"), ordered.alias("children"))
        levels = subtree(F.col("children.digest"), F.least("height", F.lit(LEVELS)).cast("int"))
        records = records.select("tree", F.col("block").alias("place"), (F.col("height") - LEVELS).alias("height"), levels.alias("levels"))
        records.withColumn("digest", F.element_at("levels", -1)[0]).write.parquet(f"{folder}/{turn}")
        nodes = spark.read.parquet(f"{folder}/{turn}").filter("height > 0").drop("levels")
    return spark.read.parquet(*[f"{folder}/{turn}" for turn in range(turns)])


def descend(roots: DataFrame, records: DataFrame, requests: DataFrame, tallest: int) -> DataFrame:
    """The requests (tree, place, ...) with the path of neighbours from the root of their tree.

    ``roots`` has the place (0), the digest, the height and the path so far of each tree.
    """
    known = records.filter(F.size("levels") > 1).select(F.col("digest").alias("at"), "levels").dropDuplicates(["at"])
    reached = roots.withColumnRenamed("place", "block")
    for turn in reversed(range(max(1, -(-tallest // LEVELS)))):
        # A lower tree waits at its root until the digits that it has are next.
        inside = reached.withColumn("at", F.when(F.col("height") > turn * LEVELS, F.col("digest"))).join(known, "at", "left")
        digits = shifted(F.col("place"), turn * LEVELS)
        asked = requests.withColumn("step", digits) if turn == 0 else requests.select("tree", digits.alias("step")).distinct()
        child = F.col("step").bitwiseAND((1 << LEVELS) - 1)
        found = asked.withColumn("block", shifted(F.col("step"), LEVELS)).join(inside, ["tree", "block"])
        reached = found.withColumns({
            "path": F.when(F.col("levels").isNull(), F.col("path")).otherwise(F.concat("path", siblings(F.col("levels"), child))),
            "digest": F.coalesce(F.get(F.element_at("levels", 1), child), "digest"),
        }).drop("levels", "at", "block").withColumnRenamed("step", "block")
    return reached.drop("block", "digest", "height")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof give."""
    hashed = lambda digest, by: F.sha2(F.concat(F.coalesce(by.left, F.lit("")), digest, F.coalesce(by.right, F.lit(""))), 256)
    return F.aggregate(proof, leaf, hashed)


def proof_digest(proof: Column) -> Column:
    """Digest of the siblings of a proof, from the leaf up."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda by: F.coalesce(by.left, by.right))), 256)


def document_proofs(documents: DataFrame) -> DataFrame:
    """Leaf, language root, table root and proof of every document, and the leaf as it was received.

    Takes the columns of ``FIELDS`` and a struct ``received`` with the same fields:
    the copy of the row that is to be checked. A null language comes first and counts
    as one of its own, null ids come first, and equal ids are ordered by their digest.
    Repeated rows are leaves of their own. A very long text is hashed whole, an empty
    table gives no rows, and other columns are left out. ``proof`` goes from the leaf
    to the root, with the left or the right sibling of each level, or neither.
    """
    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "manifest")
    received = leaf_digest({name: F.col("received")[name] for name in FIELDS})
    leaves = documents.select("doc_id", "lang", leaf_digest({n: F.col(n) for n in FIELDS}).alias("digest"), received.alias("received"))
    # Written first, as sorting by range reads its input twice.
    leaves.write.parquet(f"{folder}/leaves")
    ranked = with_positions(spark.read.parquet(f"{folder}/leaves"), ["lang"], [F.col("doc_id").asc_nulls_first(), F.col("digest")], "place")
    sizes = spark.read.parquet(f"{folder}/leaves").groupBy("lang").count()
    height = F.when(F.col("count") > 1, F.length(F.bin(F.col("count") - 1))).otherwise(0)
    trees = with_positions(sizes, [], [F.col("lang").asc_nulls_first()], "tree")
    trees.select("lang", F.col("tree") - 1, height).toDF("of", "tree", "height").write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    placed = ranked.withColumn("place", F.col("place") - 1).join(trees, F.col("lang").eqNullSafe(F.col("of")))
    placed.drop("lang", "of").write.parquet(f"{folder}/placed")
    leaves = spark.read.parquet(f"{folder}/placed")

    count, tallest = trees.agg(F.count("*"), F.coalesce(F.max("height"), F.lit(0))).head()
    records = grow(leaves.select("tree", "place", "height", "digest"), tallest, f"{folder}/records")
    subroots = records.filter("height <= 0").select("tree", "place", F.col("digest").alias("subroot"))
    top = max(count - 1, 0).bit_length()
    nodes = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(top).alias("height"), F.col("subroot").alias("digest"))
    above = grow(nodes, top, f"{folder}/top")
    start = F.array().cast("array<struct<left:string,right:string>>")
    root = above.filter("height <= 0").select("tree", "place", F.lit(top).alias("height"), "digest", F.col("digest").alias("root"), start.alias("path"))
    languages = descend(root, above, nodes.select("tree", "place"), top).select(F.col("place").alias("tree"), "root", "path")
    roots = languages.join(subroots, "tree").join(trees.select("tree", "height"), "tree").withColumn("digest", F.col("subroot"))
    requests = leaves.select("tree", "place", "doc_id", F.col("digest").alias("leaf"), "received")
    found = descend(roots, records, requests, tallest)
    return found.select("doc_id", "leaf", "received", "subroot", "root", F.reverse("path").alias("proof"))


def verified_documents(documents: DataFrame) -> DataFrame:
    """Whether each document was received as the manifest has it, with the digests that show it.

    Takes what ``document_proofs`` takes. ``folded_root`` is the root that the received
    row gives with its proof; it equals ``root`` only if no field was changed.
    """
    found = document_proofs(documents).withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
