"""Pipeline from raw documents to packed training sequences.

Every stage takes what the one before kept and returns documents with the same
columns; the last returns the packed pieces. ``run`` writes each stage's result
to the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from teamload.llm.corpus import read_corpus
from teamload.llm.decontamination import contamination
from teamload.llm.packing import default_ranks, pack
from teamload.llm.quality_model import fit_quality, quality_scores
from teamload.llm.secrets import mask_secrets
from teamload.llm.similarity import similar_documents
from teamload.sources.tables import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, gives a score of at least 0.3."""
    model = fit_quality(docs, read_corpus(spark, tables_dir, "labels"))
    scored = quality_scores(docs.select(F.struct("*").alias("document"), "text"), model)
    return scored.filter("score >= 0.3").select("document.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies; repeated rows go too."""
    others = similar_documents(docs).filter("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(others, "doc_id", "left_anti").select(F.struct(*[F.col(c) for c in docs.columns]).alias("document"))
    same = Window.partitionBy("document.doc_id", F.xxhash64("document.text")).orderBy(F.lit(0))
    return left.withColumn("copy", F.row_number().over(same)).filter("copy = 1").select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = contamination(docs, read_corpus(spark, tables_dir, "benchmark")).filter("n_hit > 0")
    hit = found.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_text")).distinct()
    return docs.join(hit, docs.doc_id.eqNullSafe(hit.hit_id) & (F.xxhash64(docs.text) == hit.hit_text), "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their text masked."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of at most 2048 tokens."""
    return pack(docs, default_ranks())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents that every stage keeps."""
    docs, folder = read_corpus(spark, tables_dir, "documents"), new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
