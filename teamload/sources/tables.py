"""Reading and writing the stored tables.

Tables live as one Parquet dataset per name under a tables folder
(``<tables_dir>/<name>.parquet``). Jobs never update a dataset in place: a
changed table is written to a new folder and the previous version stays
readable, so a failed or repeated job never leaves a half-written table.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.sources.schemas import ALL_TABLES, CHANGE_REQUESTS, KIND_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table under its fixed schema, every row as stored."""
    if name not in ALL_TABLES:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(tables_dir, name))


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: scan_table(spark, tables_dir, n) for n in names}


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts.

    The cluster's checkpoint folder (``spark.checkpoint.dir``) is shared by all
    executors, and a cluster must set it. In local mode, where every task sees
    the same disk, the SQL warehouse folder serves when it is unset.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point it at the shared folder if unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(output_root(spark) + "/checkpoints")


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one job run's outputs."""
    return f"{output_root(spark)}/teamload-runs/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, folder: str, name: str, partitions: int | None = None) -> str:
    """Persist ``df`` as ``<folder>/<name>.parquet``; the target must not exist yet.

    ``errorifexists`` guarantees that a previous version is never overwritten.
    Returns the tables folder, so the caller can read the written table back.
    """
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").parquet(table_path(folder, name))
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """A lineage cut in the checkpoint folder."""
    return df.checkpoint()


def stored_in(folder: str) -> Callable[[DataFrame], DataFrame]:
    """A lineage cut that keeps rows as Parquet under ``folder``, so that each reader fetches only its columns."""

    def stage(df: DataFrame) -> DataFrame:
        name = f"rows-{uuid.uuid4().hex}"
        write_table(df, folder, name)
        return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))

    return stage


def stage_each(frames: dict, stage: Callable[[DataFrame], DataFrame]) -> dict:
    """``stage`` applied to independent tables side by side."""
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        return dict(zip(frames, pool.map(stage, frames.values())))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request: repeated deliveries of a seq are identical rows.

    A plain ``dropDuplicates(["seq"])`` is a hash aggregate with a map-side
    partial step, so a seq delivered many times collapses before the shuffle.
    """
    return requests.dropDuplicates(["seq"])


def read_requests(spark: SparkSession, tables_dir: str, kind: str | None = None) -> DataFrame:
    """Change requests, one row per distinct seq, optionally of one kind only.

    Form fields stay untyped text: null means absent and '' means sent empty.
    """
    df = spark.read.schema(CHANGE_REQUESTS).parquet(table_path(tables_dir, "change_requests"))
    if kind is not None:
        df = df.filter(F.col("kind") == kind)
    return dedupe_requests(df)


def requests_of_kind(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The form as one kind sends it: seq, sent_at, actor columns and the kind's fields."""
    if kind not in KIND_FIELDS:
        raise ValueError(f"unknown request kind {kind!r}")
    fields = [f for f in KIND_FIELDS[kind] if f not in ("target_id", "image_size")]
    cols = ["seq", "sent_at", "actor_id", "actor_role", "actor_company_id"]
    if "target_id" in KIND_FIELDS[kind]:
        cols.append("target_id")
    cols += fields
    if "image_size" in KIND_FIELDS[kind]:
        cols.append("image_size")
    return read_requests(spark, tables_dir, kind).select(*cols)
