"""Versions of the table set: which folder holds the current copy of each table.

Jobs never rewrite a table in place. A job that replaces a table writes it to a new
folder. A batch that touches some rows writes a layer instead: the new state of these
rows, and the ids of all rows that it added, changed or removed. Readers take each row
from the last layer that names its id, so a small batch costs little however large the
table is. ``compacted`` merges the layers into a table again.

A manifest names the folders of every table, the whole table first and then its layers. A
plain tables folder without a manifest is a table set of its own.

Ids are never reused: the last id assigned per table is kept in the
``id_counters`` table next to the manifest, since the current maximum id
drops when the newest rows are deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from teamload.sources.schemas import ALL_TABLES
from teamload.sources.tables import scan_table, table_path, write_table

MANIFEST = "_manifest"
COUNTERS = "id_counters"
ID_TABLES = ("companies", "users", "chef_profiles", "ressource_profiles", "projects")


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class TableSet:
    """Mapping from table name to the tables folder holding its current version, and to the layers above it."""

    def __init__(self, folders: dict[str, str], layers: dict[str, list[str]] | None = None):
        self.folders, self.layers = dict(folders), dict(layers or {})

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TableSet:
        manifest = _try_read(spark, table_path(folder, MANIFEST))
        if manifest is None:
            names = [*ALL_TABLES, COUNTERS]
            return cls({name: folder for name in names})
        # a manifest has one row per table and layer: small metadata, read on the driver
        rows, layers = sorted(manifest.collect(), key=lambda r: r["layer"]), {}
        for r in rows:
            if r["layer"]:
                layers.setdefault(r["table"], []).append(r["folder"])
        return cls({r["table"]: r["folder"] for r in rows if not r["layer"]}, layers)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        table, layers = scan_table(spark, self.folders[name], name), self.layers.get(name)
        if not layers:
            return table
        touched = spark.read.parquet(*[table_path(folder, f"{name}_touched") for folder in layers])
        last = touched.groupBy("id").agg(F.max("layer").alias("layer"))
        rows = spark.read.parquet(*[table_path(folder, f"{name}_rows") for folder in layers])
        rows = rows.join(last, ["id", "layer"], "left_semi").select(*table.columns)
        return table.join(last, "id", "left_anti").select(*table.columns).unionByName(rows)

    def load(self, spark: SparkSession, *names: str) -> dict[str, DataFrame]:
        return {n: self.read(spark, n) for n in names}

    def updated(self, folder: str, names) -> TableSet:
        """The table set with whole tables from ``folder``."""
        layers = {n: folders for n, folders in self.layers.items() if n not in names}
        return TableSet(self.folders | dict.fromkeys(names, folder), layers)

    def with_layer(self, spark: SparkSession, folder: str, name: str, rows: DataFrame, touched: DataFrame) -> TableSet:
        """The table set with a new layer of ``name``, written to ``folder``.

        ``touched`` has the ids that the batch added, changed or removed, and ``rows`` holds
        their new state, among others. If there are none, nothing is written.
        """
        number = F.lit(len(self.layers.get(name, [])) + 1).alias("layer")
        ids = touched.select("id").distinct().persist(StorageLevel.DISK_ONLY)
        found = not ids.isEmpty()
        if found:
            write_table(ids.select("id", number), folder, f"{name}_touched")
            write_table(rows.join(ids, "id", "left_semi").select(*rows.columns, number), folder, f"{name}_rows")
        ids.unpersist()
        return TableSet(self.folders, self.layers | {name: [*self.layers.get(name, []), folder]}) if found else self

    def touched_since(self, spark: SparkSession, earlier: TableSet, name: str) -> DataFrame | None:
        """Ids that were added, changed or removed since an earlier version; None if the table was written whole since."""
        known, layers = earlier.layers.get(name, []), self.layers.get(name, [])
        if self.folders[name] != earlier.folders[name] or layers[: len(known)] != known:
            return None
        if len(layers) == len(known):
            return spark.createDataFrame([], "id long")
        return spark.read.parquet(*[table_path(folder, f"{name}_touched") for folder in layers[len(known) :]]).select("id").distinct()

    def compacted(self, spark: SparkSession, folder: str) -> TableSet:
        """The table set with every layered table written whole to ``folder``."""
        for name in self.layers:
            write_table(self.read(spark, name), folder, name)
        return self.updated(folder, list(self.layers))

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [(name, path, 0) for name, path in sorted(self.folders.items())]
        rows += [(name, path, n) for name, paths in sorted(self.layers.items()) for n, path in enumerate(paths, 1)]
        spark.createDataFrame(rows, "table string, folder string, layer int").coalesce(1).write.mode("errorifexists").parquet(
            table_path(folder, MANIFEST)
        )

    def last_ids(self, spark: SparkSession) -> dict[str, int]:
        """Last id ever assigned per table: the counters if kept, else the largest stored id."""
        counters = _try_read(spark, table_path(self.folders.get(COUNTERS, ""), COUNTERS)) if COUNTERS in self.folders else None
        if counters is not None:
            return {r["table"]: int(r["last_id"]) for r in counters.collect()}
        parts = [self.read(spark, n).select(F.lit(n).alias("table"), F.col("id")) for n in ID_TABLES]
        maxima = reduce(DataFrame.unionByName, parts).groupBy("table").agg(F.max("id").alias("last_id"))
        found = {r["table"]: int(r["last_id"] or 0) for r in maxima.collect()}
        return {n: found.get(n, 0) for n in ID_TABLES}


def write_counters(spark: SparkSession, folder: str, last_ids: dict[str, int]) -> None:
    rows = sorted(last_ids.items())
    spark.createDataFrame(rows, "table string, last_id long").coalesce(1).write.mode("errorifexists").parquet(
        table_path(folder, COUNTERS)
    )
