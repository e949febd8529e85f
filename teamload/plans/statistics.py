"""Jobs that keep the statistics of every company up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from teamload.operators.tallies import COUNTED, TALLIES, add_up, changed_tallies, statistics_of, tally
from teamload.sources.catalog import TableSet
from teamload.sources.tables import table_path, write_table

NAME = "company_tallies"


def count_companies(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Count all rows once, write the tallies to ``out_dir`` and return the statistics."""
    t = TableSet.open(spark, tables_dir).load(spark, "companies", *COUNTED)
    write_table(tally(*[t[n] for n in COUNTED]), out_dir, NAME)
    return read_statistics(spark, tables_dir, out_dir)


def read_statistics(spark: SparkSession, tables_dir: str, tallies_dir: str) -> DataFrame:
    """Statistics of the companies in ``tables_dir`` from tallies written before."""
    tallies = spark.read.schema(TALLIES).parquet(table_path(tallies_dir, NAME))
    return statistics_of(TableSet.open(spark, tables_dir).read(spark, "companies"), tallies)


def update_statistics(spark: SparkSession, before_dir: str, tallies_dir: str, after_dir: str, out_dir: str) -> DataFrame:
    """Bring the tallies of one version of the tables up to a later one, and return the statistics.

    Only rows that the batches in between touched are counted. If a table was written whole
    in between, as a full refresh or a merge of the layers does, everything is counted again.
    """
    old, new = TableSet.open(spark, before_dir), TableSet.open(spark, after_dir)
    touched = {name: new.touched_since(spark, old, name) for name in COUNTED}
    if any(ids is None for ids in touched.values()):
        return count_companies(spark, after_dir, out_dir)
    stored = spark.read.schema(TALLIES).parquet(table_path(tallies_dir, NAME))
    changes = changed_tallies(old.load(spark, *COUNTED), new.load(spark, *COUNTED), touched)
    write_table(add_up(stored.unionByName(changes)), out_dir, NAME)
    return read_statistics(spark, after_dir, out_dir)
