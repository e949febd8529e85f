"""Referential integrity: dangling keys, rule audits and cascading deletes.

Foreign keys are declared but not enforced, so members, projects and tasks
may point at deleted parents. Child keys that reference the same parent
table are stacked into one (table, column, id, ref) relation first, so each
parent is scanned and shuffled once per check rather than once per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamload.operators.validation import violations

# Declared foreign keys: (child table, column, parent table).
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("users", "company_id", "companies"),
    ("projects", "company_id", "companies"),
    ("chef_profiles", "chef_id", "users"),
    ("ressource_profiles", "ressource_id", "users"),
    ("ressource_profiles", "chef_id", "users"),
    ("projects", "chef_id", "users"),
    ("tasks", "ressource_id", "users"),
    ("task_comments", "user_id", "users"),
    ("task_attachments", "uploaded_by", "users"),
    ("notifications", "user_id", "users"),
    ("activity_log", "user_id", "users"),
    ("tasks", "project_id", "projects"),
    ("task_comments", "task_id", "tasks"),
    ("task_attachments", "task_id", "tasks"),
)

# Keys along which a delete cascades; tasks.ressource_id is set to null instead.
CASCADING_KEYS = tuple(fk for fk in FOREIGN_KEYS if fk[:2] != ("tasks", "ressource_id"))

# Parent-first order in which deletes propagate: every table's parents come
# before it, so one pass reaches the fixed point.
CASCADE_ORDER = (
    "companies", "users", "chef_profiles", "ressource_profiles", "projects", "tasks",
    "task_comments", "task_attachments", "notifications", "activity_log",
)


def key_references(tables: dict[str, DataFrame], parent: str) -> DataFrame:
    """(table, column, id, ref) for every non-null key that points at ``parent``."""
    parts = [
        tables[child].filter(F.col(col).isNotNull()).select(
            F.lit(child).alias("table"), F.lit(col).alias("column"), F.col("id"), F.col(col).alias("ref")
        )
        for child, col, par in FOREIGN_KEYS if par == parent
    ]
    return reduce(DataFrame.unionByName, parts)


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, id, missing_id) for every key that matches no parent id."""
    parents = sorted({p for _, _, p in FOREIGN_KEYS})
    parts = []
    for parent in parents:
        ids = tables[parent].select(F.col("id").alias("ref"))
        parts.append(key_references(tables, parent).join(ids, "ref", "left_anti"))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table", "column", "id", F.col("ref").alias("missing_id"))


def rule_breaks(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, id, rule) for every schema rule a stored row breaks."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.select(F.lit(name).alias("table"), "id", F.explode(violations(name)).alias("rule"))
        )
    return reduce(DataFrame.unionByName, parts)


def audit_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rule, rows, total_rows): distinct breaking rows per table and rule."""
    orphans = find_orphans(tables).select(
        "table", "id", F.concat(F.col("column"), F.lit(":orphan")).alias("rule")
    )
    breaks = rule_breaks(tables).unionByName(orphans)
    counts = breaks.groupBy("table", "rule").agg(F.count_distinct("id").alias("rows"))
    totals = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("table")) for name, df in tables.items()],
    ).groupBy("table").agg(F.count(F.lit(1)).alias("total_rows"))
    return counts.join(totals, "table").select("table", "rule", "rows", "total_rows")


def cascade_flags(
    tables: dict[str, DataFrame], removed_companies: DataFrame, materialize=None
) -> dict[str, DataFrame]:
    """Each table with a boolean ``_removed``, propagated parent-first along cascading keys.

    ``removed_companies`` holds an ``id`` column. A row is removed when a
    parent along any cascading key is removed; rows orphaned before the
    delete are not touched. Every step is a left join to the set of removed
    parent ids, never an OR condition. ``materialize(name, ids)`` may persist
    each level's removed ids and return them read back, which keeps the plans
    of deeper levels short.
    """
    removed_ids: dict[str, DataFrame] = {}
    flagged: dict[str, DataFrame] = {}
    for name in CASCADE_ORDER:
        df = tables[name]
        if name == "companies":
            ids = removed_companies.select(F.col("id").alias("_rid")).distinct()
            df = df.join(ids, F.col("id") == F.col("_rid"), "left").withColumn("_removed", F.col("_rid").isNotNull())
            df = df.drop("_rid")
        else:
            flags = []
            for i, (child, col, parent) in enumerate(CASCADING_KEYS):
                if child != name:
                    continue
                tag = f"_hit{i}"
                ids = removed_ids[parent].select(F.col("id").alias(tag))
                df = df.join(ids, F.col(col) == F.col(tag), "left").withColumn(tag, F.col(tag).isNotNull())
                flags.append(F.col(tag))
            cond = reduce(lambda a, b: a | b, flags) if flags else F.lit(False)
            df = df.withColumn("_removed", cond).drop(*[c for c in df.columns if c.startswith("_hit")])
        flagged[name] = df
        ids = df.filter(F.col("_removed")).select("id").distinct()
        removed_ids[name] = materialize(name, ids) if materialize else ids
    return flagged


def null_removed_assignees(tasks: DataFrame, removed_users: DataFrame) -> DataFrame:
    """Set tasks.ressource_id to null where that user was removed."""
    gone = removed_users.select(F.col("id").alias("_gone"))
    out = tasks.join(gone, F.col("ressource_id") == F.col("_gone"), "left")
    return out.withColumn(
        "ressource_id", F.when(F.col("_gone").isNull(), F.col("ressource_id"))
    ).drop("_gone").select(*tasks.columns)
