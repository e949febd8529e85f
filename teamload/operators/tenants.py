"""Which company each stored row belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_by_company(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten stored tables, each with the company of its rows as ``tenant``; users without passwords.

    Profiles, notifications and activities follow their user, tasks their project, and comments
    and attachments the project of their task. ``tenant`` is null where a row on the way is missing.
    """
    companies = tables["companies"].select(F.col("id").alias("tenant"))

    def follow(name: str, key: str, owners: DataFrame, owner: str) -> DataFrame:
        """Rows of a table with the tenant of the owner that ``key`` names."""
        found = owners.select(F.col(owner).alias("owner"), "tenant").filter("tenant is not null")
        return tables[name].join(found, F.col(key) == F.col("owner"), "left").drop("owner")

    users = follow("users", "company_id", companies.withColumn("id", F.col("tenant")), "id")
    projects = follow("projects", "company_id", companies.withColumn("id", F.col("tenant")), "id")
    tasks = follow("tasks", "project_id", projects, "id")
    return {
        "companies": tables["companies"].withColumn("tenant", F.col("id")),
        "users": users.drop("password"), "projects": projects, "tasks": tasks,
        "chef_profiles": follow("chef_profiles", "chef_id", users, "id"),
        "ressource_profiles": follow("ressource_profiles", "ressource_id", users, "id"),
        "task_comments": follow("task_comments", "task_id", tasks, "id"),
        "task_attachments": follow("task_attachments", "task_id", tasks, "id"),
        "notifications": follow("notifications", "user_id", users, "id"),
        "activity_log": follow("activity_log", "user_id", users, "id"),
    }
