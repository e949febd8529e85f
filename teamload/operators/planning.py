"""Weekly load, labour costs and the messages that projects are due for."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamload.functions.numeric import advance_status, day_diff
from teamload.functions.parsing import parse_date
from teamload.operators.workload import chef_users, open_projects, team_capacity


def weekly_load(users: DataFrame, members: DataFrame, projects: DataFrame) -> DataFrame:
    """Hours that each lead's open projects need per calendar week, against the team's weekly hours.

    (chef_id, week, company_id, projects, hours, capacity, load), ``week`` being the
    Monday. A project's hours are spread evenly over its calendar days. Projects with
    unreadable or reversed dates have no weeks and are left out. ``load`` is null for a
    team without hours. Weeks are summed up per lead before they are shuffled.
    """
    p = open_projects(projects).select(
        "chef_id", "estimated_hours", parse_date("start_date").alias("s"), parse_date("end_date").alias("e")).filter("e >= s")
    monday = F.trunc("s", "week")
    weeks = F.sequence(F.lit(0), F.floor(F.datediff("e", monday) / 7).cast("int"))
    spread = p.withColumn("monday", monday).withColumn("number", F.explode(weeks)).withColumn("week", F.date_add("monday", F.col("number") * 7))
    days = day_diff(F.least("e", F.date_add("week", 6)), F.greatest("s", "week")) + 1
    hours = F.col("estimated_hours") * days / (day_diff("e", "s") + 1)
    needed = spread.groupBy("chef_id", "week").agg(F.count(F.lit(1)).alias("projects"), F.sum(hours).alias("hours"))
    teams = chef_users(users).join(team_capacity(members), "chef_id", "left")
    capacity = F.coalesce("weekly_capacity", F.lit(0)).cast("bigint")
    return needed.join(teams, "chef_id").select(
        "chef_id", "week", "company_id", "projects", "hours", capacity.alias("capacity"),
        (F.try_divide(F.col("hours"), capacity.cast("double")) * 100).alias("load"),
    )


def labour_costs(tasks: DataFrame, projects: DataFrame, members: DataFrame) -> DataFrame:
    """Cost of finished tasks per company and month, at today's hourly costs.

    (company_id, month, tasks, hours, cost, unpriced_hours): tasks count in the month in
    which they were completed, for the company of their project. The hours of tasks that
    nobody did, or a member who is gone, have no price. If a member has several
    profiles, the one with the smallest id gives the price.
    """
    month = F.trunc(F.try_to_date(F.substring("completed_at", 1, 10), "yyyy-MM-dd"), "month")
    done = tasks.filter("completed_at is not null").select("project_id", "ressource_id", "actual_hours", month.alias("month"))
    companies = projects.select(F.col("id").alias("project_id"), "company_id")
    prices = members.groupBy("ressource_id").agg(F.min_by("cout_horaire", "id").alias("price"), F.lit(True).alias("known"))
    hours = F.coalesce("actual_hours", F.lit(0.0))
    return done.join(companies, "project_id").join(prices, "ressource_id", "left").groupBy("company_id", "month").agg(
        F.count(F.lit(1)).alias("tasks"), F.sum(hours).alias("hours"),
        F.coalesce(F.sum(hours * F.col("price")), F.lit(0.0)).alias("cost"),
        F.sum(F.when(F.col("known"), 0.0).otherwise(hours)).alias("unpriced_hours"),
    )


def due_messages(projects: DataFrame, tasks: DataFrame, users: DataFrame, as_of: date | str, days: int) -> DataFrame:
    """Who has to hear about which project on ``as_of``: (type, project_id, user_id, status, days_remaining).

    ``status_change`` when the project's stored status is no longer right on that day, and
    ``deadline_near`` when it is active and ends within ``days``. The lead and everyone
    with a task that isn't done get each message once, as far as they are still users.
    """
    start, end = parse_date("start_date"), parse_date("end_date")
    status, left = advance_status(F.col("status"), start, end, F.lit(str(as_of)).cast("date"), F.col("days_remaining"))
    moved = projects.filter(start.isNotNull() & end.isNotNull()).select(
        F.col("id").alias("project_id"), "chef_id", F.col("status").alias("stored"), status.alias("status"), left.alias("days_remaining"))
    changed = F.when(~F.col("status").eqNullSafe(F.col("stored")), "status_change")
    near = F.when((F.col("status") == "active") & (F.col("days_remaining") <= days), "deadline_near")
    events = moved.withColumn("type", F.explode(F.array_compact(F.array(changed, near)))).drop("stored")
    to_leads = events.withColumnRenamed("chef_id", "user_id")
    busy = tasks.filter("status is null or status != 'done'").select("project_id", F.col("ressource_id").alias("user_id")).distinct()
    to_members = events.drop("chef_id").join(busy, "project_id")
    messages = to_leads.unionByName(to_members).dropDuplicates(["type", "project_id", "user_id"])
    return messages.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").select(
        "type", "project_id", "user_id", "status", "days_remaining")
