"""Team capacity, open demand and the lead workload percentage.

Workload of a lead, in doubles and in this order of operations::

    W      = sum of the team members' weekly hours (null as 0)
    H      = sum of estimated_hours over the lead's planned and active projects
    days   = (latest end - earliest start) + 1 over the same projects
    charge = round2(min(H / (W * (days / 7.0)) * 100, 100))

It is 0 with no member, W = 0, no open project, days <= 0, or an open project
whose date does not parse. The span is an envelope: gaps between projects
count as capacity.

Capacity and demand are aggregated per lead *before* they meet: joining
members to projects first would multiply both sums and blow up a big team.
Both aggregates are hash aggregates with a map-side partial step, so a lead
holding a third of all rows still shuffles one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamload.functions.numeric import advance_status, day_diff, round2
from teamload.functions.parsing import parse_date

OPEN_STATUSES = ("planned", "active")


def open_projects(projects: DataFrame) -> DataFrame:
    """Projects whose stored status is exactly planned or active."""
    return projects.filter(F.col("status").isin(*OPEN_STATUSES))


def team_capacity(members: DataFrame) -> DataFrame:
    """(chef_id, team_size, weekly_capacity) of every lead with at least one member row."""
    return members.groupBy("chef_id").agg(
        F.count(F.lit(1)).alias("team_size"),
        F.sum(F.coalesce(F.col("disponibilite_hebdo"), F.lit(0))).cast("bigint").alias("weekly_capacity"),
    )


def open_demand(projects: DataFrame, *keys: str) -> DataFrame:
    """Hours and date envelope of each lead's open projects.

    (chef_id, projects, hours, first_start, last_end, bad_dates); the envelope
    is taken over dates that parse, bad_dates flags any that does not. Further
    ``keys`` split a lead's projects, as the dates of an outlook do.
    """
    p = open_projects(projects).select(
        "chef_id", *keys, "estimated_hours",
        parse_date("start_date").alias("s"), parse_date("end_date").alias("e"),
    )
    return p.groupBy("chef_id", *keys).agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("estimated_hours").cast("bigint").alias("hours"),
        F.min("s").alias("first_start"),
        F.max("e").alias("last_end"),
        F.bool_or(F.col("s").isNull() | F.col("e").isNull()).alias("bad_dates"),
    )


def load_ratio(hours: Column, capacity: Column, days: Column) -> Column:
    """H / (W * (days / 7.0)) * 100 in doubles, in this order of operations (it decides ties)."""
    denominator = capacity.cast("double") * (days.cast("double") / F.lit(7.0))
    return F.try_divide(hours.cast("double"), denominator) * F.lit(100.0)


def lead_figures(leads: DataFrame, members: DataFrame, projects: DataFrame, *keys: str) -> DataFrame:
    """Leads joined to their capacity and open demand, with the uncapped ratio.

    ``leads`` needs ``chef_id`` and ``keys``; adds team_size, weekly_capacity, open_projects, hours,
    first_start, last_end, bad_dates, days, ratio (null when not computable)
    and ``loaded`` (true when every condition for a non-zero workload holds).
    """
    cap = team_capacity(members)
    dem = open_demand(projects, *keys).withColumnRenamed("projects", "open_projects")
    out = leads.join(cap, "chef_id", "left").join(dem, ["chef_id", *keys], "left")
    days = day_diff(F.col("last_end"), F.col("first_start")) + F.lit(1)
    loaded = (
        F.col("team_size").isNotNull()
        & (F.col("weekly_capacity") != 0)
        & F.col("hours").isNotNull()
        & ~F.coalesce(F.col("bad_dates"), F.lit(False))
        & (days > 0)
    )
    return (
        out.withColumn("days", days)
        .withColumn("loaded", F.coalesce(loaded, F.lit(False)))
        .withColumn(
            "ratio",
            F.when(F.col("loaded"), load_ratio(F.col("hours"), F.col("weekly_capacity"), F.col("days"))),
        )
    )


def chef_users(users: DataFrame) -> DataFrame:
    return users.filter(F.col("role") == "CHEF").select(F.col("id").alias("chef_id"), "company_id")


def workload_charge(ratio: Column, loaded: Column) -> Column:
    """Stored workload: the ratio capped at 100 and rounded, 0 when not loaded."""
    return F.when(loaded, round2(F.least(ratio, F.lit(100.0)))).otherwise(F.lit(0.0))


def lead_workload(users: DataFrame, members: DataFrame, projects: DataFrame) -> DataFrame:
    """(chef_id, company_id, charge) for every CHEF user."""
    f = lead_figures(chef_users(users), members, projects)
    return f.select("chef_id", "company_id", workload_charge(F.col("ratio"), F.col("loaded")).alias("charge"))


def workload_outlook(users: DataFrame, members: DataFrame, projects: DataFrame, dates: list[str]) -> DataFrame:
    """Workload of every CHEF user on each of ``dates``, with projects advanced to that date.

    (as_of, chef_id, company_id, open_projects, charge). Projects are repeated
    once per date and summed up per lead and date before they are shuffled.
    """
    days = F.explode(F.array(*[F.lit(str(d)).cast("date") for d in dict.fromkeys(dates)])).alias("as_of")
    dated = projects.select("chef_id", "estimated_hours", "start_date", "end_date", "status", "days_remaining", days)
    status, _ = advance_status(
        F.col("status"), parse_date("start_date"), parse_date("end_date"), F.col("as_of"), F.col("days_remaining"))
    f = lead_figures(chef_users(users).select("*", days), members, dated.withColumn("status", status), "as_of")
    return f.select(
        "as_of", "chef_id", "company_id", F.coalesce("open_projects", F.lit(0)).cast("bigint").alias("open_projects"),
        workload_charge(F.col("ratio"), F.col("loaded")).alias("charge"),
    )


def project_effort(projects: DataFrame, tasks: DataFrame) -> DataFrame:
    """Estimated hours of every project beside the hours its tasks planned and took.

    ``used_percent`` is the share of the estimate that was really used, not
    capped; null when the estimate is 0. Projects without tasks show zeros.
    """
    hours = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0.0)))
    done = tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("tasks"), F.count_if(F.col("status") == "done").alias("done_tasks"),
        hours("estimated_hours").alias("task_hours"), hours("actual_hours").alias("actual_hours"),
    )
    p = projects.select(F.col("id").alias("project_id"), "company_id", "chef_id", "estimated_hours")
    p = p.join(done, "project_id", "left").fillna(0, ["tasks", "done_tasks", "task_hours", "actual_hours"])
    used = F.try_divide(F.col("actual_hours"), F.col("estimated_hours").cast("double")) * F.lit(100.0)
    return p.withColumn("used_percent", used)


def overload_watchlist(users: DataFrame, members: DataFrame, projects: DataFrame) -> DataFrame:
    """Leads whose open projects exceed team capacity before the 100 cap.

    (chef_id, company_id, ratio, excess_hours): the uncapped ratio and the hours
    beyond W * days / 7, both rounded to two decimals.
    """
    f = lead_figures(chef_users(users), members, projects)
    capacity = F.col("weekly_capacity").cast("double") * (F.col("days").cast("double") / F.lit(7.0))
    return f.filter(F.col("loaded") & (F.col("ratio") > 100)).select(
        "chef_id", "company_id",
        round2(F.col("ratio")).alias("ratio"),
        round2(F.col("hours").cast("double") - capacity).alias("excess_hours"),
    )


def workload_percentiles(workloads: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of lead workload per company.

    ``percentile_approx`` keeps a bounded sketch per group (a small company
    keeps its values exactly) and merges sketches map-side, so a company with
    a third of all leads costs a bounded summary, not its whole list; with
    accuracy 1000 the rank error stays within 0.1% of the company's leads.
    """
    return workloads.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.percentile_approx("charge", 0.5, accuracy).alias("p50"),
        F.percentile_approx("charge", 0.9, accuracy).alias("p90"),
    )
