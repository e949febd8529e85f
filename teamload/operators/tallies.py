"""Company statistics that are kept up to date from changes.

A tally is a number that a row adds to its company: one more lead, one more
project of some status, a workload to be averaged. Tallies add up, so after a
batch only the rows that it touched are counted: what they added before is taken
away, and what they add now is put in its place. Workloads are added as decimals,
so no rounding error builds up however many batches there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamload.functions.numeric import round2

TALLIES = "company_id long, item string, n long, total decimal(38,8)"
#: What the statistics are made from.
COUNTED = ("users", "projects", "chef_profiles")
LEADS, MEMBERS, LOAD, UNREADABLE, STATUS = "leads", "members", "load", "unreadable load", "status "


def tally(users: DataFrame, projects: DataFrame, chef_profiles: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """(company_id, item, n, total) of the given rows.

    ``owners`` are the users that lead profiles belong to, by default ``users``. A workload
    that is not a number, or infinite, has an item of its own.
    """
    nothing = F.lit(None).cast("decimal(28,8)")
    owners = (users if owners is None else owners).select(F.col("id").alias("chef_id"), "company_id")
    load = F.col("charge_affectee").try_cast("decimal(28,8)")
    parts = [
        users.filter("role in ('CHEF', 'RESSOURCE')").select(
            "company_id", F.when(F.col("role") == "CHEF", LEADS).otherwise(MEMBERS).alias("item"), nothing.alias("value")),
        projects.select("company_id", F.concat(F.lit(STATUS), F.coalesce("status", F.lit("null"))).alias("item"), nothing.alias("value")),
        chef_profiles.filter("charge_affectee is not null").join(owners, "chef_id").select(
            "company_id", F.when(load.isNull(), UNREADABLE).otherwise(LOAD).alias("item"), load.alias("value")),
    ]
    return add_up(reduce(DataFrame.unionByName, parts).select("company_id", "item", F.lit(1).alias("n"), F.col("value").alias("total")))


def add_up(tallies: DataFrame) -> DataFrame:
    """Tallies of the same company and item as one; those that nothing is left of are gone."""
    total = F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(38,8)")
    return tallies.groupBy("company_id", "item").agg(F.sum("n").cast("long").alias("n"), total.alias("total")).filter("n != 0 or total != 0")


def changed_tallies(before: dict[str, DataFrame], after: dict[str, DataFrame], touched: dict[str, DataFrame]) -> DataFrame:
    """What a change of the tables adds to the tallies.

    ``before`` and ``after`` hold the tables ``COUNTED``, and ``touched`` the ids that were
    added, changed or removed in each. A lead profile counts for the company of its user,
    so it is counted anew when either of them is touched.
    """
    rows = lambda tables, name: tables[name].join(touched[name], "id", "left_semi")
    leads = [rows(tables, "chef_profiles").select("chef_id") for tables in (before, after)]
    leads = reduce(DataFrame.union, [*leads, touched["users"].select(F.col("id").alias("chef_id"))]).distinct()

    def count(tables: dict[str, DataFrame]) -> DataFrame:
        owners = tables["users"].join(leads.withColumnRenamed("chef_id", "id"), "id", "left_semi")
        return tally(rows(tables, "users"), rows(tables, "projects"), tables["chef_profiles"].join(leads, "chef_id", "left_semi"), owners)

    gone = count(before).select("company_id", "item", (-F.col("n")).alias("n"), (-F.col("total")).alias("total"))
    return add_up(gone.unionByName(count(after)))


def statistics_of(companies: DataFrame, tallies: DataFrame) -> DataFrame:
    """The figures of ``company_statistics``, one row per company."""
    number = lambda item: F.coalesce(F.sum(F.when(F.col("item") == item, F.col("n"))), F.lit(0)).cast("long")
    status = F.when(F.col("item").startswith(STATUS), F.struct(F.substring("item", len(STATUS) + 1, 1 << 30).alias("status"), "n"))
    load: Column = F.sum(F.when(F.col("item") == LOAD, F.col("total"))).cast("double") / F.nullif(number(LOAD), F.lit(0))
    figures = tallies.groupBy("company_id").agg(
        number(LEADS).alias("chefs"), number(MEMBERS).alias("resources"),
        F.map_from_entries(F.sort_array(F.collect_list(status))).alias("projects"),
        F.when(number(UNREADABLE) > 0, F.lit(float("nan"))).otherwise(round2(load)).alias("average_charge"),
    )
    none = {"chefs": F.lit(0).cast("long"), "resources": F.lit(0).cast("long"),
            "projects": F.create_map().cast("map<string,bigint>"), "average_charge": F.lit(0.0)}
    all_companies = companies.select(F.col("id").alias("company_id"))
    return all_companies.join(figures, "company_id", "left").select("company_id", *[F.coalesce(c, zero).alias(c) for c, zero in none.items()])
