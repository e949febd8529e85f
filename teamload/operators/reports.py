"""Read-side reports: rosters, project lists, profiles and company statistics.

All reports are set-based over every company at once. Visibility follows the
roles: an HR user (RH) sees the company, a lead (CHEF) their own rows, a
member (RESSOURCE) no list. Equi-joins only; one join per role, then a union,
instead of an OR condition that would force a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from teamload.functions.numeric import round2
from teamload.functions.parsing import parse_date
from teamload.operators.ordering import with_positions

# Display order of project statuses: anything unknown first, then these.
STATUS_RANK = {"active": 1, "planned": 2, "finished": 3}


def public_columns(users: DataFrame) -> DataFrame:
    """Users without the credential column."""
    return users.drop("password")


def tenant_scope(users: DataFrame, company_id: int, role: str | None = None) -> DataFrame:
    """One company's users, optionally of one role (exact match)."""
    cond = F.col("company_id") == F.lit(company_id)
    if role is not None:
        cond = cond & (F.col("role") == F.lit(role))
    return public_columns(users.filter(cond))


def status_rank(status: Column) -> Column:
    rank = F.lit(0)
    expr = None
    for name, r in STATUS_RANK.items():
        expr = (F.when(status == name, F.lit(r)) if expr is None else expr.when(status == name, F.lit(r)))
    return expr.otherwise(rank)


def project_display_order() -> list[Column]:
    """Status rank, then latest real start first (unparseable last), then id."""
    return [
        F.col("_rank").asc(),
        F.col("_start").desc_nulls_last(),
        F.col("_pid_key").asc(),
    ]


def order_projects(projects: DataFrame) -> DataFrame:
    """(company_id, project_id, position) in display order within each company."""
    p = projects.select(
        "company_id", F.col("id").alias("project_id"),
        status_rank(F.col("status")).alias("_rank"), parse_date("start_date").alias("_start"),
        F.col("id").alias("_pid_key"),
    )
    return with_positions(p, ["company_id"], project_display_order()).select(
        "company_id", "project_id", "position"
    )


def lead_names(users: DataFrame, prefix: str = "chef_") -> DataFrame:
    return users.select(
        F.col("id").alias("chef_id"),
        F.col("first_name").alias(f"{prefix}first_name"),
        F.col("last_name").alias(f"{prefix}last_name"),
        F.col("profile_img").alias(f"{prefix}profile_img"),
        F.col("email").alias(f"{prefix}email"),
    )


def projects_with_lead(projects: DataFrame, users: DataFrame) -> DataFrame:
    """Projects with their lead's names and image; projects whose lead is gone drop out."""
    names = lead_names(users).drop("chef_email")
    return projects.join(names, "chef_id", "inner").select(
        *projects.columns, "chef_first_name", "chef_last_name", "chef_profile_img"
    )


def visible_projects(users: DataFrame, projects: DataFrame) -> DataFrame:
    """(actor_id, project row) pairs an actor may list: RH by company, CHEF by lead."""
    rh = users.filter(F.col("role") == "RH").select(F.col("id").alias("actor_id"), "company_id")
    chef = users.filter(F.col("role") == "CHEF").select(F.col("id").alias("actor_id"), F.col("id").alias("chef_id"))
    by_company = rh.join(projects, "company_id", "inner")
    by_lead = chef.join(projects, "chef_id", "inner")
    cols = ["actor_id", *projects.columns]
    return by_company.select(*cols).unionByName(by_lead.select(*cols))


def visible_rows(users: DataFrame, projects: DataFrame) -> DataFrame:
    return visible_projects(users, projects.select("id", "company_id", "chef_id")).select(
        "actor_id", F.col("id").alias("project_id")
    )


def project_listing(projects: DataFrame, users: DataFrame) -> DataFrame:
    """Role-scoped project list with lead names and a position per actor."""
    shown = projects_with_lead(
        projects.select("id", "company_id", "chef_id", "status", "start_date"), users
    )
    vis = visible_projects(users, shown)
    vis = vis.withColumns({
        "_rank": status_rank(F.col("status")),
        "_start": parse_date("start_date"),
        "_pid_key": F.col("id"),
    })
    ranked = with_positions(vis, ["actor_id"], project_display_order())
    return ranked.select(
        "actor_id", F.col("id").alias("project_id"), "status", "start_date",
        "chef_first_name", "chef_last_name", "chef_profile_img", "position",
    )


def project_summary(users: DataFrame, projects: DataFrame) -> DataFrame:
    """Per RH or CHEF actor: total, active, planned and finished visible projects."""
    shown = projects.select("id", "company_id", "chef_id", "status").join(
        users.select(F.col("id").alias("chef_id")), "chef_id", "left_semi"
    )
    counts = visible_projects(users, shown).groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "active").alias("active"),
        F.count_if(F.col("status") == "planned").alias("planned"),
        F.count_if(F.col("status") == "finished").alias("finished"),
    )
    actors = users.filter(F.col("role").isin("RH", "CHEF")).select(F.col("id").alias("actor_id"))
    zero = F.lit(0).cast("bigint")
    return actors.join(counts, "actor_id", "left").select(
        "actor_id", *[F.coalesce(F.col(c), zero).alias(c) for c in ("total", "active", "planned", "finished")]
    )


def headcount(companies: DataFrame, users: DataFrame) -> DataFrame:
    """(company_id, chefs, resources): leads and members per company, HR not counted."""
    counts = users.groupBy("company_id").agg(
        F.count_if(F.col("role") == "CHEF").alias("chefs"),
        F.count_if(F.col("role") == "RESSOURCE").alias("resources"),
    )
    zero = F.lit(0).cast("bigint")
    return companies.select(F.col("id").alias("company_id")).join(counts, "company_id", "left").select(
        "company_id", F.coalesce("chefs", zero).alias("chefs"), F.coalesce("resources", zero).alias("resources")
    )


def status_counts(projects: DataFrame) -> DataFrame:
    """(company_id, status, count) for every pair present; null status is its own group."""
    return projects.groupBy("company_id", "status").agg(F.count(F.lit(1)).alias("count"))


def status_map(companies: DataFrame, projects: DataFrame, name: str = "statuses") -> DataFrame:
    """One map per company from status text ('null' for null) to project count.

    Counts are aggregated first, so the per-company list folded into the map
    holds one entry per distinct status, however many projects there are.
    """
    # grouping by the map key itself keeps keys unique even if 'null' is also stored as text
    keyed = projects.select("company_id", F.coalesce("status", F.lit("null")).alias("k"))
    counts = keyed.groupBy("company_id", "k").agg(F.count(F.lit(1)).alias("v")).select(
        "company_id", F.struct("k", "v").alias("e")
    )
    folded = counts.groupBy("company_id").agg(F.map_from_entries(F.sort_array(F.collect_list("e"))).alias(name))
    empty = F.create_map().cast("map<string,bigint>")
    return companies.select(F.col("id").alias("company_id")).join(folded, "company_id", "left").select(
        "company_id", F.coalesce(F.col(name), empty).alias(name)
    )


def exact_mean(values: Column) -> Column:
    """Mean that does not depend on the order of the rows.

    Sums of doubles do, in the last digit, which can move a rounded mean. The
    values are added as decimals instead, unless one of them is not finite or
    too large for that.
    """
    decimals = values.try_cast("decimal(28,8)")
    whole = F.count(decimals) == F.count(values)
    return F.when(whole, F.try_sum(decimals).cast("double") / F.nullif(F.count(values), F.lit(0))).otherwise(F.avg(values))


def average_workload(companies: DataFrame, users: DataFrame, chef_profiles: DataFrame) -> DataFrame:
    """Mean stored lead workload per company, idle leads included; 0 without any."""
    owners = users.select(F.col("id").alias("chef_id"), "company_id")
    avg = chef_profiles.join(owners, "chef_id", "inner").groupBy("company_id").agg(
        exact_mean(F.col("charge_affectee")).alias("_avg")
    )
    return companies.select(F.col("id").alias("company_id")).join(avg, "company_id", "left").select(
        "company_id", F.coalesce(round2(F.col("_avg")), F.lit(0.0)).alias("average_charge")
    )


def company_statistics(
    companies: DataFrame, users: DataFrame, projects: DataFrame, chef_profiles: DataFrame
) -> DataFrame:
    """Headcount, projects per status as a map and average workload, one row per company."""
    return (
        headcount(companies, users)
        .join(status_map(companies, projects, "projects"), "company_id")
        .join(average_workload(companies, users, chef_profiles), "company_id")
        .select("company_id", "chefs", "resources", "projects", "average_charge")
    )


def company_roster(users: DataFrame, chef_profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Flat roster: every CHEF user with profile and each member; leads without a team kept."""
    return roster_lines(users, chef_profiles, members).drop("member_id")


def roster_lines(users: DataFrame, chef_profiles: DataFrame, members: DataFrame) -> DataFrame:
    """The flat roster with ``member_id``, which a member keeps even when their user row is gone."""
    leads = users.filter(F.col("role") == "CHEF").select(
        "company_id", F.col("id").alias("chef_id"),
        F.col("first_name").alias("chef_first_name"), F.col("last_name").alias("chef_last_name"),
        F.col("email").alias("chef_email"), F.col("profile_img").alias("chef_profile_img"),
    )
    prof = chef_profiles.select(
        "chef_id", F.col("charge_affectee").alias("chef_charge"),
        F.col("disponibilite_hebdo").alias("chef_disponibilite"), F.col("score").alias("chef_score"),
    )
    mem = members.select(
        "chef_id", F.col("ressource_id").alias("_rid"), "niveau_experience", "disponibilite_hebdo",
        "cout_horaire", "charge_affectee", "competence_moyenne", F.col("score").alias("ressource_score"),
    )
    mem_users = users.select(
        F.col("id").alias("ressource_id"), F.col("first_name").alias("ressource_first_name"),
        F.col("last_name").alias("ressource_last_name"), F.col("email").alias("ressource_email"),
        F.col("profile_img").alias("ressource_profile_img"),
    )
    out = (
        leads.join(prof, "chef_id", "left")
        .join(mem, "chef_id", "left")
        .join(mem_users, F.col("_rid") == F.col("ressource_id"), "left")
    )
    return out.select(
        F.col("_rid").alias("member_id"), "company_id", "chef_id", "chef_first_name", "chef_last_name", "chef_email", "chef_profile_img",
        "chef_charge", "chef_disponibilite", "chef_score", "ressource_id", "ressource_first_name",
        "ressource_last_name", "ressource_email", "ressource_profile_img", "niveau_experience",
        "disponibilite_hebdo", "cout_horaire", "charge_affectee", "competence_moyenne", "ressource_score",
    )


#: Members in one row of the nested roster.
ROSTER_BLOCK = 1000


def nested_roster(roster: DataFrame, size: int = ROSTER_BLOCK) -> DataFrame:
    """Fold the flat roster into rows per lead with an array of members ([] if none).

    A lead has one row, and further numbered blocks if the team has more than ``size``
    members, so no row grows with the team.
    """
    keys = ["company_id", "chef_id"]
    placed = with_positions(roster, keys, [F.col("ressource_id").asc_nulls_last()], "_place")
    roster = placed.withColumn("block", F.floor((F.col("_place") - 1) / size).cast("bigint"))
    member = F.struct(
        "ressource_id", "ressource_first_name", "ressource_last_name", "ressource_email",
        "ressource_profile_img", "niveau_experience", "disponibilite_hebdo", "cout_horaire",
        "charge_affectee", "competence_moyenne", "ressource_score",
    )
    chef = F.struct(
        "chef_id", "chef_first_name", "chef_last_name", "chef_email", "chef_profile_img",
        "chef_charge", "chef_disponibilite", "chef_score",
    )
    return roster.groupBy(*keys, "block").agg(
        F.first(chef).alias("chef"),
        F.sort_array(F.collect_list(F.when(F.col("ressource_id").isNotNull(), member))).alias("resources"),
    )


def team_roster(users: DataFrame, members: DataFrame) -> DataFrame:
    """Members that still have a users row, with their user fields and profile numbers."""
    u = users.select(F.col("id").alias("_uid"), "first_name", "last_name", "email", "profile_img")
    return members.drop("id").join(u, F.col("ressource_id") == F.col("_uid"), "inner").select(
        "chef_id", F.col("_uid").alias("id"), "first_name", "last_name", "email", "profile_img", "niveau_experience",
        "disponibilite_hebdo", "cout_horaire", "charge_affectee", "competence_moyenne", "score",
    )


def order_roster(users: DataFrame, members: DataFrame) -> DataFrame:
    """(company_id, chef_id, member_id, position): leads by id, members by id, within company."""
    leads = users.filter(F.col("role") == "CHEF").select("company_id", F.col("id").alias("chef_id"))
    rows = leads.join(members.select("chef_id", F.col("ressource_id").alias("member_id")), "chef_id", "left")
    rows = rows.select("company_id", "chef_id", "member_id")
    order = [F.col("chef_id").asc(), F.col("member_id").asc_nulls_first()]
    return with_positions(rows, ["company_id"], order)


def _profile_join(users: DataFrame, companies: DataFrame) -> DataFrame:
    names = companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    return users.join(names, "company_id", "inner")


def user_profiles(
    users: DataFrame, companies: DataFrame, chef_profiles: DataFrame, members: DataFrame
) -> DataFrame:
    """Flat profile per user: company name plus the figures of the role's profile."""
    base = _profile_join(users.select("id", "role", "company_id"), companies)
    lp = chef_profiles.select(
        F.col("chef_id").alias("_lid"), F.col("disponibilite_hebdo").alias("_l_hours"),
        F.col("charge_affectee").alias("_l_charge"), F.col("score").alias("_l_score"), F.lit(True).alias("_l_has"),
    )
    mp = members.select(
        F.col("ressource_id").alias("_mid"), F.col("disponibilite_hebdo").alias("_m_hours"),
        F.col("charge_affectee").cast("double").alias("_m_charge"), F.col("score").alias("_m_score"),
        F.col("chef_id").alias("_m_lead"), F.lit(True).alias("_m_has"),
    )
    is_chef, is_member = F.col("role") == "CHEF", F.col("role") == "RESSOURCE"
    out = base.join(lp, is_chef & (F.col("id") == F.col("_lid")), "left").join(
        mp, is_member & (F.col("id") == F.col("_mid")), "left"
    )
    return out.select(
        "id", "role", "company_id", "company_name",
        F.coalesce(F.col("_l_has"), F.col("_m_has"), F.lit(False)).alias("has_profile"),
        F.coalesce("_l_hours", "_m_hours").alias("weekly_hours"),
        F.coalesce("_l_charge", "_m_charge").alias("charge"),
        F.coalesce("_l_score", "_m_score").alias("score"),
        F.col("_m_lead").alias("lead_id"),
    )


def own_profile(
    users: DataFrame, companies: DataFrame, chef_profiles: DataFrame, members: DataFrame
) -> DataFrame:
    """Every user's own profile with nested lead or member figures; never the password."""
    base = _profile_join(public_columns(users), companies)
    lp = chef_profiles.select(
        F.col("chef_id").alias("_lid"),
        F.struct("charge_affectee", "score", "disponibilite_hebdo").alias("lead_profile"),
    )
    mp = members.select(
        F.col("ressource_id").alias("_mid"),
        F.struct(
            "chef_id", "niveau_experience", "disponibilite_hebdo", "cout_horaire", "charge_affectee",
            "competence_moyenne", "score",
        ).alias("member_profile"),
    )
    out = base.join(lp, (F.col("role") == "CHEF") & (F.col("id") == F.col("_lid")), "left").join(
        mp, (F.col("role") == "RESSOURCE") & (F.col("id") == F.col("_mid")), "left"
    )
    return out.select(
        "id", "first_name", "last_name", "email", "role", "company_id", "company_name", "profile_img",
        "lead_profile", "member_profile",
    )


def project_detail(lookups: DataFrame, projects: DataFrame, users: DataFrame) -> DataFrame:
    """Single-project lookups with tenant and role visibility.

    ``lookups`` holds (seq, actor_id, actor_role, actor_company_id, target_id).
    not_found unless the project is in the actor's company and its lead user
    exists; denied for a CHEF who is not the project's lead; else visible.
    """
    shown = projects.select(
        F.col("id").alias("_p_id"), F.col("company_id").alias("_p_company"), "name", "status",
        "estimated_hours", "chef_id",
    ).join(lead_names(users), "chef_id", "inner")
    j = lookups.join(
        shown, (F.col("target_id") == F.col("_p_id")) & (F.col("actor_company_id") == F.col("_p_company")), "left"
    )
    reason = (
        F.when(F.col("_p_id").isNull(), F.lit("not_found"))
        .when((F.col("actor_role") == "CHEF") & (F.col("chef_id") != F.col("actor_id")), F.lit("denied"))
    )
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    fields = ["name", "status", "estimated_hours", "chef_id", "chef_first_name", "chef_last_name", "chef_email"]
    return j.select(
        "seq", "reason", F.col("target_id").alias("project_id"),
        *[F.when(ok, F.col(c)).alias(c) for c in fields],
    )


def login_lookup(submitted: DataFrame, users: DataFrame) -> DataFrame:
    """Exact-match user of each distinct submitted email; unmatched give found false."""
    emails = submitted.filter(F.col("email").isNotNull()).select("email").distinct()
    u = users.select("email", F.col("id").alias("user_id"), "role", "company_id")
    return emails.join(u, "email", "left").select(
        "email", "user_id", "role", "company_id", F.col("user_id").isNotNull().alias("found")
    )
