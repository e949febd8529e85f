"""Capacity admission of new projects and of changed project hours.

A proposal is tested against the lead's team capacity W (weekly hours) and
the lead's open projects: with H their hours and [first_start, last_end]
their envelope widened by the proposal,

    f = (H + hours) / (W * (days / 7.0)) * 100,   days = last_end - first_start + 1

and it is overloaded when f > 100, unrounded, in exactly this order of
operations (so float error can refuse an exactly full team).

Judged alone (``check_admission``) this is a join to per-lead aggregates.
Judged in arrival order (``admit_in_order``), each accepted proposal widens
the state of later ones while rejected ones leave it alone; that running
state is a fold that no window function can express. Rows are shuffled by
lead, sorted by seq within each partition and folded by ``mapInPandas``,
which streams Arrow batches: memory stays bounded by one batch plus one
lead's three-number state, however many proposals a lead receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamload.functions.numeric import day_diff, round0, round2
from teamload.functions.parsing import parse_date, parse_long
from teamload.operators.workload import load_ratio, open_demand, team_capacity

def epoch_day(c) -> F.Column:
    """Date as whole days since 1970-01-01, for the Python fold."""
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def project_proposals(requests: DataFrame, users: DataFrame, *more: str) -> DataFrame:
    """Well-formed create_project requests naming a CHEF user.

    (seq, chef_id, hours, s, e) and ``more`` columns of the request: integer hours > 0
    and lead id, both dates parse and end > start. Other requests are not proposals.
    """
    r = requests.filter(F.col("kind") == "create_project").select(
        "seq", parse_long("chef_id").alias("chef_id"), parse_long("estimated_hours").alias("hours"),
        parse_date("start_date").alias("s"), parse_date("end_date").alias("e"), *more,
    )
    r = r.filter(
        (F.col("hours") > 0) & F.col("chef_id").isNotNull() & F.col("s").isNotNull() & F.col("e").isNotNull()
        & (F.col("e") > F.col("s"))
    )
    leads = users.filter(F.col("role") == "CHEF").select(F.col("id").alias("chef_id"))
    return r.join(leads, "chef_id", "left_semi")


def with_lead_state(proposals: DataFrame, members: DataFrame, projects: DataFrame) -> DataFrame:
    """Proposals plus the lead's team (team_size, W) and open demand (H0, first_start, last_end, bad0)."""
    cap = team_capacity(members).select("chef_id", "team_size", F.col("weekly_capacity").alias("W"))
    dem = open_demand(projects).select(
        "chef_id", F.col("hours").alias("H0"), "first_start", "last_end", F.col("bad_dates").alias("bad0")
    )
    return proposals.join(cap, "chef_id", "left").join(dem, "chef_id", "left").withColumns({
        "H0": F.coalesce(F.col("H0"), F.lit(0).cast("bigint")),
        "bad0": F.coalesce(F.col("bad0"), F.lit(False)),
    })


def static_verdict() -> F.Column:
    """Verdicts decided by the team alone: no_team, then no_capacity."""
    return F.when(F.col("team_size").isNull(), F.lit("no_team")).when(F.col("W") == 0, F.lit("no_capacity"))


def check_admission(proposals: DataFrame, members: DataFrame, projects: DataFrame, *more: str) -> DataFrame:
    """What-if verdict of each proposal alone against the lead's current open projects; ``more`` columns are kept."""
    p = with_lead_state(proposals, members, projects)
    first = F.least(F.col("first_start"), F.col("s"))
    last = F.greatest(F.col("last_end"), F.col("e"))
    days = day_diff(last, first) + F.lit(1)
    ratio = load_ratio(F.col("H0").cast("double") + F.col("hours"), F.col("W"), days)
    capacity = F.col("W").cast("double") * (days.cast("double") / F.lit(7.0))
    static = static_verdict()
    verdict = (
        F.when(static.isNotNull(), static)
        .when(F.col("bad0"), F.lit("accepted"))
        .when(ratio > 100, F.lit("overloaded"))
        .otherwise(F.lit("accepted"))
    )
    tested = static.isNull() & ~F.col("bad0")
    return p.select(
        "seq", "chef_id", verdict.alias("verdict"),
        F.when(tested, round2(ratio)).alias("future_charge"),
        F.when(tested, round2(capacity - F.col("H0").cast("double"))).alias("available_hours"),
        F.when(tested, F.col("W")).alias("weekly_capacity"), *more,
    )


FOLD_SCHEMA = "seq long, verdict string, ratio double"


def _fold_batches(as_of_day: int):
    """Per-partition fold over rows sorted by (chef_id, seq).

    Input columns: seq, chef_id, hours, s, e (epoch days), W, H0, s0, e0
    (epoch days or null), bad0. State per lead: committed hours, envelope and
    whether any committed date is unparseable. A proposal is accepted
    untested when the state holds a bad date; otherwise it is overloaded when
    the unrounded ratio exceeds 100. Hours <= 0 are refused afterwards as a
    constraint. Accepted proposals join the state unless they already ended
    before ``as_of`` (they are stored as finished and no longer count).
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lead = None
        hours_sum, first, last, bad = 0, None, None, False
        for batch in batches:
            seqs, verdicts, ratios = [], [], []
            for row in batch.itertuples(index=False):
                if row.chef_id != lead:
                    lead = row.chef_id
                    hours_sum = int(row.H0)
                    first = None if pd.isna(row.s0) else int(row.s0)
                    last = None if pd.isna(row.e0) else int(row.e0)
                    bad = bool(row.bad0)
                s, e, h, w = int(row.s), int(row.e), int(row.hours), int(row.W)
                lo = s if first is None else min(first, s)
                hi = e if last is None else max(last, e)
                ratio = None
                if bad:
                    verdict = "accepted"
                else:
                    days = hi - lo + 1
                    ratio = ((hours_sum + h) / (w * (days / 7.0))) * 100
                    verdict = "overloaded" if ratio > 100 else "accepted"
                if verdict == "accepted" and h <= 0:
                    verdict = "constraint"
                if verdict == "accepted" and e >= as_of_day:
                    hours_sum += h
                    first, last = lo, hi
                seqs.append(row.seq)
                verdicts.append(verdict)
                ratios.append(ratio)
            yield pd.DataFrame({"seq": seqs, "verdict": verdicts, "ratio": pd.array(ratios, dtype="Float64")})

    return fold


def admission_fold(rows: DataFrame, as_of: date | str) -> DataFrame:
    """Run the arrival-order fold; ``rows`` as produced by ``with_lead_state`` with W > 0."""
    as_of_day = (date.fromisoformat(str(as_of)) - date(1970, 1, 1)).days
    prepared = rows.select(
        "seq", "chef_id", "hours", epoch_day("s").alias("s"), epoch_day("e").alias("e"), "W", "H0",
        epoch_day("first_start").alias("s0"), epoch_day("last_end").alias("e0"), "bad0",
    )
    ordered = prepared.repartition("chef_id").sortWithinPartitions("chef_id", "seq")
    return ordered.mapInPandas(_fold_batches(as_of_day), FOLD_SCHEMA)


def admit_in_order(
    proposals: DataFrame, members: DataFrame, projects: DataFrame, as_of: date | str
) -> DataFrame:
    """Verdicts of proposals in arrival order; accepted ones count against later ones of the lead."""
    p = with_lead_state(proposals, members, projects).withColumn("_static", static_verdict())
    static = p.filter(F.col("_static").isNotNull()).select(
        "seq", "chef_id", F.col("_static").alias("verdict"), F.lit(None).cast("double").alias("future_charge")
    )
    folded = admission_fold(p.filter(F.col("_static").isNull()), as_of)
    tested = p.select("seq", "chef_id").join(folded, "seq").select(
        "seq", "chef_id", "verdict", round2(F.col("ratio")).alias("future_charge")
    )
    return static.unionByName(tested)


def check_edit_capacity(requests: DataFrame, projects: DataFrame, members: DataFrame) -> DataFrame:
    """Four-week capacity test of each edit of estimated hours, judged alone.

    f = (hours of the lead's other active projects + new hours) / (4 * W) * 100;
    unchecked when the hours do not change or W is 0.
    """
    edits = requests.filter(F.col("kind") == "update_project").select(
        "seq", "target_id", "actor_company_id", parse_long("estimated_hours").alias("new_hours")
    ).filter(F.col("new_hours").isNotNull())
    stored = projects.select(
        F.col("id").alias("project_id"), F.col("company_id").alias("_pc"), "chef_id",
        F.col("estimated_hours").alias("old_hours"), F.col("status").alias("_status"),
    )
    e = edits.join(stored, (F.col("target_id") == F.col("project_id")) & (F.col("actor_company_id") == F.col("_pc")))
    active = projects.filter(F.col("status") == "active").groupBy("chef_id").agg(
        F.sum("estimated_hours").alias("_active")
    )
    cap = team_capacity(members).select("chef_id", (F.col("weekly_capacity") * 4).alias("W4"))
    e = e.join(active, "chef_id", "left").join(cap, "chef_id", "left")
    own_active = F.when(F.col("_status") == "active", F.col("old_hours")).otherwise(F.lit(0))
    others = F.coalesce(F.col("_active"), F.lit(0)) - own_active
    w4 = F.coalesce(F.col("W4"), F.lit(0))
    ratio = F.try_divide(others.cast("double") + F.col("new_hours"), w4.cast("double")) * F.lit(100.0)
    unchecked = (F.col("new_hours") == F.col("old_hours")) | (w4 == 0)
    verdict = F.when(unchecked, F.lit("unchecked")).when(ratio > 100, F.lit("overloaded")).otherwise(F.lit("accepted"))
    return e.select(
        "seq", "project_id", verdict.alias("verdict"), F.when(~unchecked, round0(ratio)).alias("future_charge")
    )
