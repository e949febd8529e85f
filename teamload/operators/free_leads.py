"""Finding the lead with most room for a project that its own lead cannot take.

Every lead of the company is a candidate, so comparing them one by one costs
proposals times leads, which a large company can't afford. Here leads stand in
nested blocks that know the range of each figure inside them. The workload f of

    f = (H + hours) / (W * (days / 7.0)) * 100

rises with H and falls with W and with a wider envelope of dates, so these
ranges bound f for the whole block. A block that is free or full as a whole is
counted at once, and only blocks that some leads of pass, or that may hold the
best lead, are opened. The bounds use the same operations in the same order as
f itself, and rounding never turns an order round, so results are exact.

Companies are cut into tiles of leads and of proposals. Each task answers one
tile of proposals against one tile of leads, whatever the size of the company.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from teamload.functions.numeric import round2
from teamload.operators.admission import check_admission, epoch_day
from teamload.operators.workload import chef_users, open_demand, team_capacity
from teamload.sources.tables import ensure_checkpoint_dir

#: Leads and proposals of one company that one task takes.
LEAD_TILE, PROPOSAL_TILE = 1 << 14, 1 << 16
#: Proposals that are searched for together, which bounds the memory of a task.
TOGETHER = 256
#: Dates of a lead without open projects: the envelope is then that of the proposal.
NEVER_STARTS, NEVER_ENDS = 1 << 40, -(1 << 40)
FOUND = "seq long, candidates long, best_chef_id long, best_load double"


def nested_order(figures: list[np.ndarray]) -> np.ndarray:
    """Order in which blocks of 1, 2, 4, ... neighbours are alike: halved by one figure after the other."""
    n = len(figures[0])
    order, size, turn = np.arange(n), 1 << max(n - 1, 0).bit_length(), 0
    while size > 1:
        order = order[np.lexsort((figures[turn % len(figures)][order], np.arange(n) // size))]
        size, turn = size // 2, turn + 1
    return order


def load(hours, capacity, first, last):
    return hours / (capacity * ((last - first + 1) / 7.0)) * 100.0


def search_leads(leads: pd.DataFrame, hours: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of leads with a workload of at most 100, the best one and its workload, for each proposal.

    ``leads`` has W, H, s0, e0, the number of ``leads`` with these figures and the smallest
    id among them. Without a free lead the workload is not a number. The last value
    returned is the number of blocks looked at.
    """
    n = len(leads)
    names = ["W", "s0", "e0", "H"]
    leads = leads.iloc[nested_order([leads[c].to_numpy() for c in names])]
    column = {c: leads[c].to_numpy() for c in leads.columns}
    size = 1 << max(n - 1, 0).bit_length()
    counts, limit = np.zeros(len(hours), np.int64), np.full(len(hours), 100.0)
    best, looked = np.full(len(hours), np.iinfo(np.int64).max), len(hours)
    proposal, block, counting = np.arange(len(hours)), np.zeros(len(hours), np.int64), np.ones(len(hours), bool)
    while True:
        starts = np.arange(0, n, size)
        low = {c: np.minimum.reduceat(column[c], starts)[block] for c in names}
        high = {c: np.maximum.reduceat(column[c], starts)[block] for c in names}
        h, s, e = hours[proposal], first[proposal], last[proposal]
        least = load(low["H"] + h, high["W"], np.minimum(low["s0"], s), np.maximum(high["e0"], e))
        most = load(high["H"] + h, low["W"], np.minimum(high["s0"], s), np.maximum(low["e0"], e))
        free = counting & (most <= 100)
        np.add.at(counts, proposal[free], np.add.reduceat(column["leads"], starts)[block[free]])
        np.minimum.at(limit, proposal, most)
        may_win = least <= limit[proposal]
        if size == 1:
            np.minimum.at(best, proposal[may_win], column["chef_id"][block[may_win]])
            return counts, best, np.where(counts > 0, limit, np.nan), looked
        counting = counting & ~free & (least <= 100)
        opened = counting | may_win
        size //= 2
        proposal, counting = np.repeat(proposal[opened], 2), np.repeat(counting[opened], 2)
        block = np.repeat(block[opened] * 2, 2)
        block[1::2] += 1
        inside = block * size < n
        proposal, block, counting = proposal[inside], block[inside], counting[inside]
        looked += len(block)


def search_tile(proposals: pd.DataFrame, leads: pd.DataFrame) -> pd.DataFrame:
    """Free leads of one tile for one tile of proposals."""
    found = []
    if len(leads):
        for at in range(0, len(proposals), TOGETHER):
            some = proposals.iloc[at : at + TOGETHER]
            counts, best, loads, _ = search_leads(leads, *[some[c].to_numpy() for c in ("hours", "s", "e")])
            result = pd.DataFrame({"seq": some["seq"].to_numpy(), "candidates": counts, "best_chef_id": best, "best_load": loads})
            found.append(result[counts > 0])
    return pd.concat(found) if found else pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})


def free_leads(proposals: DataFrame, users: DataFrame, members: DataFrame, projects: DataFrame) -> DataFrame:
    """For each proposal that its named lead can't take, the lead of the company with most room.

    ``proposals`` as ``project_proposals`` gives them, with ``actor_company_id``. Returns
    (seq, chef_id, candidates, best_chef_id, best_charge), also for proposals without a
    candidate. The named lead is never one: their own team was found missing or full.
    Leads whose open projects have unreadable dates can't be judged and are left out.
    """
    ensure_checkpoint_dir(proposals.sparkSession)
    verdicts = check_admission(proposals, members, projects, "hours", "s", "e", "actor_company_id")
    refused = verdicts.filter("verdict != 'accepted'").select(
        "seq", "chef_id", F.col("hours").cast("double").alias("hours"), epoch_day("s").cast("long").alias("s"),
        epoch_day("e").cast("long").alias("e"), F.col("actor_company_id").alias("company_id"),
    ).checkpoint()

    demand = open_demand(projects).select("chef_id", "hours", "first_start", "last_end", "bad_dates")
    able = chef_users(users).join(team_capacity(members).filter("weekly_capacity > 0"), "chef_id").join(demand, "chef_id", "left")
    figures = {
        "W": F.col("weekly_capacity").cast("double"), "H": F.coalesce("hours", F.lit(0)).cast("double"),
        "s0": F.coalesce(epoch_day("first_start").cast("long"), F.lit(NEVER_STARTS)),
        "e0": F.coalesce(epoch_day("last_end").cast("long"), F.lit(NEVER_ENDS)),
    }
    # Leads with equal figures are one: they are free together, and the smallest id wins.
    leads = able.filter("bad_dates is null or not bad_dates").groupBy("company_id", *[c.alias(n) for n, c in figures.items()]).agg(
        F.count(F.lit(1)).alias("leads"), F.min("chef_id").alias("chef_id"))

    tiles = lambda rows, size, name: rows.groupBy("company_id").agg(F.ceil(F.count(F.lit(1)) / size).alias(name))
    own = lambda key, name: F.pmod(F.xxhash64(key), F.col(name))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    asked = refused.join(tiles(leads, LEAD_TILE, "lead_tiles"), "company_id").join(tiles(refused, PROPOSAL_TILE, "tiles"), "company_id")
    asked = asked.select("company_id", own("seq", "tiles").alias("tile"), every("lead_tiles").alias("lead_tile"), "seq", "hours", "s", "e")
    held = leads.join(tiles(leads, LEAD_TILE, "lead_tiles"), "company_id").join(tiles(refused, PROPOSAL_TILE, "tiles"), "company_id")
    held = held.select("company_id", every("tiles").alias("tile"), own("chef_id", "lead_tiles").alias("lead_tile"), *figures, "leads", "chef_id")
    keys = ["company_id", "tile", "lead_tile"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search_tile, FOUND)
    best = found.groupBy("seq").agg(F.sum("candidates").alias("candidates"), F.min(F.struct("best_load", "best_chef_id")).alias("best"))
    return refused.join(best, "seq", "left").select(
        "seq", "chef_id", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.col("best.best_chef_id").alias("best_chef_id"), round2(F.col("best.best_load")).alias("best_charge"),
    )
