"""Search for free leads against trying every lead of the company."""

import numpy as np
import pandas as pd
import pytest

from sqlcheck import assert_same, duck
from teamload.operators import free_leads
from teamload.plans.admission import FIND_FREE_LEADS_SQL, find_free_leads_job


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    assert_same(find_free_leads_job(spark, folder), duck(folder), FIND_FREE_LEADS_SQL)


def test_small_tiles_give_the_same(spark, data_dir, monkeypatch):
    """A company that is cut into many tiles has the same free leads."""
    monkeypatch.setattr(free_leads, "LEAD_TILE", 3)
    monkeypatch.setattr(free_leads, "PROPOSAL_TILE", 40)
    folder = f"{data_dir}/sf0.001"
    assert_same(find_free_leads_job(spark, folder), duck(folder), FIND_FREE_LEADS_SQL)


def invented(n, seed=1):
    """Invented leads, a quarter of them idle, and proposals."""
    r = np.random.default_rng(seed)
    start, idle = r.integers(19000, 20500, n), r.random(n) < 0.25
    leads = pd.DataFrame({
        "W": r.integers(1, 400, n).astype(float), "H": np.where(idle, 0, r.integers(1, 20000, n)).astype(float),
        "s0": np.where(idle, free_leads.NEVER_STARTS, start), "e0": np.where(idle, free_leads.NEVER_ENDS, start + r.integers(0, 900, n)),
        "leads": r.integers(1, 4, n), "chef_id": r.permutation(n) + 1,
    })
    s = r.integers(19000, 20500, 200)
    return leads, r.integers(1, 20000, 200).astype(float), s, s + r.integers(1, 400, 200)


@pytest.mark.parametrize("n", [1, 2, 3, 100, 1025])
def test_search_equals_trying_every_lead(n):
    leads, hours, first, last = invented(n)
    counts, best, loads, _ = free_leads.search_leads(leads, hours, first, last)
    for i in range(len(hours)):
        f = free_leads.load(leads.H + hours[i], leads.W, np.minimum(leads.s0, first[i]), np.maximum(leads.e0, last[i]))
        assert counts[i] == leads.leads[f <= 100].sum()
        if counts[i]:
            assert loads[i] == f.min() and best[i] == leads.chef_id[f == f.min()].min()
        else:
            assert np.isnan(loads[i])


def test_work_grows_slower_than_the_leads():
    looked = [free_leads.search_leads(*invented(n))[3] for n in (1000, 16000)]
    assert looked[1] < 8 * looked[0]
