"""Profiles kept over loads: exact statistics, and sketches within their stated errors."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from churnlab.operators.profile_history import ProfileHistory
from churnlab.plans import profiles
from churnlab.plans.profiles_sql import CLEAN_SUBSCRIBERS, SUBSCRIBER_CONTINUOUS
from churnlab.workarea import run_area


def test_stored_loads_are_not_read_again(spark, tmp_path):
    """Made-up loads: a load added twice counts once, and an older one is refused."""
    history = ProfileHistory(spark, str(tmp_path / "history"))
    load = lambda *values: spark.createDataFrame([(v,) for v in values], "minutes double")
    history.add("2026-01-01", load(1.0, 2.0, None), ["minutes"])
    history.add("2026-02-01", load(None), ["minutes"])
    history.add("2026-01-01", load(50.0), ["minutes"])
    history.add("2026-03-01", load(9.0), ["minutes"])
    found = history.profiles().orderBy("load_month").collect()
    assert [(r.total_obs, r.unique_obs, r.missing_obs, r.median, r.average, r.max) for r in found] == [(2, 3, 1, 1.0, 1.5, 2.0), (2, 3, 2, 1.0, 1.5, 2.0), (3, 4, 2, 2.0, 4.0, 9.0)]
    with pytest.raises(ValueError):
        history.add("2025-12-01", load(1.0), ["minutes"])


def test_rerun_reads_new_loads_only(spark, sf0001):
    area = run_area(spark, "history-test")
    report = lambda: sorted(map(str, profiles.load_profile_history(spark, sf0001, area).collect()))
    first = report()
    files = sorted(spark.read.parquet(f"{area.path}/loads/*").inputFiles())
    assert report() == first
    assert sorted(spark.read.parquet(f"{area.path}/loads/*").inputFiles()) == files
