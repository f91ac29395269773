"""Late readings: monthly changes against two whole runs, and written tables brought up to date."""

from __future__ import annotations

import tempfile

import pytest

from pluvio.plans import late, network, spatial
from pluvio.sources.tables import Tables

MONTHS = ["2024-02"]


def totals(spark, tables):
    return {(r.skn, r.month): r.rf_mm for r in spatial.month_end_totals(spark, tables, MONTHS).collect()}


def test_changes_turn_first_totals_into_final_ones(spark, sf001):
    t = Tables(spark, sf001)
    first, final = totals(spark, network.on_time_tables(t)), totals(spark, t)
    changes = late.late_month_rerun(spark, sf001, MONTHS).collect()
    own = {(r.skn, r.obs_date.replace(day=1)) for r in network.late_data_revisions(spark, sf001).collect()}
    for r in changes:
        key = (r.skn, r.month)
        assert (r.first_mm is None) == (key not in first) and (r.final_mm is None) == (key not in final)
        assert r.change == ("added" if r.first_mm is None else "removed" if r.final_mm is None else "changed")
        assert (r.n_revised > 0) == (key in own)
        first.pop(key, None)
        if r.final_mm is not None:
            first[key] = r.final_mm
    assert changes and first.keys() == final.keys() and first == pytest.approx(final, abs=0.0011)


TABLES = ["raw_daily", "raw_daily_source", "daily_status", "last_seen", "filled_daily", "monthly_totals", "monthly_by_region"]
