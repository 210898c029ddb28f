"""Log jobs and state-table reports against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from wattline.plans import report_jobs

LOG_JOBS = [
    "parse_event_time",
    "coerce_measures",
    "conform_record",
    "quarantine_bad_messages",
    "text_measure_numbers",
    "to_local_time",
    "latest_per_key",
    "reference_key_state",
]

REPORTS = [
    "daily_production_mix",
    "production_mix",
    "production_mix_detail",
    "consumption_vs_forecast",
    "co2_emissions",
    "forecast_error_by_local_hour",
    "peak_demand_daily",
    "renewable_share_daily",
    "net_exchange_by_border",
    "storage_balance_daily",
    "monthly_energy_by_source",
    "local_day_summary",
    "series_rollup",
    "top_co2_hours",
    "rolling_demand_24h",
    "detail_sum_mismatch",
    "missing_slot_report",
    "co2_by_local_hour",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report(spark, medium, name):
    assert_same(getattr(report_jobs, name)(spark, medium), medium, name)
