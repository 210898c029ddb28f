"""Reports over the state table of a folder: one job per view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.operators import insights
from wattline.plans import common


def daily_production_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each UTC day's national production by source and share: the flagship view."""
    return insights.daily_production_mix(common.state_rows(spark, folder, area="national"))


def production_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Daily production by source and share, per area."""
    return insights.production_mix(common.state_rows(spark, folder))


def production_mix_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Daily production by detailed type under its parent, per area."""
    return insights.production_mix_detail(common.state_rows(spark, folder))


def consumption_vs_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Demand against the day-ahead and same-day forecasts, per area and UTC day."""
    return insights.consumption_vs_forecast(common.state_rows(spark, folder))


def co2_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """Daily CO2 rate statistics and estimated tonnes, per area."""
    return insights.co2_emissions(common.state_rows(spark, folder), common.series(spark, folder))


def forecast_error_by_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Day-ahead forecast error by local hour of day, per area."""
    return insights.forecast_error_by_local_hour(common.state_rows(spark, folder), common.series(spark, folder))


def peak_demand_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily peak demand and its first instant, per area."""
    return insights.peak_demand_daily(common.state_rows(spark, folder))


def renewable_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily renewable share of production, per area."""
    return insights.renewable_share_daily(common.state_rows(spark, folder))


def net_exchange_by_border(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly commercial exchange totals per border, per area."""
    return insights.net_exchange_by_border(common.state_rows(spark, folder))


def storage_balance_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily pumping and battery flows, per area."""
    return insights.storage_balance_daily(common.state_rows(spark, folder))


def monthly_energy_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly energy per source in MWh, per area."""
    return insights.monthly_energy_by_source(common.state_rows(spark, folder), common.series(spark, folder))


def local_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Readings present against expected and demand energy, per area and local day."""
    return insights.local_day_summary(common.state_rows(spark, folder), common.series(spark, folder))


def series_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly demand by area kind, area and month with subtotals."""
    return insights.series_rollup(common.state_rows(spark, folder), common.series(spark, folder))


def top_co2_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most carbon-intensive readings of each area."""
    return insights.top_co2_hours(common.state_rows(spark, folder))


def rolling_demand_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour mean demand at every reading."""
    return insights.rolling_demand_24h(common.state_rows(spark, folder))


def detail_sum_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """State rows whose totals differ from the sum of their details."""
    return insights.detail_sum_mismatch(common.state_rows(spark, folder))


def missing_slot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Readings missing between each area's first and last reading."""
    return insights.missing_slot_report(common.state_rows(spark, folder), common.series(spark, folder))


def demand_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate demand percentiles per area and month."""
    return insights.demand_quantiles_approx(common.state_rows(spark, folder))


def co2_by_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    """CO2 rate by local hour of day, per area."""
    return insights.co2_by_local_hour(common.state_rows(spark, folder), common.series(spark, folder))
