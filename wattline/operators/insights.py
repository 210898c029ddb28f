"""Reports over the state table: demand against forecasts, production mix, CO2.

Every report reads state rows (one per area and instant) and aggregates them
by area and UTC day or month.  Wide rows are summed first and unpivoted
afterwards, so the shuffle carries one row per group instead of one per
source, and all sums are partial aggregates computed before the exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions import timeops
from wattline.operators.records import measure_number, with_area
from wattline.schema import (
    BORDERS,
    DEFAULT_STEP_MINUTES,
    DETAIL_SOURCES,
    PARENT_DETAILS,
    RENEWABLES,
    SOURCES,
)



def _day() -> Column:
    return timeops.utc_day(F.col("event_time")).alias("day")


def _month() -> Column:
    return timeops.utc_month(F.col("event_time")).alias("month")


def _sum0(c: Column) -> Column:
    """Sum of non-null values as BIGINT, 0 when every value is null."""
    return F.coalesce(F.sum(c.cast("long")), F.lit(0).cast("long"))


def _add(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def _share(part: Column, total: Column) -> Column:
    return F.when(total != 0, part.cast("double") / total.cast("double"))


def _unpivot(df: DataFrame, keep: list[str], pairs: list[tuple[str, str]], names: tuple[str, str]) -> DataFrame:
    """Turn columns into rows: one row per (label, column) pair, keeping ``keep``."""
    label, value = names
    rows = F.array(*[F.struct(F.lit(lbl).alias(label), F.col(c).alias(value)) for lbl, c in pairs])
    return df.select(*keep, F.inline(rows))


def _step_hours(df: DataFrame, series: DataFrame) -> DataFrame:
    """Join the area's reading step (15 minutes when the area is unknown) as ``_step_h``."""
    joined = with_area(df, series)
    step = F.coalesce(F.col("_step"), F.lit(DEFAULT_STEP_MINUTES))
    return joined.withColumn("_step_min", step).withColumn("_step_h", step.cast("double") / 60.0)


def production_mix(state: DataFrame, sources: list[str] | None = None, grain: Column | None = None) -> DataFrame:
    """Production per source and its share of the group's total, per area and day.

    Every source is listed for every (area, day) with rows; a source whose
    values are all null produces 0, and a zero total gives a null share.
    """
    sources = sources or SOURCES
    grain = grain if grain is not None else _day()
    sums = state.groupBy("perimetre", grain).agg(*[_sum0(F.col(s)).alias(s) for s in sources])
    sums = sums.withColumn("_total", _add([F.col(s) for s in sources]))
    name = sums.columns[1]
    long = _unpivot(sums, ["perimetre", name, "_total"], [(s, s) for s in sources], ("source", "production"))
    return long.select(
        "perimetre", name, "source", "production", _share(F.col("production"), F.col("_total")).alias("share")
    )


def daily_production_mix(state: DataFrame, area: str = "national") -> DataFrame:
    """The day-by-source production mix of one area (exact ``perimetre`` text)."""
    mix = production_mix(state.where(F.col("perimetre") == F.lit(area)))
    return mix.select("day", "source", "production", "share")


def production_mix_detail(state: DataFrame) -> DataFrame:
    """Daily production by detailed type under its parent, with shares of the detailed total."""
    cols = [(parent, src, f"_d{i}") for i, (parent, src) in enumerate(DETAIL_SOURCES)]
    sums = state.groupBy("perimetre", _day()).agg(*[_sum0(measure_number(src)).alias(a) for _, src, a in cols])
    sums = sums.withColumn("_total", _add([F.col(a) for _, _, a in cols]))
    rows = F.array(
        *[
            F.struct(F.lit(parent).alias("parent"), F.lit(src).alias("source"), F.col(a).alias("production"))
            for parent, src, a in cols
        ]
    )
    return sums.select("perimetre", "day", "_total", F.inline(rows)).select(
        "perimetre", "day", "parent", "source", "production", _share(F.col("production"), F.col("_total")).alias("share")
    )


def consumption_vs_forecast(state: DataFrame) -> DataFrame:
    """Mean demand and forecasts, and the bias and absolute error of each forecast, per area and day."""
    c = F.col("consommation").cast("long")
    out = [F.count(F.lit(1)).alias("rows")]
    out += [F.avg(n).alias(f"avg_{n}") for n in ["consommation", "prevision_j", "prevision_j1"]]
    for suffix in ["j", "j1"]:
        err = c - F.col(f"prevision_{suffix}").cast("long")
        out += [F.avg(err).alias(f"bias_{suffix}"), F.avg(F.abs(err)).alias(f"mae_{suffix}")]
    return state.groupBy("perimetre", _day()).agg(*out)


def co2_emissions(state: DataFrame, series: DataFrame) -> DataFrame:
    """CO2 rate statistics and estimated tonnes per area and day (MW and g/kWh).

    tonnes = sum(taux_co2 * production * step_hours) / 1000 over readings
    with a rate, production being the eight sources with nulls as 0.
    """
    production = _add([F.coalesce(F.col(s).cast("long"), F.lit(0)) for s in SOURCES])
    rate = F.col("taux_co2")
    rows = _step_hours(state, series)
    tonnes = F.when(rate.isNotNull(), rate.cast("double") * production.cast("double") * F.col("_step_h") / 1000.0)
    return (
        rows.groupBy("perimetre", _day())
        .agg(
            F.avg(rate).alias("avg_co2"),
            F.min(rate).alias("min_co2"),
            F.max(rate).alias("max_co2"),
            F.sum(tonnes).alias("tonnes"),
            F.count(rate).alias("_rated"),
        )
        .where(F.col("_rated") > 0)
        .drop("_rated")
    )


def forecast_error_by_local_hour(state: DataFrame, series: DataFrame) -> DataFrame:
    """Day-ahead error by hour of the area's local clock."""
    c, p = F.col("consommation").cast("long"), F.col("prevision_j1").cast("long")
    rows = with_area(state.where(c.isNotNull() & p.isNotNull()), series)
    hour = F.hour(timeops.local_wall_time(F.col("event_time"), F.col("_zone"))).alias("local_hour")
    err = F.abs(c - p)
    return rows.groupBy("perimetre", hour).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err).alias("mae_j1"),
        F.avg(F.when(c > 0, err.cast("double") / c.cast("double"))).alias("mape_j1"),
    )


def peak_demand_daily(state: DataFrame) -> DataFrame:
    """Daily peak demand per area and the earliest instant reaching it."""
    c = F.col("consommation")
    best = F.max(F.struct(c.alias("mw"), (-F.unix_micros("event_time")).alias("neg")))
    return (
        state.where(c.isNotNull())
        .groupBy("perimetre", _day())
        .agg(best.alias("_b"))
        .select("perimetre", "day", F.col("_b.mw").alias("peak_mw"), F.timestamp_micros(-F.col("_b.neg")).alias("peak_time"))
    )


def renewable_share_daily(state: DataFrame) -> DataFrame:
    """Wind, solar, hydro and bioenergy against all eight sources, per area and day."""
    def zero(s: str) -> Column:
        return F.coalesce(F.col(s).cast("long"), F.lit(0))

    return (
        state.groupBy("perimetre", _day())
        .agg(
            F.sum(_add([zero(s) for s in RENEWABLES])).alias("renewable"),
            F.sum(_add([zero(s) for s in SOURCES])).alias("total"),
        )
        .withColumn("share", _share(F.col("renewable"), F.col("total")))
    )


def net_exchange_by_border(state: DataFrame) -> DataFrame:
    """Monthly commercial exchange per border (text borders read as numbers)."""
    aggs = []
    for border, col in BORDERS:
        v = measure_number(col).cast("long")
        aggs += [F.sum(v).alias(f"_s_{border}"), F.count(v).alias(f"_n_{border}")]
    sums = state.groupBy("perimetre", _month()).agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(b).alias("border"), F.col(f"_s_{b}").alias("net_sum"), F.col(f"_n_{b}").alias("readings"))
            for b, _ in BORDERS
        ]
    )
    return sums.select("perimetre", "month", F.inline(rows)).where(F.col("readings") > 0)


def storage_balance_daily(state: DataFrame) -> DataFrame:
    """Daily pumping and battery charge and discharge per area."""
    return state.groupBy("perimetre", _day()).agg(
        F.sum(F.col("pompage").cast("long")).alias("pumping"),
        F.sum(measure_number("stockage_batterie").cast("long")).alias("battery_charge"),
        F.sum(measure_number("destockage_batterie").cast("long")).alias("battery_discharge"),
        F.count(F.lit(1)).alias("rows"),
    )


def monthly_energy_by_source(state: DataFrame, series: DataFrame) -> DataFrame:
    """Monthly energy per source and area in MWh: power sums times the step in hours."""
    rows = _step_hours(state, series)
    sums = rows.groupBy("perimetre", _month(), "_step_h").agg(*[_sum0(F.col(s)).alias(s) for s in SOURCES])
    long = _unpivot(sums, ["perimetre", "month", "_step_h"], [(s, s) for s in SOURCES], ("source", "_mw"))
    return long.select("perimetre", "month", "source", (F.col("_mw").cast("double") * F.col("_step_h")).alias("energy_mwh"))


def local_day_summary(state: DataFrame, series: DataFrame) -> DataFrame:
    """Readings present against expected per area and local calendar day, and demand energy.

    A local day lasts 23 or 25 hours across clock changes, so the expected
    count is the day's elapsed minutes divided by the area's step.
    """
    rows = _step_hours(state, series)
    local_day = F.to_date(timeops.local_wall_time(F.col("event_time"), F.col("_zone"))).alias("local_day")
    sums = rows.groupBy("perimetre", local_day, "_zone", "_step_min", "_step_h").agg(
        F.count(F.lit(1)).alias("present"), F.sum(F.col("consommation").cast("long")).alias("_c")
    )
    start = F.to_utc_timestamp(F.col("local_day").cast("timestamp"), F.col("_zone"))
    end = F.to_utc_timestamp(F.date_add("local_day", 1).cast("timestamp"), F.col("_zone"))
    minutes = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000)
    return sums.select(
        "perimetre",
        "local_day",
        "present",
        (minutes.cast("long") / F.col("_step_min")).cast("long").alias("expected"),
        (F.col("_c").cast("double") * F.col("_step_h")).alias("energy_mwh"),
    )


def series_rollup(state: DataFrame, series: DataFrame) -> DataFrame:
    """Monthly demand totals by area kind, area and month, with subtotals and a grand total."""
    rows = with_area(state, series).withColumn("kind", F.coalesce(F.col("_kind"), F.lit("unknown")))
    rows = rows.select("kind", "perimetre", _month(), F.col("consommation").cast("long").alias("c"))
    grouped = rows.groupingSets(
        [["kind", "perimetre", "month"], ["kind", "month"], ["month"], []], "kind", "perimetre", "month"
    ).agg(F.sum("c").alias("demand_sum"), F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("_g"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 2, 1).when(F.col("_g") == 6, 2).otherwise(3)
    return grouped.select("kind", "perimetre", "month", level.cast("int").alias("level"), "demand_sum", "rows")


def top_co2_hours(state: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most carbon-intensive readings of each area.

    The rank filter lets Spark keep only the best ``k`` rows per area in each
    map task before the shuffle, so a large area sends ``k`` rows per task.
    """
    w = Window.partitionBy("perimetre").orderBy(F.col("taux_co2").desc(), F.col("event_time").asc())
    return (
        state.where(F.col("taux_co2").isNotNull())
        .select("perimetre", "event_time", "taux_co2", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("perimetre", F.col("rank").cast("int").alias("rank"), "event_time", "taux_co2")
    )


def rolling_demand_24h(state: DataFrame) -> DataFrame:
    """Trailing 24-hour mean demand at every reading, in elapsed time ``(t - 24h, t]``.

    Each reading's window spans its UTC day and the day before, so rows are
    bucketed by (area, day): a row sits in its own day's bucket and is copied
    as context into the next day's.  No window partition ever holds more than
    two days of one area, however long the history or large the area.
    """
    day_us = 86_400_000_000
    base = state.select("perimetre", "event_time", "consommation", F.unix_micros("event_time").alias("_t"))
    base = base.withColumn("_bucket", F.floor(F.col("_t") / F.lit(day_us)))
    own = base.withColumn("_own", F.lit(True))
    ctx = base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy("perimetre", "_bucket").orderBy("_t").rangeBetween(-day_us + 1, 0)
    c = F.col("consommation").cast("long")
    rolled = own.unionByName(ctx).select(
        "perimetre", "event_time", "_own", F.sum(c).over(w).alias("_s"), F.count(c).over(w).alias("values")
    )
    return rolled.where("_own").select(
        "perimetre",
        "event_time",
        F.when(F.col("values") > 0, F.col("_s").cast("double") / F.col("values")).alias("avg_24h"),
        "values",
    )


def detail_sum_mismatch(state: DataFrame) -> DataFrame:
    """State rows whose production total differs from the sum of its non-null details."""
    checks = []
    for parent, details in PARENT_DETAILS.items():
        parts = [measure_number(d).cast("long") for d in details]
        complete = reduce(lambda a, b: a & b, [p.isNotNull() for p in parts]) & F.col(parent).isNotNull()
        checks.append(
            F.when(
                complete,
                F.struct(F.lit(parent).alias("parent"), F.col(parent).alias("parent_value"), _add(parts).alias("detail_sum")),
            )
        )
    found = state.select("perimetre", "event_time", F.explode(F.array_compact(F.array(*checks))).alias("_m"))
    return found.select("perimetre", "event_time", "_m.*").where(F.col("parent_value").cast("long") != F.col("detail_sum"))


def missing_slot_report(state: DataFrame, series: DataFrame) -> DataFrame:
    """Per area: readings expected on the step grid from its first to its last reading, present and missing.

    Instants are grouped by their remainder modulo the step, so the grid of
    the first reading is the remainder class holding the earliest instant:
    two partial aggregations and no join back to the rows.
    """
    rows = _step_hours(state, series)
    step_us = F.col("_step_min").cast("long") * F.lit(60_000_000)
    t = F.unix_micros("event_time")
    classes = rows.groupBy("perimetre", "_step_min", F.pmod(t, step_us).alias("_r")).agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    per_area = classes.groupBy("perimetre", "_step_min").agg(
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        F.min(F.struct("_first", "_n")).alias("_grid"),
    )
    span = F.unix_micros("last_time") - F.unix_micros("first_time")
    expected = (span / (F.col("_step_min").cast("long") * 60_000_000)).cast("long") + 1
    return per_area.select(
        "perimetre",
        "first_time",
        "last_time",
        expected.alias("expected"),
        F.col("_grid._n").alias("present"),
        (expected - F.col("_grid._n")).alias("missing"),
    )


def demand_quantiles_approx(state: DataFrame, quantiles: tuple[float, ...] = (0.05, 0.5, 0.95)) -> DataFrame:
    """5th, 50th and 95th percentile of demand per area and month, as values present in the group.

    For each quantile ``q`` the result is the demand value whose rank (the
    number of values at or below it) is nearest to ``q * n``.  The state
    table holds one row per area and instant, so an (area, month) group is
    bounded by the month's slot count; values are first collapsed to
    distinct values with counts, then ranked by a running sum.
    """
    c = F.col("consommation")
    month = _month()
    counts = state.where(c.isNotNull()).groupBy("perimetre", month, c.alias("v")).agg(F.count(F.lit(1)).alias("_k"))
    group = Window.partitionBy("perimetre", "month")
    cume = F.sum("_k").over(group.orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("perimetre", "month", "v", cume.alias("_cume"), F.sum("_k").over(group).alias("_n"))
    names = ["p05", "p50", "p95"] if len(quantiles) == 3 else [f"p{int(q * 100):02d}" for q in quantiles]
    picks = [
        F.min_by("v", F.struct(F.abs(F.col("_cume") - F.lit(q) * F.col("_n")), F.col("v"))).cast("double").alias(n)
        for q, n in zip(quantiles, names)
    ]
    return ranked.groupBy("perimetre", "month").agg(*picks, F.first("_n").alias("readings"))


def co2_by_local_hour(state: DataFrame, series: DataFrame) -> DataFrame:
    """CO2 rate by hour of the area's local clock: when demand is served with the least carbon.

    One row per (area, local hour) with readings carrying a rate: readings,
    mean, minimum and maximum of ``taux_co2``.
    """
    rate = F.col("taux_co2")
    rows = with_area(state.where(rate.isNotNull()), series)
    hour = F.hour(timeops.local_wall_time(F.col("event_time"), F.col("_zone"))).alias("local_hour")
    return rows.groupBy("perimetre", hour).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(rate).alias("avg_co2"),
        F.min(rate).alias("min_co2"),
        F.max(rate).alias("max_co2"),
    )
