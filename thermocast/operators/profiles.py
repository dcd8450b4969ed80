"""Profiles of the observations and of the rating matrices they make.

Each profile is one declarative aggregate: Spark computes partial
aggregates on every partition and shuffles only those, so hot keys (a
busy item or a common temperature bin) are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.encoding import SINGLE_SCHEMES, context_id, entity_id, floor_bin
from thermocast.functions.temperature import usable_temperature
from thermocast.operators.joins import (
    KEY_TABLE_MAX_ROWS,
    STATION_DAYS_MAX_ROWS,
    broadcast_if_small,
)
from thermocast.operators.observations import ratings
from thermocast.operators.weather import usable_weather


def _scheme_rows(obs: DataFrame, schemes=SINGLE_SCHEMES, extra=()) -> DataFrame:
    """One row per (observation, scheme): ``scheme, entity_id, context_id, units, ...``.

    Built with a single ``explode`` over a small array literal, so all
    schemes are profiled in one scan.
    """
    per_scheme = F.array(*[
        F.struct(F.lit(s).alias("scheme"), context_id(s).alias("context_id")) for s in schemes
    ])
    return obs.select(
        entity_id().alias("entity_id"), "units", *extra,
        F.explode(per_scheme).alias("_s"),
    ).select("_s.scheme", "entity_id", "_s.context_id", "units", *extra)


def ratings_profile(obs: DataFrame) -> DataFrame:
    """Per scheme: ratings, zero ratings and ratings with a negative context id."""
    negs = [F.count_if(context_id(s) < 0).alias(s) for s in SINGLE_SCHEMES]
    agg = obs.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("units") == 0).alias("n_zero"),
        *negs,
    )
    stacked = ", ".join(f"'{s}', `{s}`" for s in SINGLE_SCHEMES)
    return agg.select(
        F.col("n").cast("bigint").alias("n"),
        F.col("n_zero").cast("bigint").alias("n_zero"),
        F.expr(f"stack({len(SINGLE_SCHEMES)}, {stacked}) as (scheme, n_negative_context)"),
    ).select(
        "scheme", "n", "n_zero", F.col("n_negative_context").cast("bigint").alias("n_negative_context")
    )


def context_sparsity(obs: DataFrame) -> DataFrame:
    """Size and density of the entity-by-context matrix under each scheme.

    Cells are counted first (one partial aggregate over all schemes), then
    distinct entities and contexts are counted from the cells, which are far
    fewer than the ratings.
    """
    cells = _scheme_rows(obs).groupBy("scheme", "entity_id", "context_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_scheme = cells.groupBy("scheme").agg(
        F.sum("n").cast("bigint").alias("n_ratings"),
        F.countDistinct("entity_id").cast("bigint").alias("n_entities"),
        F.countDistinct("context_id").cast("bigint").alias("n_contexts"),
        F.count(F.lit(1)).cast("bigint").alias("n_cells"),
        F.max("n").cast("bigint").alias("max_cell"),
    )
    return per_scheme.select(
        "scheme", "n_ratings", "n_entities", "n_contexts", "n_cells",
        (F.col("n_cells") / (F.col("n_entities") * F.col("n_contexts"))).cast("double").alias("density"),
        "max_cell",
    )


def context_collision_check(obs: DataFrame) -> DataFrame:
    """Crossed context ids that stand for two or more (bin, week, weekend) combinations."""
    t, w, e = F.col("tavg"), F.col("week"), F.col("weekend")
    sources = F.array(
        F.struct(F.lit("temp3_week").alias("scheme"),
                 context_id("temp3_week").alias("context_id"),
                 F.struct(floor_bin(t, 3).alias("bin"), w.alias("week"),
                          F.lit(None).cast("int").alias("weekend")).alias("source")),
        F.struct(F.lit("temp4_week_weekend").alias("scheme"),
                 context_id("temp4_week_weekend").alias("context_id"),
                 F.struct(floor_bin(t, 4).alias("bin"), w.alias("week"),
                          e.alias("weekend")).alias("source")),
    )
    rows = obs.select(F.explode(sources).alias("_s")).select("_s.*")
    per_source = rows.groupBy("scheme", "context_id", "source").agg(F.count(F.lit(1)).alias("n"))
    per_ctx = per_source.groupBy("scheme", "context_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sources"),
        F.sum("n").cast("bigint").alias("n_ratings"),
    )
    return per_ctx.where(F.col("n_sources") >= 2)


def temperature_demand_curve(obs: DataFrame, width: int = 7) -> DataFrame:
    """Per item and temperature bin: observations, mean units, zero share, bin start."""
    b = floor_bin("tavg", width)
    return obs.select("item_nbr", b.alias("bin"), "units").groupBy("item_nbr", "bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
        F.avg("units").cast("double").alias("mean_units"),
        F.avg((F.col("units") == 0).cast("double")).alias("zero_share"),
    ).select(
        "item_nbr", "bin", (F.col("bin") * F.lit(width)).cast("int").alias("bin_low"),
        "n_obs", "mean_units", "zero_share",
    )


def item_temperature_correlation(obs: DataFrame) -> DataFrame:
    """Per item: Pearson correlation of units with temperature and the least-squares slope.

    Both are null for fewer than two observations or a zero variance.
    """
    u = F.col("units").cast("double")
    t = F.col("tavg").cast("double")
    agg = obs.groupBy("item_nbr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
        F.covar_pop(u, t).alias("cov"),
        F.var_pop(u).alias("var_u"),
        F.var_pop(t).alias("var_t"),
    )
    ok = (F.col("n_obs") >= 2) & (F.col("var_u") > 0) & (F.col("var_t") > 0)
    corr = F.col("cov") / F.sqrt(F.col("var_u") * F.col("var_t"))
    return agg.select(
        "item_nbr", "n_obs",
        F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"),
        F.when(ok, F.col("cov") / F.col("var_t")).alias("slope"),
    )


def weekend_uplift_by_item(obs: DataFrame) -> DataFrame:
    """Per item: mean units on weekend days against weekdays, and their ratio."""
    wk = F.col("weekend") == 1
    agg = obs.groupBy("item_nbr").agg(
        F.count_if(wk).cast("bigint").alias("n_weekend"),
        F.count_if(~wk).cast("bigint").alias("n_weekday"),
        F.avg(F.when(wk, F.col("units"))).cast("double").alias("mean_weekend"),
        F.avg(F.when(~wk, F.col("units"))).cast("double").alias("mean_weekday"),
    )
    return agg.select(
        "*",
        F.when(F.col("mean_weekday") != 0, F.col("mean_weekend") / F.col("mean_weekday"))
        .cast("double").alias("uplift"),
    )


def approx_units_quantiles_by_bin(obs: DataFrame, width: int = 7,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of units per temperature bin.

    ``percentile_approx`` keeps a mergeable quantile sketch per bin, so a
    bin holding a third of all rows costs no more than any other; the rank
    error is at most ``n / accuracy``.
    """
    b = floor_bin("tavg", width)
    q = F.percentile_approx("units", [0.5, 0.9], accuracy)
    agg = obs.select(b.alias("bin"), "units").groupBy("bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"), q.alias("q")
    )
    return agg.select(
        "bin", "n_obs",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
    )


def approx_distinct_entities_by_context(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct store-items per context of the temp7, week and temp3_week schemes.

    HyperLogLog++ sketches merge map-side; the estimate is capped by the
    exact observation count, which it can never exceed.
    """
    rows = _scheme_rows(obs, ("temp7", "week", "temp3_week"))
    agg = rows.groupBy("scheme", "context_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_obs"),
        F.approx_count_distinct("entity_id", rsd).alias("approx"),
    )
    return agg.select(
        "scheme", "context_id", "n_obs",
        F.least(F.col("approx").cast("bigint"), F.col("n_obs")).alias("approx_entities"),
    )


def preview_ratings(obs: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` 7-degree ratings by date, store, item and units, ranked 1..n.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its own best ``n`` and only those reach the final merge.
    """
    order = ["date", "store_nbr", "item_nbr", "units"]
    top = ratings(obs, "temp7").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "date", "entity_id", "context_id", "units",
    )


def station_weather_coverage(weather_raw: DataFrame, store_station: DataFrame,
                             start: str = "2012-01-01", end: str = "2013-06-30") -> DataFrame:
    """Per mapped station: days of the period with a usable temperature, only missing ones, or no row."""
    n_days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + F.lit(1)
    stations = store_station.groupBy("station_nbr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_stores")
    )
    in_period = weather_raw.where(
        (F.col("date") >= F.lit(start).cast("date")) & (F.col("date") <= F.lit(end).cast("date"))
    ).select("station_nbr", "date", usable_temperature("tavg").isNotNull().alias("usable"))
    per_day = in_period.groupBy("station_nbr", "date").agg(F.max("usable").alias("usable"))
    per_station = per_day.groupBy("station_nbr").agg(
        F.count_if(F.col("usable")).alias("days_usable"),
        F.count_if(~F.col("usable")).alias("days_missing_only"),
    )
    joined = stations.join(per_station, "station_nbr", "left")
    usable = F.coalesce(F.col("days_usable"), F.lit(0)).cast("bigint")
    missing = F.coalesce(F.col("days_missing_only"), F.lit(0)).cast("bigint")
    return joined.select(
        "station_nbr", "n_stores",
        usable.alias("days_usable"),
        missing.alias("days_missing_only"),
        (n_days - usable - missing).cast("bigint").alias("days_absent"),
    )


def store_join_coverage(sales: DataFrame, store_station: DataFrame,
                        weather_raw: DataFrame) -> DataFrame:
    """Per store: sales rows that reach the model, and those lost and why.

    A row is matched when its station has a usable temperature that day
    (it then yields at least one observation), else ``no_station`` when the
    store has no station, else ``no_temperature``. Null units are counted
    apart.
    """
    key = broadcast_if_small(store_station.select("store_nbr", "station_nbr"), KEY_TABLE_MAX_ROWS)
    usable_days = broadcast_if_small(
        usable_weather(weather_raw).select("station_nbr", "date").distinct()
        .withColumn("_usable", F.lit(True)),
        STATION_DAYS_MAX_ROWS,
    )
    s = sales.select("store_nbr", "date", "units").join(key, "store_nbr", "left")
    s = s.join(usable_days, ["station_nbr", "date"], "left")
    has_units = F.col("units").isNotNull()
    matched = has_units & F.col("_usable").isNotNull()
    no_station = has_units & F.col("station_nbr").isNull()
    no_temp = has_units & F.col("station_nbr").isNotNull() & F.col("_usable").isNull()
    return s.groupBy("store_nbr").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(matched).cast("bigint").alias("n_matched"),
        F.count_if(no_station).cast("bigint").alias("n_no_station"),
        F.count_if(no_temp).cast("bigint").alias("n_no_temperature"),
        F.count_if(~has_units).cast("bigint").alias("n_null_units"),
    )


def station_temperature_gaps(weather_raw: DataFrame, store_station: DataFrame,
                             start: str = "2012-01-01", end: str = "2013-06-30") -> DataFrame:
    """Runs of consecutive period days without a usable temperature, per mapped station.

    A day lacks a temperature when the station sent no row or only missing
    values. Usable days are found per (station, day) by one aggregate; the
    gaps between consecutive usable days come from a ``lag`` window
    partitioned by station (one partition holds at most the days of the
    period). The period's start and end bound the first and last gap.
    Returns ``station_nbr, gap_start, gap_end, n_days``.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    stations = store_station.select("station_nbr").distinct()
    usable = weather_raw.where((F.col("date") >= lo) & (F.col("date") <= hi)).select(
        "station_nbr", "date", usable_temperature("tavg").alias("t")
    ).where(F.col("t").isNotNull()).select("station_nbr", "date").distinct()
    usable = usable.join(stations, "station_nbr", "left_semi")
    # sentinels one day outside the period close the first and last gap
    edges = stations.select("station_nbr", F.explode(F.array(F.date_sub(lo, 1), F.date_add(hi, 1)))
                           .alias("date"))
    days = usable.unionByName(edges)
    w = Window.partitionBy("station_nbr").orderBy("date")
    prev = F.lag("date").over(w)
    gaps = days.select("station_nbr", prev.alias("prev"), "date").where(
        F.col("prev").isNotNull() & (F.datediff("date", "prev") > 1))
    return gaps.select(
        "station_nbr",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "prev") - 1).cast("bigint").alias("n_days"),
    )


def item_demand_change_by_bin(obs: DataFrame, width: int = 7) -> DataFrame:
    """Per item and temperature bin: mean units and the change from the next colder bin.

    The demand curve is aggregated first (one row per item and bin), so the
    ``lag`` window only orders an item's few bins. ``change`` compares
    adjacent observed bins and is null for an item's coldest bin;
    ``bins_apart`` says how far the previous observed bin lies.
    """
    curve = temperature_demand_curve(obs, width).select("item_nbr", "bin", "n_obs", "mean_units")
    w = Window.partitionBy("item_nbr").orderBy("bin")
    prev_mean, prev_bin = F.lag("mean_units").over(w), F.lag("bin").over(w)
    return curve.select(
        "item_nbr", "bin", "n_obs", "mean_units",
        (F.col("mean_units") - prev_mean).alias("change"),
        (F.col("bin") - prev_bin).cast("int").alias("bins_apart"),
    )
