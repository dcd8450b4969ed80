"""SQL statements of what the batch jobs return, where SQL can state it exactly.

Each constant is a DuckDB query over views named after the input tables
(``unit_sales``, ``weather_obs``, ``store_station_map``,
``cell_forecasts``) and returns what the job of the same name returns.
The tests run both and compare. Model fits have no SQL counterpart.
"""

from __future__ import annotations

# Usable temperatures: null or exactly 'M' is missing, any other
# non-integer text raises.
_WX = """
wx AS (
  SELECT station_nbr, date, loaded_at,
         CASE WHEN tavg IS NULL OR tavg = 'M' THEN NULL
              WHEN regexp_full_match(tavg, '-?[0-9]+') THEN CAST(tavg AS INTEGER)
              ELSE error('tavg is not an integer: ' || tavg) END AS tavg
  FROM weather_obs
)"""

# Observations: sales with units joined to same-day usable station temperature.
_OBS = _WX + """,
obs AS (
  SELECT s.date, s.store_nbr, s.item_nbr, s.units, m.station_nbr, w.tavg,
         CAST(floor(dayofyear(s.date) / 7) AS INTEGER) AS week,
         CASE WHEN isodow(s.date) >= 6 THEN 1 ELSE 0 END AS weekend
  FROM unit_sales s
  JOIN store_station_map m ON s.store_nbr = m.store_nbr
  JOIN wx w ON w.station_nbr = m.station_nbr AND w.date = s.date
  WHERE s.units IS NOT NULL AND w.tavg IS NOT NULL
)"""

# Observations with entity id, every scheme's context, and the holdout bucket.
_RATED = _OBS + """,
rated AS (
  SELECT *,
         CAST(store_nbr * 1000 + item_nbr AS BIGINT) AS entity_id,
         CAST(floor(tavg / 7) AS INTEGER) AS c_temp7,
         week AS c_week,
         CAST(floor(tavg / 3) + 100 * week AS INTEGER) AS c_temp3_week,
         CAST(floor(tavg / 4) + 1000 * week + 100 * weekend AS INTEGER) AS c_temp4_week_weekend,
         CAST(floor(tavg / 5) AS INTEGER) AS c_shift5_0,
         CAST(floor((tavg + 3) / 5) AS INTEGER) AS c_shift5_p3,
         CAST(floor((tavg - 3) / 5) AS INTEGER) AS c_shift5_m3,
         CAST(CAST('0x' || substr(md5('0|' || CAST(store_nbr AS VARCHAR) || '|'
              || CAST(item_nbr AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d')), 1, 8)
              AS BIGINT) % 10 AS INTEGER) AS bucket
  FROM obs
),
tests AS (SELECT * FROM rated WHERE bucket >= 8),
train AS (SELECT * FROM rated WHERE bucket < 8)"""

# Outside predictions, one per cell, and the test ratings once per model scheme.
_SCORED = _RATED + """,
preds AS (
  SELECT model, entity_id, context_id,
         CASE WHEN max(prediction) > -1 THEN max(prediction)
              ELSE error('prediction <= -1') END AS prediction
  FROM cell_forecasts WHERE prediction IS NOT NULL
  GROUP BY model, entity_id, context_id
),
per_model AS (
  SELECT t.entity_id, t.item_nbr, t.units, t.tavg, m.model,
         CASE m.model WHEN 'temp7' THEN c_temp7 WHEN 'week' THEN c_week
              WHEN 'temp3_week' THEN c_temp3_week
              WHEN 'temp4_week_weekend' THEN c_temp4_week_weekend
              WHEN 'shift5_0' THEN c_shift5_0 WHEN 'shift5_p3' THEN c_shift5_p3
              WHEN 'shift5_m3' THEN c_shift5_m3 END AS context_id
  FROM tests t
  CROSS JOIN (SELECT DISTINCT model FROM cell_forecasts) m
),
scored AS (
  SELECT p.*, f.prediction
  FROM per_model p LEFT JOIN preds f
    ON f.model = p.model AND f.entity_id = p.entity_id AND f.context_id = p.context_id
)"""

_METRICS = """
  CAST(count(*) AS BIGINT) AS n_test,
  CAST(count(prediction) AS BIGINT) AS n_scored,
  avg(abs(units - prediction)) AS mae,
  sqrt(avg((units - prediction) * (units - prediction))) AS rmse,
  sqrt(avg((ln(1 + prediction) - ln(1 + units)) * (ln(1 + prediction) - ln(1 + units)))) AS rmsle"""

_WEATHER_COLS = (
    "station_nbr, date, tmax, tmin, tavg, depart, dewpoint, wetbulb, heat, cool, sunrise, "
    "sunset, codesum, snowfall, preciptotal, stnpressure, sealevel, resultspeed, resultdir, "
    "avgspeed, loaded_at"
)

DROP_MISSING_TEMPERATURE_SQL = f"""
SELECT station_nbr, date, tmax, tmin,
       CASE WHEN regexp_full_match(tavg, '-?[0-9]+') THEN tavg
            ELSE error('tavg is not an integer: ' || tavg) END AS tavg,
       depart, dewpoint, wetbulb, heat, cool, sunrise, sunset, codesum, snowfall,
       preciptotal, stnpressure, sealevel, resultspeed, resultdir, avgspeed, loaded_at
FROM weather_obs WHERE tavg IS NOT NULL AND tavg <> 'M'
"""

LATEST_SALES_SQL = """
SELECT date, store_nbr, item_nbr, units, loaded_at FROM unit_sales
QUALIFY row_number() OVER (PARTITION BY date, store_nbr, item_nbr ORDER BY loaded_at DESC) = 1
"""

LATEST_WEATHER_SQL = f"""
SELECT {_WEATHER_COLS} FROM weather_obs
QUALIFY row_number() OVER (PARTITION BY station_nbr, date ORDER BY loaded_at DESC) = 1
"""

STORE_WEATHER_SQL = "WITH " + _WX + """
SELECT m.store_nbr, w.date,
       CAST(floor(dayofyear(w.date) / 7) AS INTEGER) AS week,
       CASE WHEN isodow(w.date) >= 6 THEN 1 ELSE 0 END AS weekend,
       w.tavg
FROM wx w JOIN store_station_map m ON m.station_nbr = w.station_nbr
WHERE w.tavg IS NOT NULL
"""

SALES_WITH_WEATHER_SQL = "WITH " + _OBS + """
SELECT date, store_nbr, item_nbr, units, station_nbr, tavg, week, weekend FROM obs
"""


def _ratings_sql(ctx: str) -> str:
    return "WITH " + _RATED + f"""
SELECT date, store_nbr, item_nbr, tavg, entity_id, {ctx} AS context_id, units FROM rated
"""


RATINGS_TEMP7_SQL = _ratings_sql("c_temp7")
RATINGS_WEEK_SQL = _ratings_sql("c_week")
RATINGS_TEMP3_WEEK_SQL = _ratings_sql("c_temp3_week")
RATINGS_TEMP4_WEEK_WEEKEND_SQL = _ratings_sql("c_temp4_week_weekend")

RATINGS_SHIFTED5_SQL = "WITH " + _RATED + """
SELECT date, store_nbr, item_nbr, tavg, entity_id, c_shift5_0 AS ctx_0, c_shift5_p3 AS ctx_p3,
       c_shift5_m3 AS ctx_m3, units FROM rated
"""

HOLDOUT_SPLIT_SQL = "WITH " + _RATED + """
SELECT store_nbr, item_nbr, date, CAST(count(*) AS BIGINT) AS n_obs, any_value(bucket) AS bucket,
       any_value(bucket) >= 8 AS is_test
FROM rated GROUP BY store_nbr, item_nbr, date
"""

SCORING_PAIRS_SQL = "WITH " + _RATED + """
SELECT entity_id, c_temp7 AS context_id FROM tests
"""

ZERO_SALES_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE units = 0) AS BIGINT) AS n_zero FROM unit_sales
"""

TEMPERATURE_RANGE_SQL = "WITH " + _WX + """
SELECT min(tavg) AS min_tavg, max(tavg) AS max_tavg, CAST(count(tavg) AS BIGINT) AS n_usable
FROM wx
"""

MISSING_TEMPERATURE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE tavg IS NULL OR tavg = 'M') AS BIGINT) AS n_missing,
       CASE WHEN count(*) > 0
            THEN count(*) FILTER (WHERE tavg IS NULL OR tavg = 'M') / count(*) END AS share
FROM weather_obs WHERE date < DATE '2013-04-01'
"""

RATINGS_PROFILE_SQL = "WITH " + _RATED + """
SELECT scheme, n, n_zero, n_negative_context FROM (
  SELECT 'temp7' AS scheme, count(*) FILTER (WHERE c_temp7 < 0) AS n_negative_context, 1 AS o FROM rated
  UNION ALL SELECT 'week', count(*) FILTER (WHERE c_week < 0), 2 FROM rated
  UNION ALL SELECT 'temp3_week', count(*) FILTER (WHERE c_temp3_week < 0), 3 FROM rated
  UNION ALL SELECT 'temp4_week_weekend', count(*) FILTER (WHERE c_temp4_week_weekend < 0), 4 FROM rated
) p CROSS JOIN (SELECT CAST(count(*) AS BIGINT) AS n,
                       CAST(count(*) FILTER (WHERE units = 0) AS BIGINT) AS n_zero FROM rated) t
"""

PREVIEW_RATINGS_SQL = "WITH " + _RATED + """
SELECT CAST(row_number() OVER (ORDER BY date, store_nbr, item_nbr, units) AS INTEGER) AS rank,
       date, entity_id, c_temp7 AS context_id, units
FROM rated ORDER BY date, store_nbr, item_nbr, units LIMIT 3
"""

STATION_WEATHER_COVERAGE_SQL = "WITH " + _WX + """,
st AS (SELECT station_nbr, CAST(count(*) AS BIGINT) AS n_stores FROM store_station_map GROUP BY 1),
days AS (
  SELECT station_nbr, date, bool_or(tavg IS NOT NULL) AS usable FROM wx
  WHERE date BETWEEN DATE '2012-01-01' AND DATE '2013-06-30' GROUP BY 1, 2
),
per AS (
  SELECT station_nbr, count(*) FILTER (WHERE usable) AS u, count(*) FILTER (WHERE NOT usable) AS m
  FROM days GROUP BY 1
)
SELECT st.station_nbr, st.n_stores,
       CAST(coalesce(u, 0) AS BIGINT) AS days_usable,
       CAST(coalesce(m, 0) AS BIGINT) AS days_missing_only,
       CAST(547 - coalesce(u, 0) - coalesce(m, 0) AS BIGINT) AS days_absent
FROM st LEFT JOIN per ON per.station_nbr = st.station_nbr
"""

STORE_JOIN_COVERAGE_SQL = "WITH " + _WX + """,
ud AS (SELECT DISTINCT station_nbr, date FROM wx WHERE tavg IS NOT NULL),
s AS (
  SELECT s.store_nbr, s.units, m.station_nbr, ud.date IS NOT NULL AS usable
  FROM unit_sales s
  LEFT JOIN store_station_map m ON m.store_nbr = s.store_nbr
  LEFT JOIN ud ON ud.station_nbr = m.station_nbr AND ud.date = s.date
)
SELECT store_nbr, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE units IS NOT NULL AND usable) AS BIGINT) AS n_matched,
       CAST(count(*) FILTER (WHERE units IS NOT NULL AND station_nbr IS NULL) AS BIGINT) AS n_no_station,
       CAST(count(*) FILTER (WHERE units IS NOT NULL AND station_nbr IS NOT NULL AND NOT usable)
            AS BIGINT) AS n_no_temperature,
       CAST(count(*) FILTER (WHERE units IS NULL) AS BIGINT) AS n_null_units
FROM s GROUP BY store_nbr
"""

CONTEXT_SPARSITY_SQL = "WITH " + _RATED + """,
long AS (
  SELECT 'temp7' AS scheme, entity_id, c_temp7 AS ctx FROM rated
  UNION ALL SELECT 'week', entity_id, c_week FROM rated
  UNION ALL SELECT 'temp3_week', entity_id, c_temp3_week FROM rated
  UNION ALL SELECT 'temp4_week_weekend', entity_id, c_temp4_week_weekend FROM rated
),
cells AS (SELECT scheme, entity_id, ctx, count(*) AS n FROM long GROUP BY 1, 2, 3)
SELECT scheme, CAST(sum(n) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT entity_id) AS BIGINT) AS n_entities,
       CAST(count(DISTINCT ctx) AS BIGINT) AS n_contexts,
       CAST(count(*) AS BIGINT) AS n_cells,
       count(*) / (count(DISTINCT entity_id) * count(DISTINCT ctx)) AS density,
       CAST(max(n) AS BIGINT) AS max_cell
FROM cells GROUP BY scheme
"""

CONTEXT_COLLISION_CHECK_SQL = "WITH " + _RATED + """,
src AS (
  SELECT 'temp3_week' AS scheme, c_temp3_week AS context_id,
         CAST(floor(tavg / 3) AS INTEGER) AS b, week, NULL::INTEGER AS weekend FROM rated
  UNION ALL
  SELECT 'temp4_week_weekend', c_temp4_week_weekend, CAST(floor(tavg / 4) AS INTEGER), week, weekend
  FROM rated
)
SELECT scheme, context_id,
       CAST(count(DISTINCT (b, week, weekend)) AS BIGINT) AS n_sources,
       CAST(count(*) AS BIGINT) AS n_ratings
FROM src GROUP BY scheme, context_id HAVING count(DISTINCT (b, week, weekend)) >= 2
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT CAST(date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT store_nbr) AS BIGINT) AS n_stores
FROM unit_sales GROUP BY 1
"""

SALES_KEY_PROFILE_SQL = """
WITH k AS (
  SELECT date, store_nbr, item_nbr,
         count(DISTINCT loaded_at) AS n_loads,
         count(DISTINCT coalesce(CAST(units AS VARCHAR), '<null>')) AS n_units
  FROM unit_sales GROUP BY 1, 2, 3
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM unit_sales) AS n_rows,
       CAST(count(*) AS BIGINT) AS n_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM unit_sales)
         - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM unit_sales)) AS n_exact_repeats,
       CAST(count(*) FILTER (WHERE n_loads >= 2) AS BIGINT) AS n_restated_keys,
       CAST(count(*) FILTER (WHERE n_units >= 2) AS BIGINT) AS n_changed_keys
FROM k
"""

TEMPERATURE_DEMAND_CURVE_SQL = "WITH " + _RATED + """
SELECT item_nbr, c_temp7 AS bin, CAST(7 * c_temp7 AS INTEGER) AS bin_low,
       CAST(count(*) AS BIGINT) AS n_obs, avg(units) AS mean_units,
       avg(CASE WHEN units = 0 THEN 1.0 ELSE 0.0 END) AS zero_share
FROM rated GROUP BY item_nbr, c_temp7
"""

ITEM_TEMPERATURE_CORRELATION_SQL = "WITH " + _OBS + """,
a AS (
  SELECT item_nbr, count(*) AS n, covar_pop(units, tavg) AS c,
         var_pop(units) AS vu, var_pop(tavg) AS vt
  FROM obs GROUP BY item_nbr
)
SELECT item_nbr, CAST(n AS BIGINT) AS n_obs,
       CASE WHEN n >= 2 AND vu > 0 AND vt > 0 THEN greatest(-1.0, least(1.0, c / sqrt(vu * vt))) END
         AS corr,
       CASE WHEN n >= 2 AND vu > 0 AND vt > 0 THEN c / vt END AS slope
FROM a
"""

WEEKEND_UPLIFT_BY_ITEM_SQL = "WITH " + _OBS + """,
a AS (
  SELECT item_nbr,
         CAST(count(*) FILTER (WHERE weekend = 1) AS BIGINT) AS n_weekend,
         CAST(count(*) FILTER (WHERE weekend = 0) AS BIGINT) AS n_weekday,
         avg(units) FILTER (WHERE weekend = 1) AS mean_weekend,
         avg(units) FILTER (WHERE weekend = 0) AS mean_weekday
  FROM obs GROUP BY item_nbr
)
SELECT *, CASE WHEN mean_weekday <> 0 THEN mean_weekend / mean_weekday END AS uplift FROM a
"""

FORECAST_METRICS_SQL = "WITH " + _SCORED + f"""
SELECT model, {_METRICS} FROM scored GROUP BY model
"""

FORECAST_METRICS_PAIR_JOIN_SQL = "WITH " + _SCORED + """,
cells AS (
  SELECT model, entity_id, context_id, count(*) AS n_rows, count(prediction) AS k,
         sum(abs(units - prediction)) AS s_abs,
         sum((units - prediction) * (units - prediction)) AS s_sq,
         sum((ln(1 + prediction) - ln(1 + units)) * (ln(1 + prediction) - ln(1 + units))) AS s_log
  FROM scored GROUP BY 1, 2, 3
)
SELECT model, CAST(sum(n_rows) AS BIGINT) AS n_test, CAST(sum(k) AS BIGINT) AS n_scored,
       sum(k * s_abs) / sum(k * k) FILTER (WHERE k > 0) AS mae,
       sqrt(sum(k * s_sq) / sum(k * k) FILTER (WHERE k > 0)) AS rmse,
       sqrt(sum(k * s_log) / sum(k * k) FILTER (WHERE k > 0)) AS rmsle
FROM cells GROUP BY model
"""

FORECAST_ERRORS_BY_ITEM_SQL = "WITH " + _SCORED + """
SELECT model, item_nbr, CAST(count(*) AS BIGINT) AS n_test,
       CAST(count(prediction) AS BIGINT) AS n_scored,
       avg(abs(units - prediction)) AS mae,
       sqrt(avg((units - prediction) * (units - prediction))) AS rmse
FROM scored GROUP BY model, item_nbr
"""

MATCH_PREDICTIONS_SQL = "WITH " + _SCORED + """,
t AS (SELECT entity_id, context_id, units, prediction FROM scored
      WHERE model = 'temp7' AND prediction IS NOT NULL)
SELECT a.entity_id, a.context_id, CAST(a.units AS DOUBLE) AS units, b.prediction
FROM t a JOIN t b ON a.entity_id = b.entity_id AND a.context_id = b.context_id
"""

ERROR_TERMS_SQL = "WITH " + _SCORED + """
SELECT entity_id, context_id, units, prediction,
       abs(units - prediction) AS abs_err,
       (units - prediction) * (units - prediction) AS sq_err,
       ln(1 + prediction) - ln(1 + units) AS log_err
FROM scored WHERE model = 'temp7' AND prediction IS NOT NULL
"""

ALIGN_MEMBER_PREDICTIONS_SQL = "WITH " + _SCORED + """,
pairs AS (SELECT DISTINCT entity_id, tavg FROM tests)
SELECT p.entity_id, p.tavg, a.prediction AS p_0, b.prediction AS p_p3, c.prediction AS p_m3
FROM pairs p
JOIN preds a ON a.model = 'shift5_0' AND a.entity_id = p.entity_id
            AND a.context_id = CAST(floor(p.tavg / 5) AS INTEGER)
JOIN preds b ON b.model = 'shift5_p3' AND b.entity_id = p.entity_id
            AND b.context_id = CAST(floor((p.tavg + 3) / 5) AS INTEGER)
JOIN preds c ON c.model = 'shift5_m3' AND c.entity_id = p.entity_id
            AND c.context_id = CAST(floor((p.tavg - 3) / 5) AS INTEGER)
"""

ENSEMBLE_FORECAST_METRICS_SQL = ALIGN_MEMBER_PREDICTIONS_SQL.replace(
    "\nSELECT p.entity_id", ",\naligned AS (\nSELECT p.entity_id", 1
) + f"""),
sc AS (
  SELECT t.units, (a.p_0 + a.p_p3 + a.p_m3) / 3.0 AS prediction
  FROM tests t LEFT JOIN aligned a ON a.entity_id = t.entity_id AND a.tavg = t.tavg
)
SELECT {_METRICS} FROM sc
"""

BASELINE_GLOBAL_MEAN_SQL = "WITH " + _RATED + f""",
sc AS (SELECT t.units, (SELECT avg(units) FROM train) AS prediction FROM tests t)
SELECT {_METRICS} FROM sc
"""

BASELINE_ENTITY_MEAN_SQL = "WITH " + _RATED + f""",
m AS (SELECT entity_id, avg(units) AS prediction FROM train GROUP BY 1),
sc AS (SELECT t.units, m.prediction FROM tests t LEFT JOIN m ON m.entity_id = t.entity_id)
SELECT {_METRICS} FROM sc
"""

BASELINE_CELL_MEAN_SQL = "WITH " + _RATED + f""",
m AS (SELECT entity_id, c_temp7, avg(units) AS prediction FROM train GROUP BY 1, 2),
sc AS (SELECT t.units, m.prediction FROM tests t
       LEFT JOIN m ON m.entity_id = t.entity_id AND m.c_temp7 = t.c_temp7)
SELECT {_METRICS} FROM sc
"""

QUARANTINE_SALES_ROWS_SQL = """
SELECT s.date, s.store_nbr, s.item_nbr, s.units, s.loaded_at,
       CASE WHEN s.units IS NULL THEN 'null_units'
            WHEN s.units < 0 THEN 'negative_units'
            WHEN s.item_nbr < 0 OR s.item_nbr > 999 THEN 'item_out_of_range'
            WHEN m.store_nbr IS NULL THEN 'unmapped_store' END AS reason
FROM unit_sales s LEFT JOIN (SELECT DISTINCT store_nbr FROM store_station_map) m
  ON m.store_nbr = s.store_nbr
"""

QUARANTINE_WEATHER_ROWS_SQL = f"""
SELECT {_WEATHER_COLS},
       CASE WHEN tavg IS NULL OR tavg = 'M' THEN 'missing_tavg'
            WHEN NOT regexp_full_match(tavg, '-?[0-9]+') THEN 'bad_tavg' END AS reason
FROM weather_obs
"""

PREPARE_SALES_FILE_SQL = """
SELECT store_nbr, CAST(year(date) - 2000 AS INTEGER) AS yy, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, item_nbr, units
FROM unit_sales
"""

PREPARE_WEATHER_FILE_SQL = "WITH " + _WX + """
SELECT station_nbr, CAST(year(date) - 2000 AS INTEGER) AS yy, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(floor(dayofyear(date) / 7) AS INTEGER) AS week,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS weekend, tavg
FROM wx WHERE tavg IS NOT NULL
"""

ROUNDTRIP_PREPARED_SALES_SQL = """
SELECT date, store_nbr, item_nbr, units FROM unit_sales
"""

ROUNDTRIP_PREPARED_WEATHER_SQL = "WITH " + _WX + """
SELECT station_nbr, date, CAST(floor(dayofyear(date) / 7) AS INTEGER) AS week,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS weekend, tavg
FROM wx WHERE tavg IS NOT NULL
"""

FORECAST_METRICS_BY_STORE_SQL = "WITH " + _SCORED.replace(
    "SELECT t.entity_id, t.item_nbr,", "SELECT t.entity_id, t.item_nbr, t.store_nbr,") + """
SELECT model, store_nbr, CAST(count(*) AS BIGINT) AS n_test,
       CAST(count(prediction) AS BIGINT) AS n_scored,
       avg(abs(units - prediction)) AS mae,
       sqrt(avg((units - prediction) * (units - prediction))) AS rmse
FROM scored GROUP BY model, store_nbr
"""

STATION_TEMPERATURE_GAPS_SQL = "WITH " + _WX + """,
st AS (SELECT DISTINCT station_nbr FROM store_station_map),
days AS (
  SELECT DISTINCT w.station_nbr, w.date FROM wx w JOIN st ON st.station_nbr = w.station_nbr
  WHERE w.tavg IS NOT NULL AND w.date BETWEEN DATE '2012-01-01' AND DATE '2013-06-30'
  UNION ALL SELECT station_nbr, DATE '2011-12-31' FROM st
  UNION ALL SELECT station_nbr, DATE '2013-07-01' FROM st
),
l AS (SELECT station_nbr, date, lag(date) OVER (PARTITION BY station_nbr ORDER BY date) AS prev FROM days)
SELECT station_nbr, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, date) - 1 AS BIGINT) AS n_days
FROM l WHERE prev IS NOT NULL AND date_diff('day', prev, date) > 1
"""

ITEM_DEMAND_CHANGE_BY_BIN_SQL = "WITH " + _RATED + """,
curve AS (SELECT item_nbr, c_temp7 AS bin, CAST(count(*) AS BIGINT) AS n_obs, avg(units) AS mean_units
          FROM rated GROUP BY 1, 2)
SELECT item_nbr, bin, n_obs, mean_units,
       mean_units - lag(mean_units) OVER (PARTITION BY item_nbr ORDER BY bin) AS change,
       CAST(bin - lag(bin) OVER (PARTITION BY item_nbr ORDER BY bin) AS INTEGER) AS bins_apart
FROM curve
"""

FORECAST_ERRORS_BY_TEMPERATURE_BIN_SQL = "WITH " + _SCORED + """
SELECT model, CAST(floor(tavg / 7) AS INTEGER) AS temp_bin,
       CAST(floor(tavg / 7) * 7 AS INTEGER) AS bin_low,
       CAST(count(*) AS BIGINT) AS n_test,
       CAST(count(prediction) AS BIGINT) AS n_scored,
       avg(abs(units - prediction)) AS mae,
       sqrt(avg((units - prediction) * (units - prediction))) AS rmse
FROM scored GROUP BY 1, 2, 3
"""

# The latest version of every sales row, and of every station-day.
_LATEST = """
sold AS (
  SELECT date, store_nbr, item_nbr, arg_max(struct_pack(u := units), loaded_at).u AS units
  FROM unit_sales GROUP BY ALL
),
reported AS (
  SELECT w.* FROM weather_obs w
  QUALIFY row_number() OVER (PARTITION BY station_nbr, date ORDER BY loaded_at DESC) = 1
)"""

OBSERVATION_HISTORY_SQL = "WITH" + _WX + """,
s AS (
  SELECT DISTINCT u.date, u.store_nbr, u.item_nbr, u.loaded_at, u.units, m.station_nbr
  FROM unit_sales u JOIN store_station_map m USING (store_nbr)
),
w AS (SELECT DISTINCT station_nbr, date, loaded_at, tavg FROM wx),
moments AS (
  SELECT date, store_nbr, item_nbr, station_nbr, loaded_at AS t FROM s
  UNION
  SELECT s.date, s.store_nbr, s.item_nbr, s.station_nbr, w.loaded_at FROM s JOIN w USING (station_nbr, date)
),
versions AS (
  SELECT m.date, m.store_nbr, m.item_nbr, t, s.units, w.tavg
  FROM moments m
  ASOF JOIN s ON m.date = s.date AND m.store_nbr = s.store_nbr AND m.item_nbr = s.item_nbr AND m.t >= s.loaded_at
  ASOF JOIN w ON m.date = w.date AND m.station_nbr = w.station_nbr AND m.t >= w.loaded_at
),
spans AS (
  SELECT date, store_nbr, item_nbr, t,
         lead(t) OVER (PARTITION BY date, store_nbr, item_nbr ORDER BY t) AS until, units, tavg
  FROM versions
)
SELECT * FROM spans WHERE units IS NOT NULL AND tavg IS NOT NULL"""

FILL_MISSING_TEMPERATURE_SQL = "WITH" + _LATEST + """,
known AS (
  SELECT station_nbr, date, CAST(nullif(tavg, 'M') AS INTEGER) AS own,
         (CAST(nullif(tmax, 'M') AS INTEGER) + CAST(nullif(tmin, 'M') AS INTEGER)) / 2 AS middle
  FROM reported
),
days AS (
  SELECT station_nbr, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM weather_obs GROUP BY station_nbr
),
filled AS (SELECT station_nbr, date, coalesce(own, middle) AS v FROM known WHERE coalesce(own, middle) IS NOT NULL)
SELECT d.station_nbr, d.date,
       coalesce(k.own, k.middle, a.v + (b.v - a.v) * (d.date - a.date) / (b.date - a.date)) AS tavg,
       CASE WHEN k.own IS NOT NULL THEN 'reported' WHEN k.middle IS NOT NULL THEN 'extremes'
            WHEN a.v IS NOT NULL AND b.v IS NOT NULL THEN 'neighbours' ELSE 'none' END AS source
FROM days d
LEFT JOIN known k ON k.station_nbr = d.station_nbr AND k.date = d.date
ASOF LEFT JOIN filled a ON a.station_nbr = d.station_nbr AND d.date >= a.date
ASOF LEFT JOIN filled b ON b.station_nbr = d.station_nbr AND d.date <= b.date"""

STORM_DEMAND_EFFECT_SQL = "WITH" + _LATEST + """,
storms AS (
  SELECT station_nbr, date FROM reported
  WHERE coalesce(try_cast(trim(preciptotal) AS DOUBLE), 0) >= 1 OR coalesce(try_cast(trim(snowfall) AS DOUBLE), 0) >= 2
),
rows_ AS (
  SELECT s.*, m.station_nbr, month(s.date) AS month
  FROM sold s JOIN store_station_map m USING (store_nbr) WHERE units IS NOT NULL
),
near AS (
  SELECT r.*, CAST(r.date - t.date AS INTEGER) AS k
  FROM rows_ r JOIN storms t ON t.station_nbr = r.station_nbr AND r.date - t.date BETWEEN -3 AND 3
),
usual AS (
  SELECT store_nbr, item_nbr, month, avg(units) AS u FROM rows_ r
  WHERE NOT EXISTS (SELECT 1 FROM storms t WHERE t.station_nbr = r.station_nbr AND r.date - t.date BETWEEN -3 AND 3)
  GROUP BY ALL
)
SELECT item_nbr, k, count(*), avg(units), avg(u), CASE WHEN avg(u) <> 0 THEN avg(units) / avg(u) END
FROM near JOIN usual USING (store_nbr, item_nbr, month) GROUP BY item_nbr, k"""

STOCKING_BACKTEST_SQL = "WITH" + _LATEST + """,
obs AS (
  SELECT s.*, CAST(floor(CAST(nullif(tavg, 'M') AS INTEGER) / 7) AS INTEGER) AS bin
  FROM sold s JOIN store_station_map m USING (store_nbr)
  JOIN reported r ON r.station_nbr = m.station_nbr AND r.date = s.date
  WHERE units IS NOT NULL AND nullif(tavg, 'M') IS NOT NULL
),
past AS (SELECT * FROM obs WHERE date < DATE '2013-04-01'),
temp AS (SELECT store_nbr, item_nbr, bin, quantile_disc(units, 0.9) AS t FROM past GROUP BY ALL),
flat AS (SELECT store_nbr, item_nbr, quantile_disc(units, 0.9) AS f FROM past GROUP BY ALL),
judged AS (
  SELECT o.item_nbr, o.units, t, CASE WHEN t IS NOT NULL THEN f END AS f
  FROM obs o LEFT JOIN temp USING (store_nbr, item_nbr, bin) LEFT JOIN flat USING (store_nbr, item_nbr)
  WHERE o.date >= DATE '2013-04-01'
)
SELECT item_nbr, count(*), count(t),
       coalesce(sum(greatest(units - t, 0)) FILTER (t IS NOT NULL), 0),
       coalesce(sum(greatest(t - units, 0)) FILTER (t IS NOT NULL), 0),
       coalesce(sum(greatest(units - f, 0)) FILTER (t IS NOT NULL), 0),
       coalesce(sum(greatest(f - units, 0)) FILTER (t IS NOT NULL), 0)
FROM judged GROUP BY item_nbr"""

# Current observations with their 7-degree bin; sales on days without a temperature have none.
_BINNED = _LATEST + """,
binned AS (
  SELECT s.*, CAST(floor(CAST(nullif(tavg, 'M') AS INTEGER) / 7) AS INTEGER) AS bin
  FROM sold s JOIN store_station_map m USING (store_nbr)
  LEFT JOIN reported r ON r.station_nbr = m.station_nbr AND r.date = s.date
  WHERE units IS NOT NULL
),
obs AS (SELECT * FROM binned WHERE bin IS NOT NULL),
cells AS (
  SELECT store_nbr, item_nbr, bin, avg(units) AS usual, count(*) FILTER (units = 0) / count(*) AS share
  FROM obs GROUP BY ALL
)"""

FIND_STOCKOUTS_SQL = "WITH" + _BINNED + """,
runs AS (
  SELECT *, count(*) FILTER (units <> 0) OVER (PARTITION BY store_nbr, item_nbr ORDER BY date) AS run FROM binned
)
SELECT store_nbr, item_nbr, min(date), max(date), count(*), product(share), sum(usual)
FROM runs JOIN cells USING (store_nbr, item_nbr, bin) WHERE units = 0
GROUP BY store_nbr, item_nbr, run HAVING product(share) < 0.001"""

WEATHER_ADJUSTED_GROWTH_SQL = "WITH" + _BINNED + """,
usual AS (SELECT * FROM obs JOIN cells USING (store_nbr, item_nbr, bin)),
months AS (
  SELECT n.store_nbr, CAST(date_trunc('month', n.date) AS DATE) AS month, count(*) AS n_pairs,
         sum(n.units) AS units_now, sum(b.units) AS units_before, sum(n.usual) AS usual_now, sum(b.usual) AS usual_before
  FROM usual n JOIN usual b ON b.store_nbr = n.store_nbr AND b.item_nbr = n.item_nbr AND b.date = n.date - 364
  GROUP BY 1, 2
)
SELECT store_nbr, month, n_pairs, units_now, units_before, units_now / nullif(units_before, 0),
       usual_now / nullif(usual_before, 0),
       units_now / nullif(units_before, 0) / nullif(usual_now / nullif(usual_before, 0), 0)
FROM months"""

FORECAST_NEW_STORES_SQL = "WITH" + _BINNED + """,
opened AS (
  SELECT store_nbr, min(date) AS opened FROM unit_sales GROUP BY store_nbr
  HAVING min(date) >= (SELECT min(date) FROM unit_sales) + 28
),
predicted AS (
  SELECT o.store_nbr, o.item_nbr, opened, o.units,
         (SELECT avg(p.units) FROM obs p WHERE p.item_nbr = o.item_nbr AND p.bin = o.bin AND p.date < opened) AS p
  FROM obs o JOIN opened USING (store_nbr) WHERE o.date < opened + 28
)
SELECT store_nbr, item_nbr, opened, count(*), count(p), coalesce(sum(units) FILTER (p IS NOT NULL), 0), coalesce(sum(p), 0)
FROM predicted GROUP BY store_nbr, item_nbr, opened"""

# Every store with every station, both of known position.
_DISTANCES = """
distances AS (
  SELECT s.store_nbr, t.station_nbr, 2 * 6371 * asin(sqrt(least(1,
           sin(radians(t.latitude - s.latitude) / 2) ** 2 + cos(radians(s.latitude)) * cos(radians(t.latitude))
           * sin(radians(t.longitude - s.longitude) / 2) ** 2))) AS km
  FROM store_sites s, station_sites t
  WHERE abs(s.latitude) <= 90 AND abs(s.longitude) <= 180 AND abs(t.latitude) <= 90 AND abs(t.longitude) <= 180
)"""

NEAREST_REPORTING_TEMPERATURE_SQL = "WITH" + _LATEST + "," + _DISTANCES + """,
pairs AS (
  SELECT store_nbr, r.date, d.station_nbr, km, CAST(tavg AS INTEGER) AS tavg,
         min(km) OVER (PARTITION BY store_nbr, r.date) AS least
  FROM distances d JOIN reported r ON r.station_nbr = d.station_nbr AND nullif(tavg, 'M') IS NOT NULL
)
SELECT store_nbr, date, station_nbr, km, tavg FROM pairs WHERE km < least + 0.001
QUALIFY row_number() OVER (PARTITION BY store_nbr, date ORDER BY station_nbr) = 1"""

REBUILD_STATION_KEY_SQL = "WITH" + _DISTANCES + """,
nearest AS (
  SELECT * FROM (SELECT *, min(km) OVER (PARTITION BY store_nbr) AS least FROM distances) WHERE km < least + 0.001
  QUALIFY row_number() OVER (PARTITION BY store_nbr ORDER BY station_nbr) = 1
)
SELECT s.store_nbr, n.station_nbr, n.km, m.station_nbr, d.km
FROM store_sites s LEFT JOIN nearest n ON n.store_nbr = s.store_nbr
LEFT JOIN store_station_map m ON m.store_nbr = s.store_nbr
LEFT JOIN distances d ON d.store_nbr = s.store_nbr AND d.station_nbr = m.station_nbr"""
