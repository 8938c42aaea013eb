"""Independent DuckDB reference queries for :mod:`farelane.plans.profiling`."""

from farelane.plans.building_sql import FULL_OBT

NUMERIC_FEATURES = "trip_distance, passenger_count, pickup_hour, day_of_week, month, year, is_weekend, is_rush_hour"
_NUMERIC_COLUMNS = f"total_amount, {NUMERIC_FEATURES}"
_CATEGORICAL_COLUMNS = "service_type, vendor_id, rate_code_desc, pu_borough, pu_zone"

ELIGIBLE_TRIPS = f"""
SELECT ['train', 'valid', 'test'][year - 2022] AS split, pickup_datetime, {_NUMERIC_COLUMNS}, {_CATEGORICAL_COLUMNS}
FROM (
    SELECT * REPLACE (CAST(is_weekend AS INTEGER) AS is_weekend, CAST(is_rush_hour AS INTEGER) AS is_rush_hour)
    FROM ({FULL_OBT})
)
WHERE year BETWEEN 2023 AND 2025 AND least(total_amount, trip_distance) > 0
  AND total_amount <= 500 AND trip_distance < 100 AND passenger_count <= 6"""

MODEL_SPLITS = f"SELECT DISTINCT * EXCLUDE (pickup_datetime) FROM ({ELIGIBLE_TRIPS})"

TRAIN_ROWS = f"FROM ({MODEL_SPLITS}) WHERE split = 'train'"

# Fall back to a single all-null row if the training split is empty, so every column still appears in the output.
_TRAIN_OR_NULLS = (
    f"SELECT train.* FROM (SELECT 1) LEFT JOIN ({TRAIN_ROWS}) AS train ON true"
)


def unpivot_sql(
    query: str, columns: str, sql_type: str = "DOUBLE", suffix: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` of ``query`` into ``column_name`` and ``value``, keeping input columns."""
    names = columns.split(", ")
    values = ", ".join(f"CAST({name} AS {sql_type})" for name in names)
    return f"SELECT *, unnest({names}) AS column_name{suffix}, unnest([{values}]) AS value{suffix} FROM ({query})"


SPLIT_QUALITY = f"""
WITH staged AS (
    SELECT * EXCLUDE (pickup_datetime), 'before' AS stage FROM ({ELIGIBLE_TRIPS})
    UNION ALL SELECT *, 'after' FROM ({MODEL_SPLITS})
), lines AS (
    SELECT split, unnest(['before', 'after']) AS stage FROM (VALUES ('train'), ('valid'), ('test')) AS splits(split)
)
SELECT split, stage, count(year) AS n_rows, 14 AS n_columns, n_rows - count(vendor_id) AS null_cells,
       n_rows - count(DISTINCT ({_NUMERIC_COLUMNS}, {_CATEGORICAL_COLUMNS})) FILTER (year IS NOT NULL) AS duplicate_rows
FROM lines LEFT JOIN staged USING (split, stage) GROUP BY split, stage"""

SPLIT_SIZES = f"SELECT split, n_rows FROM ({SPLIT_QUALITY}) WHERE stage = 'after'"

NUMERIC_SUMMARY = f"""
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM ({unpivot_sql(_TRAIN_OR_NULLS, _NUMERIC_COLUMNS)}) GROUP BY ALL"""

TARGET_SHAPE = f"""
SELECT count(*) AS n, skewness(total_amount) AS skewness, kurtosis(total_amount) AS excess_kurtosis
FROM ({TRAIN_ROWS})"""


def _histogram_sql(expression: str) -> str:
    return f"""
WITH ranged AS (
    SELECT x, if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS pad, min(x) OVER () - pad AS lo, max(x) OVER () + pad AS hi
    FROM (SELECT {expression} AS x FROM ({TRAIN_ROWS}))
), binned AS (
    SELECT lo, hi, least(49, floor(50 * (x - lo) / (hi - lo) + 1e-9)) AS place, x FROM ranged
    UNION ALL SELECT lo, hi, unnest(range(50)), NULL FROM (SELECT DISTINCT lo, hi FROM ranged)
)
SELECT CAST(place AS INTEGER) AS bin, lo + place * (hi - lo) / 50 AS lower_edge,
       lo + (place + 1) * (hi - lo) / 50 AS upper_edge, count(x) AS trips
FROM binned GROUP BY place, lo, hi"""


TOTAL_HISTOGRAM = _histogram_sql("total_amount")

TOTAL_LOG_HISTOGRAM = _histogram_sql("ln(1 + total_amount)")

BOXPLOTS = f"""
SELECT column_name, q1, median, q3, least(q1, min(value) FILTER (NOT below)) AS lower_whisker,
       greatest(q3, max(value) FILTER (NOT above)) AS upper_whisker,
       count(*) FILTER (below) AS outliers_below, count(*) FILTER (above) AS outliers_above
FROM (
    SELECT *, q1 - 1.5 * (q3 - q1) - value > 1e-9 AS below, value - (q3 + 1.5 * (q3 - q1)) > 1e-9 AS above
    FROM ({unpivot_sql(TRAIN_ROWS, _NUMERIC_COLUMNS)}) JOIN ({NUMERIC_SUMMARY}) USING (column_name)
) GROUP BY column_name, q1, median, q3"""

CATEGORY_CARDINALITY = f"""
SELECT column_name, count(DISTINCT value) AS distinct_values
FROM ({unpivot_sql(_TRAIN_OR_NULLS, _CATEGORICAL_COLUMNS, "VARCHAR")}) GROUP BY ALL"""

TOP_VALUES = f"""
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) AS INTEGER) AS rank,
       value, count(*) AS trips
FROM ({unpivot_sql(TRAIN_ROWS, _CATEGORICAL_COLUMNS, "VARCHAR")})
WHERE value IS NOT NULL GROUP BY column_name, value QUALIFY rank <= 10"""

CORRELATIONS = f"""
SELECT column_name_a AS column_a, column_name_b AS column_b,
       if(count(DISTINCT value_a) > 1 AND count(DISTINCT value_b) > 1, corr(value_a, value_b), NULL) AS correlation
FROM ({unpivot_sql(unpivot_sql(_TRAIN_OR_NULLS, _NUMERIC_COLUMNS, suffix="_a"), _NUMERIC_COLUMNS, suffix="_b")}) GROUP BY ALL"""

RANKED_CORRELATIONS = f"""
SELECT column_a AS column_name, correlation,
       CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, column_a) AS INTEGER) AS rank
FROM ({CORRELATIONS}) WHERE column_b = 'total_amount'"""

SPLIT_DRIFT = f"""
WITH numbers AS (
    SELECT split, column_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM ({unpivot_sql(MODEL_SPLITS, _NUMERIC_COLUMNS)}) GROUP BY ALL
), shares AS (
    SELECT split, column_name, value, count(*) AS trips,
           count(*) / sum(count(*)) OVER (PARTITION BY split, column_name) AS share
    FROM ({unpivot_sql(MODEL_SPLITS, _CATEGORICAL_COLUMNS, "VARCHAR")}) GROUP BY split, column_name, value
), differences AS (
    SELECT split, column_name, value, sum(share) AS difference, if(min(share) > 0, sum(trips), 0) AS unseen
    FROM (FROM shares WHERE split <> 'train'
          UNION ALL SELECT unnest(['valid', 'test']), column_name, value, 0, -share FROM shares WHERE split = 'train')
    WHERE split IN (SELECT split FROM shares) AND 'train' IN (SELECT split FROM shares) GROUP BY ALL
)
SELECT later.split, column_name, (later.mean - train.mean) / train.spread AS shift, CAST(NULL AS BIGINT) AS unseen_rows
FROM numbers AS later JOIN numbers AS train USING (column_name) WHERE train.split = 'train' AND later.split <> 'train'
UNION ALL
SELECT split, column_name, sum(abs(difference)) / 2, CAST(sum(unseen) AS BIGINT) FROM differences GROUP BY ALL"""
