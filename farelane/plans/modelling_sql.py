"""Independent DuckDB reference queries for the :mod:`farelane.plans.modelling` plans that need no solver."""

from farelane.plans.building_sql import DELIVERED_ONLY_TABLES
from farelane.plans.loading_sql import override_tables
from farelane.plans.profiling_sql import ELIGIBLE_TRIPS, MODEL_SPLITS

ELIGIBLE_DELIVERED_TRIPS = f"SELECT * EXCLUDE (split) FROM ({override_tables(ELIGIBLE_TRIPS, **DELIVERED_ONLY_TABLES)})"

MEAN_BASELINE = f"""
SELECT any_value(train_mean) AS train_mean, count(actual) AS n, sqrt(avg((train_mean - actual) ^ 2)) AS rmse,
       avg(abs(train_mean - actual)) AS mae, 1 - rmse ^ 2 / nullif(var_pop(actual), 0) AS r2
FROM (
    SELECT avg(total_amount) FILTER (split = 'train') OVER () AS train_mean,
           if(split = 'valid', total_amount, NULL) AS actual
    FROM ({MODEL_SPLITS})
)"""
