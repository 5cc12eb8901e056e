"""DuckDB SQL reference implementation of the `learning` query that has an exact result."""

from tickflow.queries.shared_sql import HOLDOUT_START, TICK_WINDOW_SPEC, IS_VALID, ticks

NEXT_MOVE_REGRESSION = f"""
WITH {ticks(IS_VALID)},
examples AS (
    SELECT symbol, lead(timestamp) OVER w < {HOLDOUT_START} AS trains,
           (7 * sum(u) OVER (w ROWS 2 PRECEDING) - 3 * sum(u) OVER (w ROWS 6 PRECEDING)) * 100
               / (21 * u) AS x,
           (lead(u) OVER w - u) * 100 / u AS y
    FROM ticks WINDOW w AS ({TICK_WINDOW_SPEC}) QUALIFY row_number() OVER w >= 7 AND y IS NOT NULL
),
lines AS (
    SELECT symbol, count(*) AS train_count, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM examples WHERE trains GROUP BY symbol HAVING count(*) >= 20 AND min(x) < max(x)
)
SELECT symbol, train_count, count(y) AS test_count, slope, intercept,
       sqrt(avg((y - intercept - slope * x) ^ 2)) AS test_rmse, sqrt(avg(y * y)) AS baseline_rmse
FROM lines LEFT JOIN (SELECT * FROM examples WHERE NOT trains) USING (symbol)
GROUP BY symbol, train_count, slope, intercept
"""
