"""DuckDB SQL reference implementations of the `prices` queries."""

from tickflow.queries.shared_sql import (
    MOVING_AVG_COLUMNS,
    CUTOFF,
    IS_VALID_CHANGE_PERCENT,
    IS_VALID,
    TICK_COLUMNS,
    vwap_aggregates,
    percent,
    period,
    rolling,
    ticks,
    vwap_cents,
    vwap_signal,
)

_TIMESTAMPED_TICKS_CTE = ticks("timestamp IS NOT NULL")
_VALID_TICKS_CTE = ticks(IS_VALID)
_DAILY_VWAP_CTE = f"days AS (SELECT day, symbol, {vwap_cents()} AS cents FROM ticks GROUP BY day, symbol)"

DAILY_VWAP = f"""
WITH {ticks()}
SELECT day AS date, symbol, {vwap_aggregates("day_")} FROM ticks GROUP BY day, symbol
"""

INCREMENTAL_VWAP_REFRESH = f"""
WITH {_TIMESTAMPED_TICKS_CTE}
SELECT day AS date, symbol, {vwap_aggregates("day_")},
       CASE WHEN min(loaded_at) > {CUTOFF} THEN 'inserted'
            WHEN max(loaded_at) > {CUTOFF} THEN 'updated' ELSE 'kept' END AS action
FROM ticks GROUP BY day, symbol
"""

PRICE_VS_VWAP = f"""
WITH {ticks()}, {_DAILY_VWAP_CTE}
SELECT symbol, timestamp, day AS date, price::DOUBLE AS price, cents::DOUBLE / 100 AS vwap,
       {vwap_signal("cents")} AS signal
FROM ticks LEFT JOIN days USING (day, symbol)
"""

RUNNING_VWAP = f"""
WITH {_VALID_TICKS_CTE},
so_far AS (
    SELECT *, {vwap_cents(over="OVER w")} AS cents
    FROM ticks WINDOW w AS (PARTITION BY symbol, day ORDER BY timestamp)
)
SELECT symbol, timestamp, price::DOUBLE AS price, cents::DOUBLE / 100 AS running_vwap,
       {vwap_signal("cents")} AS signal
FROM so_far
"""

TRADED_VOLUME_VWAP = f"""
WITH {_VALID_TICKS_CTE},
steps AS (
    SELECT day, symbol, u, greatest(0, volume::HUGEINT - greatest(0, max(volume) OVER (
               PARTITION BY symbol, day ORDER BY timestamp, u, volume
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS volume
    FROM ticks
)
SELECT day AS date, symbol, {vwap_cents()}::DOUBLE / 100 AS traded_vwap,
       sum(volume)::BIGINT AS traded_volume, count(*) FILTER (volume > 0) AS active_ticks
FROM steps GROUP BY day, symbol
"""

VWAP_CHANGE = f"""
WITH {_TIMESTAMPED_TICKS_CTE}, {_DAILY_VWAP_CTE},
steps AS (
    SELECT *, lag(day) OVER w AS prev_date, lag(cents) OVER w AS prev_cents
    FROM days WINDOW w AS (PARTITION BY symbol ORDER BY day)
)
SELECT symbol, day AS date, cents::DOUBLE / 100 AS vwap, prev_date,
       prev_cents::DOUBLE / 100 AS prev_vwap,
       {percent("cents - prev_cents", "prev_cents", 1)} AS change_pct
FROM steps
"""

VWAP_DATE_COMPARISON = f"""
WITH {_TIMESTAMPED_TICKS_CTE},
both_days AS (
    SELECT symbol, {vwap_cents("day = '2025-03-17'")} AS a, {vwap_cents("day = '2025-03-20'")} AS b
    FROM ticks WHERE day IN ('2025-03-17', '2025-03-20') GROUP BY symbol
)
SELECT symbol, a::DOUBLE / 100 AS first_vwap, b::DOUBLE / 100 AS second_vwap,
       {percent("b - a", "a", 1)} AS change_pct
FROM both_days
"""

VWAP_RESTATEMENTS = f"""
WITH {_TIMESTAMPED_TICKS_CTE},
marked AS (SELECT *, timezone('UTC', loaded_at) <= day + INTERVAL 30 HOUR AS published FROM ticks)
SELECT day AS date, symbol, count(*) FILTER (published) AS published_count,
       count(*) FILTER (NOT published) AS late_count,
       {vwap_cents("published")}::DOUBLE / 100 AS published_vwap,
       {vwap_cents()}::DOUBLE / 100 AS final_vwap,
       published_vwap IS DISTINCT FROM final_vwap AS changed
FROM marked GROUP BY day, symbol HAVING late_count > 0
"""

WINDOW_BARS = f"""
WITH {_TIMESTAMPED_TICKS_CTE}
SELECT symbol, {period("timestamp", 5)} AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end, {vwap_aggregates()}
FROM ticks GROUP BY symbol, window_start
"""

OHLC_CANDLES = f"""
WITH {_VALID_TICKS_CTE}
SELECT size_minutes, symbol, {period("timestamp", "size_minutes")} AS period_start,
       first(price ORDER BY timestamp, price)::DOUBLE AS open_price,
       max(price)::DOUBLE AS high, min(price)::DOUBLE AS low,
       last(price ORDER BY timestamp, price)::DOUBLE AS close_price, count(*) AS tick_count
FROM (SELECT *, unnest([5, 60, 1440]) AS size_minutes FROM ticks) GROUP BY ALL
"""

MINUTE_PRICE_GRID = f"""
WITH {_VALID_TICKS_CTE},
minutes AS (
    SELECT symbol, day, {period("timestamp", 1)} AS minute_start, count(*) AS tick_count,
           last(price ORDER BY timestamp, price) AS price, max(timestamp) AS price_timestamp
    FROM ticks GROUP BY ALL
),
grid AS (
    SELECT symbol, unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE))
               AS minute_start
    FROM minutes GROUP BY symbol, day
)
SELECT grid.symbol, grid.minute_start, price::DOUBLE AS price, price_timestamp,
       CASE WHEN grid.minute_start = minutes.minute_start THEN tick_count ELSE 0 END AS tick_count
FROM grid ASOF JOIN minutes
  ON grid.symbol = minutes.symbol AND grid.minute_start >= minutes.minute_start
"""

LATEST_PRICES = f"""
SELECT {TICK_COLUMNS} FROM stock_prices
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp DESC NULLS LAST, price DESC,
                                 volume DESC NULLS LAST, change_percent DESC NULLS LAST) = 1
"""

MARKET_SNAPSHOT = f"""
WITH {ticks()}, {_DAILY_VWAP_CTE}, {rolling()},
symbols AS (
    SELECT symbol, max(n) AS n, count(*) FILTER (deviation_pct > 1) AS spike_count
    FROM rolling GROUP BY symbol
)
SELECT symbol, price::DOUBLE AS price, timestamp, cents::DOUBLE / 100 AS vwap, {MOVING_AVG_COLUMNS},
       spike_count
FROM rolling JOIN symbols USING (symbol, n) LEFT JOIN days USING (day, symbol)
"""

DAILY_TOP_MOVERS = f"""
WITH {ticks(f"timestamp IS NOT NULL AND {IS_VALID_CHANGE_PERCENT}")},
closes AS (
    SELECT *, rtrim(change_percent, '%')::DOUBLE AS change_pct FROM ticks
    QUALIFY row_number() OVER (
        PARTITION BY symbol, day ORDER BY timestamp DESC, change_pct DESC, price DESC) = 1
)
SELECT day AS date, CASE WHEN change_pct > 0 THEN 'gainer' ELSE 'loser' END AS side,
       row_number() OVER (PARTITION BY day, side ORDER BY abs(change_pct) DESC, symbol)::INT
           AS position,
       symbol, price::DOUBLE AS price, change_pct
FROM closes WHERE change_pct <> 0 QUALIFY position <= 5
"""

DAILY_RISK = f"""
WITH {_VALID_TICKS_CTE},
steps AS (
    SELECT day, symbol, (u - lag(u) OVER w) * 100 / lag(u) OVER w AS move,
           (max(u) OVER w - u) * 100 / max(u) OVER w AS drawdown
    FROM ticks WINDOW w AS (PARTITION BY symbol, day ORDER BY timestamp, u, id)
)
SELECT day AS date, symbol, count(*) AS tick_count, sqrt(sum(move * move)) AS volatility_pct,
       max(drawdown) AS max_drawdown_pct
FROM steps GROUP BY day, symbol
"""

CLIPPED_DAILY_PRICE = f"""
WITH RECURSIVE {_VALID_TICKS_CTE},
passes AS (
    SELECT day, symbol, 0 AS rounds, count(*) AS tick_count, count(*) AS n, sum(u) AS s,
           sum(u * u) AS q, min(u) AS low, max(u) AS high
    FROM ticks GROUP BY day, symbol
    UNION ALL
    SELECT day, symbol, rounds + 1, tick_count, count(*), sum(u), sum(u * u), min(u), max(u)
    FROM passes JOIN ticks USING (day, symbol)
    WHERE u BETWEEN low AND high AND (n * u - s) * (n * u - s) <= 9 * (n * q - s * s)
    GROUP BY day, symbol, rounds, tick_count, n HAVING count(*) < n
)
SELECT day AS date, symbol, tick_count, n AS kept_count, rounds, s / n / 10000 AS clean_mean,
       low / 10000 AS clean_low, high / 10000 AS clean_high
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY day, symbol)
"""
