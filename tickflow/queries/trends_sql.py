"""DuckDB reference SQL for the `trends` queries."""

from tickflow.queries.shared_sql import (
    MOVING_AVG_COLUMNS,
    CUTOFF,
    IS_VALID,
    SIGNALS_CTE,
    percent,
    period,
    rolling,
    rounded_division,
    ticks,
)

_VALID_TICKS_CTE = ticks(IS_VALID)
_WINDOWS_CTE = f"""windows AS (
    SELECT symbol, {period("timestamp", 5)} AS start, first(u ORDER BY timestamp, u) AS opening,
           last(u ORDER BY timestamp, u) AS closing
    FROM ticks GROUP BY ALL
)"""

MOVING_AVERAGES = f"""
WITH {ticks()}, {rolling()}
SELECT symbol, price::DOUBLE AS price, prev_u / 10000 AS prev_price,
       {rounded_division("u - prev_u", "100")}::DOUBLE / 100 AS price_change, {MOVING_AVG_COLUMNS}, timestamp
FROM rolling
"""

_INCREMENTAL_WINDOW_SPEC = (
    f"PARTITION BY symbol ORDER BY timestamp, u, loaded_at > {CUTOFF}, id"
)

INCREMENTAL_MOVING_AVERAGES = f"""
WITH {_VALID_TICKS_CTE}, {rolling(order=_INCREMENTAL_WINDOW_SPEC)},
old_ticks AS (SELECT * FROM ticks WHERE loaded_at <= {CUTOFF}), {rolling("old_ticks", "stored")},
compared AS (
    SELECT r.*, CASE WHEN s.id IS NULL THEN 'new'
                     WHEN r.prev_u IS DISTINCT FROM s.prev_u OR r.c3 <> s.c3 OR r.c7 <> s.c7
                     THEN 'revised' ELSE 'kept' END AS status
    FROM rolling r LEFT JOIN stored s USING (id)
)
SELECT symbol, timestamp, price::DOUBLE AS price, prev_u / 10000 AS prev_price, {MOVING_AVG_COLUMNS}, status
FROM compared
"""


def _time_moving_avg_columns(minutes: int) -> str:
    frame = f"OVER (w RANGE {minutes * 60_000_000 - 1} PRECEDING)"
    mean = rounded_division(f"sum(u) {frame}", f"count(*) {frame} * 100")
    return (
        f"{mean}::DOUBLE / 100 AS ma_{minutes}m, count(*) {frame} AS ticks_{minutes}m"
    )


TIME_MOVING_AVERAGES = f"""
WITH {_VALID_TICKS_CTE}
SELECT symbol, timestamp, price::DOUBLE AS price, {_time_moving_avg_columns(3)}, {_time_moving_avg_columns(7)}
FROM ticks WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(timestamp))
"""

TREND_SUMMARY = f"""
WITH {ticks()}, {rolling()}
SELECT symbol, {rounded_division("sum(c3)", "count(*)")}::DOUBLE / 100 AS mean_ma_3,
       {rounded_division("sum(c7)", "count(*)")}::DOUBLE / 100 AS mean_ma_7,
       CASE WHEN mean_ma_3 > mean_ma_7 THEN 'Bullish' WHEN mean_ma_3 < mean_ma_7 THEN 'Bearish'
            ELSE 'Neutral' END AS signal
FROM rolling GROUP BY symbol
"""

MA_CROSSOVERS = f"""
WITH {ticks()}, {rolling()}, {SIGNALS_CTE}
SELECT symbol, timestamp, price::DOUBLE AS price, {MOVING_AVG_COLUMNS}, signal FROM signals
"""

CROSSOVER_RETURNS = f"""
WITH {_VALID_TICKS_CTE}, {rolling()}, {SIGNALS_CTE},
trades AS (
    SELECT *, lead(timestamp) OVER w AS sell_timestamp, lead(u) OVER w AS sold
    FROM signals WINDOW w AS (PARTITION BY symbol ORDER BY n)
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY n) AS trade_no,
       timestamp AS buy_timestamp, price::DOUBLE AS buy_price, sell_timestamp,
       sold / 10000 AS sell_price, {percent("sold - u", "u", 4)} AS return_pct
FROM trades WHERE signal = 'BUY'
"""

RETURN_CORRELATIONS = f"""
WITH {_VALID_TICKS_CTE}, {_WINDOWS_CTE},
returns AS (
    SELECT w.symbol, w.start, (w.closing - p.closing) / p.closing AS r
    FROM windows w JOIN windows p ON w.symbol = p.symbol AND w.start = p.start + INTERVAL 5 MINUTE
    WHERE abs(w.closing - p.closing) * 100 <= 3 * p.closing
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_windows,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN round(corr(a.r, b.r), 6) END
           AS correlation
FROM returns a JOIN returns b ON a.start = b.start AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING count(*) >= 10
"""

COMOVING_GROUPS = f"""
WITH RECURSIVE {_VALID_TICKS_CTE}, {_WINDOWS_CTE},
moves AS (SELECT symbol, start, closing > opening AS up FROM windows WHERE closing <> opening),
links AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS other
    FROM moves a JOIN moves b ON a.start = b.start AND a.symbol <> b.symbol
    GROUP BY ALL HAVING count(*) >= 20 AND 4 * count(*) FILTER (a.up = b.up) >= 3 * count(*)
),
reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM ticks
    UNION
    SELECT reach.symbol, other FROM reach JOIN links ON member = links.symbol
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS links
FROM reach GROUP BY symbol
"""
