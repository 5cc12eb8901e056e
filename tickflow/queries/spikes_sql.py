"""DuckDB reference SQL for the `spikes` queries."""

from tickflow.queries.shared_sql import (
    IS_VALID,
    percent,
    period,
    rolling,
    rounded_division,
    severity,
    ticks,
)

_ALL_ROLLING_CTES = f"{ticks()}, {rolling()}"
_VALID_ROLLING_CTES = f"{ticks(IS_VALID)}, {rolling()}"

PRICE_SPIKES = f"""
WITH {_ALL_ROLLING_CTES}
SELECT symbol, price::DOUBLE AS price, c5::DOUBLE / 100 AS rolling_avg, deviation_pct,
       CASE WHEN deviation_pct > 1 THEN 'YES' ELSE 'NO' END AS is_spike,
       {severity("deviation_pct")} AS spike_severity, timestamp
FROM rolling
"""

SPIKE_SUMMARY = f"""
WITH {_ALL_ROLLING_CTES}
SELECT symbol, count(*) FILTER (deviation_pct > 3) AS high,
       count(*) FILTER (deviation_pct > 2 AND deviation_pct <= 3) AS medium,
       count(*) FILTER (deviation_pct > 1 AND deviation_pct <= 2) AS low,
       count(*) - high - medium - low AS normal
FROM rolling GROUP BY symbol
"""

MOST_VOLATILE = f"""
SELECT row_number() OVER (ORDER BY high DESC, medium DESC, low DESC, symbol)::INT AS position,
       symbol, high, medium, low
FROM ({SPIKE_SUMMARY}) QUALIFY position <= 10
"""

SPIKE_BREADTH = f"""
WITH {_VALID_ROLLING_CTES}
SELECT {period("timestamp", 5)} AS window_start, count(DISTINCT symbol) AS active_symbols,
       count(DISTINCT symbol) FILTER (deviation_pct > 1) AS spiking_symbols,
       {percent("spiking_symbols", "active_symbols", 1)} AS spiking_pct,
       first(symbol ORDER BY deviation_pct DESC, symbol) FILTER (deviation_pct > 1) AS top_symbol
FROM rolling GROUP BY window_start
"""

SPIKE_EPISODES = f"""
WITH {_VALID_ROLLING_CTES},
spikes AS (
    SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS island
    FROM rolling WHERE deviation_pct > 1
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY island) AS episode_no,
       min(timestamp) AS start_timestamp, max(timestamp) AS end_timestamp, count(*) AS tick_count,
       max(deviation_pct) AS peak_deviation_pct, {severity("max(deviation_pct)")} AS severity
FROM spikes GROUP BY symbol, island
"""

SPIKE_FOLLOW_THROUGH = f"""
WITH {_VALID_ROLLING_CTES},
followed AS (
    SELECT s.id, s.symbol, s.timestamp, s.u, s.deviation_pct, count(f.u) AS followers,
           arg_max(f.u, f.n) AS later
    FROM rolling s LEFT JOIN rolling f
      ON f.symbol = s.symbol AND f.timestamp > s.timestamp
     AND f.timestamp <= s.timestamp + INTERVAL 5 MINUTE
    WHERE s.deviation_pct > 1 GROUP BY ALL
)
SELECT symbol, timestamp, u / 10000 AS price, deviation_pct, followers,
       later / 10000 AS later_price, {percent("later - u", "u", 4)} AS later_change_pct
FROM followed
"""

ROBUST_SPIKE_SCORES = f"""
WITH {_VALID_ROLLING_CTES},
moves AS (
    SELECT *, {rounded_division("(u - prev_u) * 1000000", "prev_u")}::DOUBLE AS move
    FROM rolling WHERE prev_u IS NOT NULL
),
centres AS (SELECT symbol, median(move) AS centre FROM moves GROUP BY symbol),
spreads AS (
    SELECT symbol, centre, median(abs(move - centre)) AS spread
    FROM moves JOIN centres USING (symbol) GROUP BY ALL
)
SELECT symbol, timestamp, price::DOUBLE AS price, move / 10000 AS move_pct,
       centre / 10000 AS median_pct, spread / 10000 AS mad_pct, (move - centre) / spread AS score
FROM moves JOIN spreads USING (symbol) WHERE spread > 0 AND abs(move - centre) > 10 * spread
"""
