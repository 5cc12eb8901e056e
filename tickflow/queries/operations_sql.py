"""DuckDB SQL reference implementations of the `operations` queries that have exact results."""

from tickflow.queries.shared_sql import (
    IS_VALID_CHANGE_PERCENT,
    IS_VALID,
    percent,
    period,
    rolling,
    ticks,
    utc_date,
    vwap_cents,
)

_TIMESTAMPED_TICKS_CTE = ticks("timestamp IS NOT NULL")

DAILY_REFRESH = f"""
WITH {ticks()}, {rolling()},
days AS (SELECT symbol, {vwap_cents()} AS cents FROM ticks GROUP BY symbol, day),
vwaps AS (SELECT symbol, count(*) AS vwap_rows, sum(cents) / 100 AS vwap_sum FROM days GROUP BY ALL)
SELECT symbol, vwap_rows, vwap_sum, count(*) AS moving_avg_rows, sum(c3) / 100 AS ma_3_sum,
       sum(c7) / 100 AS ma_7_sum, count(*) AS spike_rows,
       count(*) FILTER (deviation_pct > 1) AS spikes
FROM rolling JOIN vwaps USING (symbol) GROUP BY ALL
"""

QUALITY_CHECKS = f"""
SELECT *, row_count > 0 AS passed FROM (
    SELECT 'raw_row_count' AS check_name, count(*) AS row_count FROM stock_prices
    UNION ALL
    SELECT 'vwap_row_count', count(*)
    FROM (SELECT DISTINCT symbol, {utc_date("timestamp")} FROM stock_prices)
    UNION ALL
    SELECT 'spike_row_count', count(*) FROM stock_prices
)
"""

RUN_SUMMARY = f"""
WITH {ticks()}, {rolling()}
SELECT count(*) AS events, count(DISTINCT day) AS trading_days, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, {period("timestamp", 5)})) FILTER (timestamp IS NOT NULL) AS windows,
       count(*) FILTER (deviation_pct > 1) AS spikes, {percent("spikes", "events", 1)} AS spike_pct,
       count(DISTINCT batch_id) AS loads
FROM rolling
"""

RAW_QUALITY_REPORT = f"""
WITH {ticks()},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol, price, volume, change_percent, timestamp ORDER BY loaded_at) AS copy
    FROM ticks
)
SELECT {utc_date("loaded_at")} AS load_date, count(*) AS row_count,
       count(*) FILTER (timestamp IS NULL) AS no_timestamp,
       count(*) FILTER (price <= 0) AS bad_price,
       count(*) FILTER (volume IS NULL OR volume < 0) AS bad_volume,
       count(*) FILTER (change_percent IS NULL OR NOT {IS_VALID_CHANGE_PERCENT}) AS bad_percent,
       count(*) FILTER (timestamp IS NOT NULL AND date IS DISTINCT FROM day) AS wrong_date,
       count(*) FILTER (loaded_at > timestamp + INTERVAL 10 MINUTE) AS late,
       count(*) FILTER (copy > 1) AS repeated
FROM numbered GROUP BY load_date
"""

WATERMARK_LOSS = f"""
WITH {_TIMESTAMPED_TICKS_CTE},
judged AS (
    SELECT loaded_at, {period("timestamp", 5)} + INTERVAL 5 MINUTE AS bar_end,
           max(timestamp) OVER (
               ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM ticks
)
SELECT {utc_date("loaded_at")} AS load_date, delay_minutes, count(*) AS tick_count,
       count(*) FILTER (bar_end + to_minutes(delay_minutes) <= seen) AS missed,
       {percent("missed", "tick_count", 2)} AS missed_pct
FROM (SELECT *, unnest([1, 5, 10, 30, 60]) AS delay_minutes FROM judged)
GROUP BY load_date, delay_minutes
"""

FEED_GAPS = f"""
WITH steps AS (
    SELECT symbol, lag(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS gap_start,
           timestamp AS gap_end
    FROM stock_prices WHERE timestamp IS NOT NULL
),
gaps AS (SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS micros FROM steps)
SELECT symbol, gap_start, gap_end, micros / 1000000 AS gap_seconds,
       micros // 60000000 - 1 AS missed_polls,
       {utc_date("gap_start")} = {utc_date("gap_end")} AS same_date
FROM gaps WHERE micros > 120000000
"""

STALE_QUOTE_RUNS = """
WITH polls AS (
    SELECT DISTINCT symbol, timestamp, price, volume FROM stock_prices WHERE timestamp IS NOT NULL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp, price, volume NULLS FIRST)
            - row_number() OVER (PARTITION BY symbol, price, volume ORDER BY timestamp) AS island
    FROM polls
)
SELECT symbol, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS tick_count,
       price::DOUBLE AS price, volume
FROM islands GROUP BY symbol, islands.price, volume, island HAVING count(*) >= 5
"""

WATCHLIST_COVERAGE = f"""
WITH {_TIMESTAMPED_TICKS_CTE},
days AS (SELECT DISTINCT symbol, day FROM ticks),
listed AS (SELECT symbol, min(added_on) AS added_on FROM watchlist GROUP BY symbol),
missed AS (
    SELECT listed.symbol, count(*) AS days_missed
    FROM listed JOIN (SELECT DISTINCT day FROM days) calendar
      ON added_on IS NULL OR calendar.day >= added_on
    WHERE NOT EXISTS (SELECT 1 FROM days WHERE symbol = listed.symbol AND day = calendar.day)
    GROUP BY ALL
),
seen AS (
    SELECT symbol, count(*) AS tick_count, count(DISTINCT day) AS days_seen,
           max(timestamp) AS last_timestamp
    FROM ticks GROUP BY symbol
)
SELECT symbol, listed.symbol IS NOT NULL AS watched, coalesce(tick_count, 0) AS tick_count,
       coalesce(days_seen, 0) AS days_seen,
       CASE WHEN watched THEN coalesce(days_missed, 0) END AS days_missed, last_timestamp
FROM listed FULL JOIN seen USING (symbol) LEFT JOIN missed USING (symbol)
"""

BACKFILL_PRICE_CHECK = f"""
WITH {ticks(IS_VALID)}, {ticks(IS_VALID, "venue_ticks", "feed")},
stored AS (SELECT symbol, timestamp, max(u) AS u FROM ticks GROUP BY ALL)
SELECT feed.symbol, feed.timestamp, venue, price::DOUBLE AS price,
       stored.timestamp AS stored_timestamp, stored.u / 10000 AS stored_price,
       {percent("feed.u - stored.u", "stored.u", 4)} AS diff_pct
FROM feed ASOF LEFT JOIN stored
  ON feed.symbol = stored.symbol AND feed.timestamp >= stored.timestamp
"""
