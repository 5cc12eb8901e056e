"""DuckDB reference SQL for the `upkeep` queries."""

from tickflow.queries.ingestion_sql import LOAD_TEXT_TICKS
from tickflow.queries.shared_sql import (
    IS_VALID,
    period,
    rolling,
    ticks,
    utc_date,
    vwap_cents,
)

EXPIRE_REPLACED_FILES = f"""
WITH days AS (
    SELECT {utc_date("loaded_at")} AS load_date, count(*) AS n, sum(volume)::BIGINT AS total_volume,
           timezone('UTC', load_date + INTERVAL 30 HOUR) AS due,
           epoch(TIMESTAMPTZ '2025-03-29 06:00:00+00') - epoch(due) AS age
    FROM stock_prices GROUP BY load_date
)
SELECT load_date, CASE WHEN age >= 0 THEN due END AS replaced_at,
       CASE WHEN age < 0 THEN 'live' WHEN age > 168 * 3600 THEN 'removed' ELSE 'retained' END
           AS state,
       CASE WHEN state = 'removed' THEN 0 ELSE n END AS original_rows, n AS live_rows, total_volume
FROM days
"""

_WINDOW_COLUMN = f"{period('timestamp', 5)} AS slot"

REPAIRED_TICKS_CTES = f"""
stored AS (SELECT symbol, price, volume, timestamp, {_WINDOW_COLUMN} FROM stock_prices),
venue AS (
    SELECT DISTINCT symbol, price, volume, timestamp, {_WINDOW_COLUMN} FROM venue_ticks WHERE {IS_VALID}
),
exported AS (
    SELECT DISTINCT symbol, price::DECIMAL(18, 4) AS price, volume, timestamp, {_WINDOW_COLUMN}
    FROM ({LOAD_TEXT_TICKS})
),
repaired AS (
    SELECT *, 'stored' AS origin FROM stored
    UNION ALL SELECT *, 'venue' FROM venue ANTI JOIN stored USING (symbol, slot)
    UNION ALL SELECT *, 'text'
    FROM exported ANTI JOIN stored USING (symbol, slot) ANTI JOIN venue USING (symbol, slot)
)"""

REPAIR_FEED_OUTAGES = f"""
WITH {REPAIRED_TICKS_CTES},
{ticks(source="repaired")}
SELECT day AS date, symbol, count(*) FILTER (origin = 'stored') AS stored_count,
       count(*) FILTER (origin = 'venue') AS venue_count,
       count(*) FILTER (origin = 'text') AS text_count,
       count(DISTINCT slot) FILTER (origin <> 'stored') AS windows_filled,
       {vwap_cents("origin = 'stored'")}::DOUBLE / 100 AS vwap_before,
       {vwap_cents()}::DOUBLE / 100 AS vwap_after
FROM ticks GROUP BY day, symbol HAVING windows_filled > 0
"""

BAD_TICKS_CTE = """bad AS (
    SELECT symbol, timestamp FROM tick_reviews GROUP BY ALL
    HAVING count(*) FILTER (is_bad) > count(*) FILTER (NOT is_bad)
)"""

RETRACT_BAD_PRINTS = f"""
WITH {ticks()},
{BAD_TICKS_CTE},
remaining AS (SELECT * FROM ticks ANTI JOIN bad USING (symbol, timestamp)),
{rolling(name="earlier")},
{rolling("remaining", "later")},
both_ways AS (SELECT *, false AS stays FROM earlier UNION ALL SELECT *, true FROM later)
SELECT day AS date, symbol, count(*) - 2 * count(*) FILTER (stays) AS retracted,
       count(*) FILTER (stays) AS kept,
       {vwap_cents("NOT stays")}::DOUBLE / 100 AS vwap_before,
       {vwap_cents("stays")}::DOUBLE / 100 AS vwap_after,
       count(*) FILTER (NOT stays AND deviation_pct > 1) AS spikes_before,
       count(*) FILTER (stays AND deviation_pct > 1) AS spikes_after
FROM both_ways GROUP BY day, symbol
"""
