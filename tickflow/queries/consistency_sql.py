"""DuckDB reference queries for `consistency`, computing each table state from scratch."""

from tickflow.queries.shared_sql import (
    CUTOFF,
    MESSAGE_CTES,
    vwap_aggregates,
    ticks,
    utc_date,
)
from tickflow.queries.upkeep_sql import BAD_TICKS_CTE, REPAIRED_TICKS_CTES

DERIVED_TABLE_DRIFT = f"""
WITH {BAD_TICKS_CTE},
sides AS (
    SELECT *, false AS is_raw FROM stock_prices WHERE loaded_at <= {CUTOFF}
    UNION ALL SELECT *, true FROM stock_prices ANTI JOIN bad USING (symbol, timestamp)
),
{ticks(source="sides")},
days AS (
    SELECT is_raw, day, symbol, {vwap_aggregates()}, list_sort(list([epoch_us(timestamp), u])) AS quotes
    FROM ticks GROUP BY is_raw, day, symbol
),
contents AS (
    SELECT *, 'vwap' AS table_name, (vwap, total_volume, low, high)::VARCHAR AS content FROM days
    UNION ALL SELECT *, unnest(['moving_avg', 'price_spikes']), quotes::VARCHAR FROM days
)
SELECT table_name, day AS date, symbol,
       coalesce(max(trade_count) FILTER (is_raw), 0) AS raw_ticks,
       coalesce(max(trade_count) FILTER (NOT is_raw), 0) AS table_ticks,
       CASE WHEN table_ticks = 0 THEN 'missing' WHEN raw_ticks = 0 THEN 'surplus'
            WHEN raw_ticks <> table_ticks THEN 'miscounted'
            WHEN min(content) <> max(content) THEN 'altered' END AS problem
FROM contents GROUP BY 1, 2, 3 HAVING problem IS NOT NULL
"""

CONSISTENT_READS = f"""
WITH readers(stage, reader, new_vwap, new_rolling) AS (
    VALUES ('stopped', 'newest', true, false), ('stopped', 'together', false, false),
           ('retried', 'newest', true, true), ('retried', 'together', true, true),
           ('restored', 'newest', false, true), ('restored', 'together', false, false)
)
SELECT stage, reader, symbol, count(*) FILTER (is_old OR new_vwap) AS vwap_ticks,
       count(*) FILTER (is_old OR new_rolling) AS moving_avg_rows, moving_avg_rows AS spike_rows
FROM (SELECT symbol, loaded_at <= {CUTOFF} AS is_old FROM stock_prices), readers
WHERE is_old OR new_vwap OR new_rolling GROUP BY 1, 2, 3
"""

_TICK_IDENTITY_COLUMNS = "symbol, price, volume, timestamp"
_IS_EARLY = "enqueued_at < TIMESTAMPTZ '2025-04-02 13:35:00+00'"

STREAMED_TABLE_VERSIONS = f"""
WITH {MESSAGE_CTES},
ingested AS (SELECT {_TICK_IDENTITY_COLUMNS} FROM sent WHERE {_IS_EARLY}),
retracted AS (FROM ingested ANTI JOIN stock_prices USING (symbol, timestamp)),
resumed AS (FROM retracted UNION ALL SELECT {_TICK_IDENTITY_COLUMNS} FROM sent WHERE NOT {_IS_EARLY}),
{REPAIRED_TICKS_CTES.replace("stock_prices", "resumed")},
staged AS (
    SELECT 'ingested' AS stage, * FROM ingested
    UNION ALL SELECT 'retracted', * FROM retracted
    UNION ALL SELECT 'resumed', * FROM resumed
    UNION ALL SELECT 'repaired', {_TICK_IDENTITY_COLUMNS} FROM repaired
)
SELECT stage, {utc_date("timestamp")} AS date, symbol, count(*) AS row_count,
       sum(price)::DOUBLE AS price_sum, sum(volume)::BIGINT AS total_volume
FROM staged GROUP BY 1, 2, 3
"""
