"""DuckDB SQL reference implementations of the `lifecycle` queries, fully recomputing each state."""

from tickflow.queries.shared_sql import (
    CUTOFF,
    TICK_COLUMNS,
    vwap_aggregates,
    rolling,
    ticks,
    utc_date,
    vwap_cents,
)
from tickflow.queries.upkeep_sql import BAD_TICKS_CTE, REPAIRED_TICKS_CTES


def _is_loaded_by(day: int) -> str:
    return f"loaded_at <= TIMESTAMPTZ '2025-03-{day} 06:00:00+00'"


# Computes the three derived tables for each `stage`. Requires a CTE named `staged`.
_DERIVED_CTE = f"""{ticks(source="staged")},
{rolling(order="PARTITION BY stage, symbol ORDER BY timestamp NULLS FIRST, u, id")},
days AS (
    SELECT stage, symbol, count(*) AS ticks, {vwap_cents()} AS cents
    FROM ticks GROUP BY stage, symbol, day
)"""

ATOMIC_REBUILD = f"""
WITH staged AS (
    SELECT * FROM stock_prices, (VALUES ('built'), ('failed'), ('retried')) AS stages(stage)
    WHERE stage = 'retried' OR loaded_at <= {CUTOFF}
),
{_DERIVED_CTE},
figures AS (
    SELECT stage, 'vwap' AS table_name, symbol, cents FROM days
    UNION ALL SELECT stage, 'moving_avg', symbol, c7 FROM rolling
    UNION ALL SELECT stage, 'price_spikes', symbol, c5 FROM rolling
)
SELECT stage, table_name, symbol, count(*) AS row_count, sum(cents)::DOUBLE / 100 AS value_sum
FROM figures GROUP BY ALL
"""

VWAP_ROLLBACK = f"""
WITH staged AS (
    SELECT *
    FROM stock_prices, (VALUES ('built'), ('restated'), ('restored'), ('caught_up')) AS s(stage)
    WHERE {_is_loaded_by(24)} OR (stage = 'restated' AND {_is_loaded_by(26)}) OR stage = 'caught_up'
),
{ticks(source="staged")}
SELECT stage, day AS date, symbol, {vwap_aggregates("day_")} FROM ticks GROUP BY stage, day, symbol
"""

# Tags each row with its insert version (`added`) and whether reviews marked it bad (`is_bad`).
_FLAGGED_TICKS_CTE = f"""{BAD_TICKS_CTE},
judged AS (
    SELECT stock_prices.*, bad.symbol IS NOT NULL AS is_bad,
           CASE WHEN {_is_loaded_by(11)} THEN 0 WHEN loaded_at <= {CUTOFF} THEN 1 ELSE 3 END AS added
    FROM stock_prices LEFT JOIN bad USING (symbol, timestamp)
)"""

RAW_CHANGE_FEED = f"""
WITH {_FLAGGED_TICKS_CTE}
SELECT added AS version, 'insert' AS change, {TICK_COLUMNS} FROM judged WHERE added > 0
UNION ALL SELECT 2, 'retract', {TICK_COLUMNS} FROM judged WHERE is_bad AND added < 2
"""

VERSIONS_ACROSS_REWRITES = f"""
WITH {_FLAGGED_TICKS_CTE},
versions(version, operation) AS (
    VALUES (0, 'write'), (1, 'append'), (2, 'retract'), (3, 'append'), (4, 'compact')
)
SELECT version, operation, {utc_date("timestamp")} AS date, symbol, count(*) AS row_count,
       sum(price)::DOUBLE AS price_sum, sum(volume)::BIGINT AS total_volume
FROM judged JOIN versions ON added <= version
WHERE NOT (is_bad AND added < 2 AND version >= 2)
GROUP BY 1, 2, 3, 4
"""

REFRESH_PARTITIONS = f"""
SELECT {utc_date("timestamp")} AS date, nullif(symbol, '') AS symbol, count(*) AS row_count,
       count(*) FILTER (NOT {_is_loaded_by(27)}) AS new_rows, sum(volume)::BIGINT AS total_volume,
       CASE new_rows WHEN 0 THEN 'kept' WHEN row_count THEN 'created' ELSE 'replaced' END AS action
FROM stock_prices GROUP BY 1, 2
"""

_TICK_IDENTITY_COLUMNS = "symbol, price, volume, timestamp"

CORRECTION_CYCLE = f"""
WITH early AS (SELECT * FROM stock_prices WHERE {_is_loaded_by(20)}),
{REPAIRED_TICKS_CTES.replace("stock_prices", "early")},
{BAD_TICKS_CTE},
remaining AS (SELECT {_TICK_IDENTITY_COLUMNS} FROM repaired ANTI JOIN bad USING (symbol, timestamp)),
extended AS (FROM remaining UNION ALL SELECT {_TICK_IDENTITY_COLUMNS} FROM stock_prices WHERE NOT {_is_loaded_by(20)}),
staged AS (
    SELECT 1 AS stage, {_TICK_IDENTITY_COLUMNS} FROM early
    UNION ALL SELECT 2, {_TICK_IDENTITY_COLUMNS} FROM repaired
    UNION ALL SELECT 3, * FROM remaining
    UNION ALL SELECT 4, * FROM extended
    UNION ALL SELECT 5, * FROM extended
),
{_DERIVED_CTE},
per_tick AS (
    SELECT stage, symbol, count(*) AS raw_rows, count(*) FILTER (deviation_pct > 1) AS spikes
    FROM rolling GROUP BY ALL
),
per_day AS (
    SELECT stage, symbol, count(*) AS vwap_rows, sum(ticks)::BIGINT AS vwap_ticks,
           sum(cents)::DOUBLE / 100 AS vwap_sum
    FROM days GROUP BY ALL
),
original AS (SELECT symbol, count(*) AS n FROM early GROUP BY ALL)
SELECT stage, symbol, raw_rows, vwap_rows, vwap_ticks, vwap_sum,
       CASE WHEN stage % 2 = 1 THEN spikes END AS spikes,
       CASE WHEN stage < 5 THEN coalesce(n, 0) ELSE 0 END AS original_rows
FROM per_tick JOIN per_day USING (stage, symbol) LEFT JOIN original USING (symbol)
"""
