"""Tick message serialization, schema validation and schema drift detection."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    split,
    struct,
    to_json,
    unix_micros,
    when,
)

from tickflow.functions.exact import parse_price
from tickflow.functions.strict_json import (
    member,
    get_json_text,
    get_json_type,
    with_json_members,
)
from tickflow.functions.utc import MICROS_PER_SECOND, parse_iso_timestamp, utc_date
from tickflow.plans.fence import with_pushdown_barrier
from tickflow.schemas import BUS_POSITION, TICK, TICK_COLUMNS

# Required JSON type of each event field, unless the field is null or missing.
EVENT_FIELD_TYPES = {
    "symbol": "string",
    "price": "number",
    "volume": "number",
    "change_percent": "string",
    "timestamp": "string",
}

# Fast path: nearly all messages use the publisher's layout (these five keys in order, no escapes).
# A matching message is valid JSON, and splitting it on quotes is much faster than parsing it.
_STRING_PATTERN = r'"[^"\\\x00-\x1f]*+"'
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d{0,17})"
_FAST_PATH_PATTERN = (
    rf'\A\{{"symbol": ?{_STRING_PATTERN}, ?"price": ?{_INTEGER_PATTERN}(?:\.\d{{1,18}})?, ?"volume": ?{_INTEGER_PATTERN},'
    rf' ?"change_percent": ?{_STRING_PATTERN}, ?"timestamp": ?{_STRING_PATTERN}\}}\z'
)
_FAST_PATH_FIELDS = {
    "symbol": "parts[3]",
    "price": "btrim(parts[6], ': ,')",
    "volume": "btrim(parts[8], ': ,')",
    "change_percent": "parts[11]",
    "timestamp": "parts[15]",
}
_FAST_PATH_EXAMPLE = (
    '{"symbol":"","price":0,"volume":0,"change_percent":"","timestamp":""}'
)


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON `value`. Times are UTC and omit the zone and zero fractions."""

    def serialize(fraction_format: str) -> Column:
        options = {
            "ignoreNullFields": "false",
            "timeZone": "UTC",
            "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss{fraction_format}",
        }
        return to_json(struct(*TICK_COLUMNS), options)

    is_whole_second = pmod(unix_micros("timestamp"), lit(MICROS_PER_SECOND)) == 0
    return events.select(
        when(is_whole_second, serialize(""))
        .otherwise(serialize(".SSSSSS"))
        .alias("value")
    )


def decode_events(messages: DataFrame) -> DataFrame:
    """Deserialize the output of `encode_events`. Use `parse_messages` for any other source."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
    return messages.select(inline(array(from_json("value", TICK, options))))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed tick columns and a rejection `reason`, which is null for valid messages.

    Unknown fields are ignored regardless of size or depth, and duplicate keys use the last value.
    Prices are rounded directly from their decimal text. Invalid messages never fail the job.
    Supports streaming DataFrames.
    """
    value = col("value")
    is_fast_path = isnotnull("parts")
    members = col("members")
    tokenized = messages.withColumn(
        "parts", when(value.rlike(_FAST_PATH_PATTERN), split(value, '"'))
    )
    extracted = with_json_members(tokenized, when(~is_fast_path, value))
    extracted = extracted.withColumns(
        {name: member(members, name) for name in EVENT_FIELD_TYPES}
    )

    type_mismatches = (
        ~get_json_type(col(name)).isin("null", expected_type)
        for name, expected_type in EVENT_FIELD_TYPES.items()
    )
    raw_fields = extracted.select(
        *messages.columns,
        *(
            when(is_fast_path, expr(fast_path_expr))
            .otherwise(get_json_text(col(name)))
            .alias(name)
            for name, fast_path_expr in _FAST_PATH_FIELDS.items()
        ),
        when(is_fast_path, None)
        .when(members.isNull(), "malformed")
        .when(reduce(or_, type_mismatches), "wrong_type")
        .alias("reason"),
    )
    typed = raw_fields.withColumns(
        {
            "price": parse_price("price"),
            "volume": col("volume").try_cast("long"),
            "has_volume": isnotnull("volume"),
            "timestamp": parse_iso_timestamp("timestamp"),
        }
    )
    reason = expr("""CASE WHEN reason IS NOT NULL THEN reason
                WHEN has_volume AND volume IS NULL THEN 'wrong_type'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN price IS NULL OR price <= 0 THEN 'bad_price'
                WHEN timestamp IS NULL THEN 'bad_timestamp' END""")
    validated = typed.withColumn("reason", reason).drop("has_volume")
    return with_pushdown_barrier(validated, *TICK_COLUMNS, "reason")


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the ticks from valid messages, with their message bus positions."""
    return parsed.filter(isnull("reason")).select(*TICK_COLUMNS, *BUS_POSITION.names)


def rejected(parsed: DataFrame) -> DataFrame:
    """Return invalid messages with their original payload and first matching rejection reason."""
    return parsed.filter(isnotnull("reason")).select(
        *BUS_POSITION.names, "value", "reason"
    )


def parse_valid_ticks(messages: DataFrame) -> DataFrame:
    """Parse messages and keep the valid ticks."""
    return accepted(parse_messages(messages))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level fields and JSON types seen each day and whether they match the schema."""
    # Fast-path messages all have the same fields and types, so one example can represent them all.
    payload = when(
        col("value").rlike(_FAST_PATH_PATTERN), _FAST_PATH_EXAMPLE
    ).otherwise(col("value"))
    payload_counts = messages.groupBy(
        utc_date("enqueued_at").alias("date"), payload.alias("text")
    ).agg(count("*").alias("messages"), F.min("enqueued_at").alias("first_seen"))
    members = col("members")
    field_names = array_distinct(array_compact(members["name"]))
    expected_fields = [
        f"{name} {expected_type}" for name, expected_type in EVENT_FIELD_TYPES.items()
    ]
    return (
        with_pushdown_barrier(
            with_json_members(payload_counts, col("text")).drop("text"), "members"
        )
        .withColumn("field", explode(field_names))
        .withColumn("last", member(members, col("field")))
        .groupBy("date", "field", get_json_type(col("last")).alias("json_type"))
        .agg(
            F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen")
        )
        .withColumn(
            "expected", concat_ws(" ", "field", "json_type").isin(expected_fields)
        )
    )
