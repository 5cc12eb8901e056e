"""Repair conversations into an optional system turn followed by complete user-assistant pairs.

Input rows have `conv_id`, `turn`, `role` and `text`. Faults are detected with aggregates and joins.
Each row is then encoded as a role code and a fault code, and conversations are split into bounded
segments that `derivations` repairs in parallel. Segment costs are tree-aggregated with bounded
fan-in and the selected repairs are propagated back down, so no task has to hold a long
conversation, or even one row for each of its segments.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    get,
    ifnull,
    inline_outer,
    isnull,
    least,
    left,
    lit,
    posexplode,
    regexp_count,
    replace,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow.functions.exact import WIDE_DECIMAL, int_div
from tickflow.llm import derivations
from tickflow.llm.batches import to_python_objects, limit_arrow_batches
from tickflow.llm.derivations import (
    ASSISTANT,
    DELETE,
    INSERT,
    KEEP,
    SYSTEM,
    USER,
    EditCosts,
)
from tickflow.llm.ordering import numbered, placed, with_neighbours
from tickflow.llm.rows import with_struct_fields
from tickflow.plans.lookups import lookup_table
from tickflow.plans.scratch import materialize

SEGMENT_ROWS = 1024
# Maximum number of segments combined in one route search.
FAN_IN = 256
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Row fault codes, in order of precedence.
FAULTS = {
    "blank": derivations.BLANK,
    "duplicate": derivations.DUPLICATE,
    "truncated": derivations.TRUNCATED,
}
_BLANKS = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_INVALID_ROLE_PAIR_PATTERN = "(?!su|ua|au).(?=.)"
_REPAIRS_SCHEMA = "array<struct<entry: string, exit: string, cost: long, audit: string, states: string>>"
_ROUTES_SCHEMA = (
    "array<struct<entry: string, exit: string, cost: long, choices: array<int>>>"
)
_SHAPE_CACHE_SIZE = _DIGESTS_PER_BATCH = 1024


def _digest(*columns: Column | str) -> Column:
    return unhex(sha2(to_json(struct(*columns)), 256))


def _materialize_turns(turns: DataFrame) -> DataFrame:
    role, text = (ifnull(name, lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text).withColumns(
        {
            "wording": _digest("conv_id", "role", "text"),
            "ending": right(rtrim("text", lit(_BLANKS)), lit(1)),
        }
    )
    return numbered(rows, "turns")


def _encode_roles_and_faults(rows: DataFrame) -> DataFrame:
    """Return each row's position (`place`), role code (`initial`) and first matching `fault`."""
    # Include the text in the sort only where it is needed as a tie-breaker.
    keyed = rows.withColumn("slot", xxhash64("conv_id", "turn", "role"))
    tie_flags = keyed.groupBy("slot").agg(
        (F.min("wording") != F.max("wording")).alias("is_tied")
    )
    flagged = keyed.join(
        lookup_table(tie_flags.where("is_tied"), "tied-turns"), "slot", "left"
    )
    flagged = flagged.withColumn("text", when(col("is_tied"), col("text")))
    initial = left("role", lit(1))
    role_code = (
        when(initial.isin(SYSTEM, USER, ASSISTANT), initial)
        .otherwise("?")
        .alias("initial")
    )
    sort_keys = ["conv_id", "turn", "role", "text", "serial"]
    ordered = placed(
        flagged, sort_keys, "conv_id", "turn", "serial", "wording", "ending", role_code
    )

    aggs = F.min("place").alias("original"), count("*").alias("copies")
    duplicates = (
        ordered.groupBy("wording").agg(*aggs).where(col("copies") > 1).drop("copies")
    )
    fault = (
        when(col("ending") == "", derivations.BLANK)
        .when(col("place") > col("original"), derivations.DUPLICATE)
        .when(~col("ending").isin(*_SENTENCE_ENDS), derivations.TRUNCATED)
        .otherwise(derivations.SOUND)
    )
    joined = ordered.join(lookup_table(duplicates, "repeated-turns"), "wording", "left")
    return joined.select(
        "conv_id", "place", "turn", "serial", "initial", fault.alias("fault")
    )


def _split_into_segments(encoded: DataFrame, segment_rows: int) -> DataFrame:
    """Split conversations into segments of at most `segment_rows` rows, with per-segment counts."""
    grouped = encoded.groupBy(
        "conv_id", int_div(col("place"), segment_rows).alias("part")
    ).agg(
        F.min("place").alias("segment"),
        sort_array(collect_list(struct("place", "serial", "initial", "fault"))).alias(
            "rows"
        ),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        size(collect_set("turn")).alias("turns"),
    )
    content_cols = {
        "serials": col("rows.serial"),
        "initials": array_join("rows.initial", ""),
        "faults": array_join("rows.fault", ""),
    }
    segments = materialize(
        grouped.withColumns(content_cols).drop("rows", "part"), "segments"
    )

    edge = struct(
        "conv_id", "segment", "last_turn", right("initials", lit(1)).alias("last")
    )
    edges = segments.select("conv_id", "segment", "first_turn", edge.alias("edge"))
    prev_edge, next_edge = (
        when(col(side)["conv_id"].eqNullSafe(col("conv_id")), col(side))
        for side in ("before", "after")
    )
    boundaries = with_neighbours(edges, "segment", "edge").select(
        "segment",
        prev_edge["last"].alias("initial_before"),
        (prev_edge["last_turn"] == col("first_turn")).alias("shares_a_turn"),
        next_edge["segment"].alias("next_segment"),
    )
    boundaries = lookup_table(
        boundaries.dropna("all", subset=boundaries.columns[1:]), "segment-borders"
    )
    role_sequence = concat_ws("", "initial_before", "initials")
    summary_cols = {
        "turns": col("turns") - when(col("shares_a_turn"), 1).otherwise(0),
        "illegal": regexp_count(role_sequence, lit(_INVALID_ROLE_PAIR_PATTERN)),
        "opens": isnull("initial_before"),
        "closes": isnull("next_segment"),
    }
    return (
        segments.join(boundaries, "segment", "left")
        .withColumns(summary_cols)
        .drop(*boundaries.columns[1:])
    )


def _count(codes: Column | str, code: str) -> Column:
    return F.length(codes) - F.length(replace(codes, lit(code)))


def _select_segment_repairs(segments: DataFrame, span: int, fan_in: int) -> DataFrame:
    """Return each `segment`'s index into `options` (`choice`) and first output turn (`offset`).

    A conversation has at most one segment per bucket of `span` positions. If any conversation has
    more than `fan_in` segments, adjacent segments are merged and resolved recursively first.
    """

    def compute_routes(blocks: pa.Array) -> pa.Array:
        get_transition = itemgetter("entry", "exit", "cost")
        transitions = (
            [list(map(get_transition, segment)) for segment in block.as_py()]
            for block in blocks
        )
        routes = [
            [route._asdict() for route in derivations.find_min_cost_routes(t)]
            for t in transitions
        ]
        return pa.array(routes)

    def route_to_option(route: Column) -> Column:
        lengths = zip_with("members.options", route["choices"], get)["length"]
        length = aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x)
        return route.dropFields("choices").withField("length", length)

    is_root = segments.groupBy("conv_id").count().where(col("count") > fan_in).isEmpty()
    block = lit(0) if is_root else int_div(col("segment"), span * fan_in)
    blocks = (
        segments.groupBy("conv_id", block.alias("block"))
        .agg(sort_array(collect_list(struct("segment", "options"))).alias("members"))
        .withColumn("segment", get("members.segment", 0))
        .withColumn(
            "routes", arrow_udf(compute_routes, _ROUTES_SCHEMA)("members.options")
        )
    )
    if is_root:
        blocks = blocks.withColumns({"choice": lit(0), "offset": lit(0)})
    else:
        blocks = materialize(blocks, "segment-routes")
        merged = blocks.select(
            "conv_id", "segment", transform("routes", route_to_option).alias("options")
        )
        blocks = blocks.join(
            _select_segment_repairs(merged, span * fan_in, fan_in), "segment"
        )

    choices = get("routes", col("choice"))["choices"]
    members = zip_with(
        "members", choices, lambda member, choice: member.withField("choice", choice)
    )
    length = get("options", col("choice"))["length"]
    local_offset = (
        F.sum(length).over(Window.partitionBy("block").orderBy("segment")) - length
    )
    exploded = blocks.select(
        col("segment").alias("block"), "offset", inline_outer(members)
    )
    selected = exploded.select(
        "segment", "choice", (col("offset") + local_offset).alias("offset")
    )
    return lookup_table(selected, "repair-choices")


def _repair_segments(
    segments: DataFrame, costs: EditCosts, segment_rows: int, fan_in: int
) -> DataFrame:
    """Add each segment's `cost`, `audit` and `states` from its conversation's optimal repair.

    `offset` is the number of repaired turns before the segment.
    """

    def compute_repairs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Cache results because most conversations share a few shapes (role and fault patterns).
        @lru_cache(_SHAPE_CACHE_SIZE)
        def get_repairs(**shape) -> list[dict]:
            return [
                repair._asdict()
                for repair in derivations.segment_repairs(**shape, costs=costs)
            ]

        for shapes in batches:
            yield pa.array([get_repairs(**shape) for shape in shapes.to_pylist()])

    shape = struct("initials", "faults", "opens", "closes")
    candidates = segments.withColumn(
        "repairs", arrow_udf(compute_repairs, _REPAIRS_SCHEMA)(shape)
    )
    candidates = materialize(candidates, "segment-repairs")

    def repair_to_option(repair: Column) -> Column:
        length = F.length(repair["audit"]) - _count(repair["audit"], DELETE)
        return repair.dropFields("audit", "states").withField("length", length)

    options = transform("repairs", repair_to_option).alias("options")
    multi_segment = candidates.where("NOT (opens AND closes)").select(
        "conv_id", "segment", options
    )
    selected = candidates.join(
        _select_segment_repairs(multi_segment, segment_rows, fan_in), "segment", "left"
    )
    selected = selected.fillna(0, ["choice", "offset"])
    best_repair = get("repairs", col("choice"))
    return with_struct_fields(selected, best_repair, "cost", "audit", "states").drop(
        "repairs", "choice"
    )


@dataclass(frozen=True)
class ConversationRepairs:
    """The materialized input `rows` and their `segments`, each with its selected repair."""

    rows: DataFrame
    segments: DataFrame

    def report(self) -> DataFrame:
        """Return each conversation's fault counts and the `cost` and `audit` of its repair.

        `gaps` counts missing turn numbers between the minimum and maximum, and is null on 64-bit
        overflow. `blank`, `duplicate` and `truncated` count rows by their first matching fault.
        `illegal` counts adjacent role pairs other than system-user, user-assistant and
        assistant-user.

        `audit` has one character per edit and is only aggregated if the column is read. Drop it
        when a single conversation may have hundreds of millions of rows.
        """
        turn_span = F.max("last_turn").cast(WIDE_DECIMAL) - F.min("first_turn") + 1
        audits = sort_array(collect_list(struct("segment", "audit")))["audit"]
        return self.segments.groupBy("conv_id").agg(
            (ifnull(turn_span, lit(0)) - F.sum("turns")).try_cast("long").alias("gaps"),
            *(
                F.sum(_count("faults", code)).alias(name)
                for name, code in FAULTS.items()
            ),
            F.sum("illegal").alias("illegal"),
            F.sum("cost").alias("cost"),
            array_join(audits, "").alias("audit"),
        )

    def turns(self) -> DataFrame:
        """Return the repaired rows with `turn` renumbered from 0, plus `edit` and `source_turn`."""
        step, edit = col("step"), col("edit")
        prior_edits = left("audit", step)
        # Inserted turns use an adjacent row's join key, since null keys would skew into one task.
        row_index = least(step - _count(prior_edits, INSERT), size("serials") - 1)
        edits = (
            self.segments.select(
                "*", posexplode(split("audit", "")).alias("step", "edit")
            )
            .where(edit != DELETE)
            .select(
                get("serials", row_index).alias("serial"),
                (col("offset") + step - _count(prior_edits, DELETE)).alias("new_turn"),
                edit,
                substr("states", step + 1, lit(1)).alias("speaker"),
            )
        )
        new_role = when(col("speaker") == USER, ROLES[USER]).otherwise(ROLES[ASSISTANT])
        return self.rows.join(lookup_table(edits, "turn-edits"), "serial").select(
            "conv_id",
            col("new_turn").alias("turn"),
            when(edit == KEEP, col("role")).otherwise(new_role).alias("role"),
            when(edit == INSERT, "").otherwise(col("text")).alias("text"),
            edit,
            when(edit != INSERT, col("turn")).alias("source_turn"),
        )


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_rows: int = SEGMENT_ROWS,
    fan_in: int = FAN_IN,
) -> ConversationRepairs:
    """Find each conversation's minimum-cost edits, breaking ties lexicographically by edit code.

    A row can be kept (K), reassigned to the user or assistant role (R) or deleted (D), and an empty
    user or assistant turn can be inserted (I). Roles are matched by their first letter. Blank rows
    and duplicates (same role and text as an earlier row) are always deleted. A row is considered
    truncated unless it ends in `.`, `!` or `?`.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated as
    empty, rows with a null `conv_id` form one conversation, and other columns are ignored. Empty
    input produces no rows. `segment_rows` and `fan_in` only affect how the work is partitioned.
    """
    if segment_rows < 1 or fan_in < 2:
        raise ValueError("a segment needs a row at least, and fan_in must be 2 or more")
    rows = _materialize_turns(turns)
    segments = _split_into_segments(_encode_roles_and_faults(rows), segment_rows)
    return ConversationRepairs(
        rows, _repair_segments(segments, costs, segment_rows, fan_in)
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return the `sha256` of each conversation's `role:text` lines, ordered by turn.

    Turn numbers must be unique within a conversation. Partial hashes cannot be merged, so lines
    are streamed through the hash instead of being collected in memory.
    """
    schema = StructType([turns.schema["conv_id"]]).toNullable().add("sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        lines = (
            line
            for b in batches
            for line in zip(b[0].to_pylist(), to_python_objects(b[1]))
        )
        for conv_id, conv_lines in groupby(lines, itemgetter(0)):
            digest = hashlib.sha256(next(conv_lines)[1])
            for _, line in conv_lines:
                digest.update(b"\n" + line)
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    limit_arrow_batches(turns.sparkSession)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    line = concat_ws(":", "role", "text").cast("binary")
    return ordered.select("conv_id", line.alias("line")).mapInArrow(
        hash_partition, schema
    )
