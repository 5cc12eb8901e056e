"""Test conversation repair against a brute-force reference. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest

from tests.llm.corpora import create_partitioned_df, with_conflicting_columns
from tests.llm.dialogues import brute_force_repair, reference_report
from tests.support import collect_sorted_rows
from tickflow.llm import conversations
from tickflow.llm.conversations import repair_conversations, transcript_digests
from tickflow.llm.derivations import EditCosts, find_min_cost_routes, segment_repairs
from tickflow.session import overridden

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant"] * 4 + [
    "system",
    "system",
    "agent",
    "User",
    "tool",
    "",
    None,
]
TEXTS = [
    "Yes.",
    "Why?\n",
    "cut off",
    "Ö!",
    "so. ",
    " \t",
    "",
    None,
    "long " * 5000 + ".",
]


def disable_partition_coalescing(spark):
    return overridden(spark, "spark.sql.adaptive.coalescePartitions.enabled", False)


def test_short_conversations_match_brute_force_with_and_without_segmentation():
    fault_names = {"-": None, "t": "truncated", "b": "blank"}
    turn_types = ["s-", "u-", "a-", "?-", "st", "ut", "at", "ub"]
    for turns in (
        turns for size in range(1, 5) for turns in product(turn_types, repeat=size)
    ):
        initials, faults = map("".join, zip(*turns))
        expected = brute_force_repair(
            [(0, role, "") for role in initials], [fault_names[f] for f in faults]
        )
        (unsegmented,) = segment_repairs(initials, faults, True, True, EditCosts())
        assert (unsegmented.cost, unsegmented.audit) == expected[:2]
        last = len(turns) - 1
        segments = [
            segment_repairs(*row, n == 0, n == last, EditCosts())
            for n, row in enumerate(turns)
        ]
        (route,) = find_min_cost_routes(
            [[repair[:3] for repair in segment] for segment in segments]
        )
        assert (
            "".join(segment[n].audit for segment, n in zip(segments, route.choices))
            == unsegmented.audit
        )


def test_per_row_routes_match_segment_repairs_in_order():
    for turns in product(["s-", "u-", "a-", "?-", "at", "ub"], repeat=3):
        segments = [segment_repairs(*row, False, False, EditCosts()) for row in turns]
        actual = [
            (
                *route[:3],
                "".join(
                    segment[n].audit for segment, n in zip(segments, route.choices)
                ),
            )
            for route in find_min_cost_routes(
                [[repair[:3] for repair in segment] for segment in segments]
            )
        ]
        expected = segment_repairs(
            *map("".join, zip(*turns)), False, False, EditCosts()
        )
        for state in "^sua":
            assert [r for r in actual if r[0] == state] == [
                r[:4] for r in expected if r[0] == state
            ]


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        (1, "user", "Hello?"),
        (2, "user", "Good day"),
        (3, "user", "Is it late?"),
        (6, "assistant", " "),
        (7, "assistant", "No."),
        (8, "user", "Bye."),
    ]
    repairs = repair_conversations(
        create_partitioned_df(spark, [(9, *row) for row in rows], TURN_SCHEMA)
    )
    assert collect_sorted_rows(repairs.report()) == [
        (9, 2, 1, 1, 1, 4, 11, "KKDRKDKKI")
    ]
    assert collect_sorted_rows(repairs.turns().drop("conv_id")) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hello?", "K", 1),
        (2, "assistant", "Good day", "R", 2),
        (3, "user", "Is it late?", "K", 3),
        (4, "assistant", "No.", "K", 7),
        (5, "user", "Bye.", "K", 8),
        (6, "assistant", "", "I", None),
    ]


@pytest.mark.parametrize(("segment_rows", "fan_in"), [(1024, 256), (3, 256), (2, 4)])
def test_edge_case_conversations_match_brute_force(spark, segment_rows, fan_in):
    rng, rows = random.Random(3), []
    for conv_id in [None, *range(150)]:
        for index in range(70 if conv_id == 7 else rng.randint(1, 9)):
            turn = rng.choice([index, index, index, 2 * index, 1, None])
            text = rng.choice([f"Turn {index}.", rng.choice(TEXTS)])
            rows += [(conv_id, turn, rng.choice(ROLES), text)] * rng.choice(
                [1, 1, 1, 2]
            )
    rows_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        rows_by_id[conv_id].append((turn, role or "", text or ""))

    turns = with_conflicting_columns(
        create_partitioned_df(spark, rows, TURN_SCHEMA)
    ).selectExpr("*", "1 place", "2 audit")
    with disable_partition_coalescing(spark):
        repairs = repair_conversations(turns, segment_rows=segment_rows, fan_in=fan_in)
    digests = dict(transcript_digests(repairs.turns()).collect())
    actual = {
        key: (*metrics, digests.get(key))
        for key, *metrics in repairs.report().collect()
    }
    assert actual.keys() == rows_by_id.keys()
    for conv_id, conv_rows in rows_by_id.items():
        *metrics, digest = reference_report(conv_rows)
        assert actual[conv_id] == (*metrics, digest if metrics[-1].strip("D") else None)
    assert repairs.segments.selectExpr("max(size(serials))").first()[0] <= segment_rows


def test_large_conversation_with_duplicates_is_segmented(spark):
    role = "IF(id % 2 = 0, 'user', 'assistant')"
    text = "concat('Turn ', id, '.')"
    turns = spark.range(6000).selectExpr("1L", "id", role, text)
    duplicates = spark.range(20_000).selectExpr("1L", "0L", "'user'", "'Turn 0.'")
    repairs = repair_conversations(
        turns.union(duplicates).toDF("conv_id", "turn", "role", "text")
    )
    audit = "K" + "D" * 20_000 + "K" * 5999
    assert collect_sorted_rows(repairs.report()) == [
        (1, 0, 0, 20_000, 0, 20_000, 60_000, audit)
    ]
    assert repairs.turns().filter("turn = source_turn").count() == 6000
    assert repairs.segments.count() > 25


def test_fan_in_limits_segments_aggregated_per_row(spark, monkeypatch):
    level_stats = []
    materialize = conversations.materialize

    def materialize_spy(df, name):
        materialized = materialize(df, name)
        if "members" in materialized.columns:
            level_stats.append(
                materialized.selectExpr("max(size(members))", "count(*)").first()
            )
        return materialized

    monkeypatch.setattr(conversations, "materialize", materialize_spy)
    roles = random.Random(5).choices(["user", "assistant", "system"], k=3000)
    rows = [(None, turn, role, f"Turn {turn}.") for turn, role in enumerate(roles)]
    with disable_partition_coalescing(spark):
        repairs = repair_conversations(
            create_partitioned_df(spark, rows, TURN_SCHEMA), segment_rows=8, fan_in=12
        )
    assert (
        len(level_stats) == 2
        and max(size for size, _ in level_stats) == 12 >= level_stats[-1][1]
    )

    (expected,) = segment_repairs(
        "".join(role[0] for role in roles), "-" * 3000, True, True, EditCosts()
    )
    assert collect_sorted_rows(repairs.report(), "cost", "audit") == [
        (expected.cost, expected.audit)
    ]
    assert collect_sorted_rows(repairs.turns(), "turn", "edit") == [
        *enumerate(expected.audit.replace("D", ""))
    ]


def test_empty_input_and_extreme_turn_numbers(spark):
    empty_repairs = repair_conversations(create_partitioned_df(spark, [], TURN_SCHEMA))
    assert (
        empty_repairs.report().isEmpty()
        and transcript_digests(empty_repairs.turns()).isEmpty()
    )
    rows = [(1, -(2**63), "user", "First?"), (1, 2**63 - 1, "assistant", "Last.")]
    assert collect_sorted_rows(
        repair_conversations(create_partitioned_df(spark, rows, TURN_SCHEMA)).report()
    ) == [(1, None, 0, 0, 0, 0, 0, "KK")]


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="inserting must cost"):
        EditCosts(insert=0)
