import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_partitioned_df,
    generate_text,
    with_conflicting_columns,
)
from tickflow.plans.scratch import materialize

PASSAGE = generate_text(900, 70)
ITEM = generate_text(901, 20)


def generate_low_quality_text(seed: int) -> str:
    return " ".join(f"{word.upper()}!!" for word in generate_text(seed, 80).split())


CLEAN_ROWS = [(n, generate_text(n, 120)) for n in range(300, 330)]
LOW_QUALITY_ROWS = [(n, generate_low_quality_text(n)) for n in range(330, 350)]
INJECTED_ROWS = [
    (400, CLEAN_ROWS[0][1].replace(" ", "  ")),
    (401, f"{generate_text(401, 90)}\n{PASSAGE}"),
    (402, f"{PASSAGE}\n{generate_text(402, 90)}"),
    (403, f"{generate_text(403, 90)} {ITEM} {generate_text(404, 90)}"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1) for n, _ in CLEAN_ROWS[:20]] + [
        (n, 0) for n, _ in LOW_QUALITY_ROWS[:15]
    ]
    tables = {
        "documents": create_partitioned_df(
            spark, CLEAN_ROWS + LOW_QUALITY_ROWS + INJECTED_ROWS
        ).selectExpr("*", "length(text) n_chars"),
        "labels": create_partitioned_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_partitioned_df(
            spark, [(0, ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_expected_documents_and_passages(spark, data_dir):
    docs, dropped_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids_by_stage.append(
            {
                n
                for (n,) in collect_multiset(docs, "doc_id")
                - collect_multiset(output_df, "doc_id")
            }
        )
        docs = output_df
    assert dropped_ids_by_stage == [
        {n for n, _ in LOW_QUALITY_ROWS},
        {400},
        set(),
        {403},
    ]
    expected = [
        *CLEAN_ROWS,
        (401, generate_text(401, 90) + "\n"),
        (402, "\n" + generate_text(402, 90)),
    ]
    assert set(collect_multiset(docs, "doc_id", "text", "n_chars")) == {
        (n, t, len(t)) for n, t in expected
    }
    encoded_df = corpus_pipeline.run(spark, data_dir)
    assert set(collect_multiset(encoded_df, "doc_id", "round_trip")) == {
        (n, True) for n, _ in expected
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_input_columns_on_edge_case_rows(spark, data_dir, name, stage):
    docs = with_conflicting_columns(create_partitioned_df(spark, EDGE_CASE_ROWS))
    output_df = stage(spark, docs, data_dir)
    assert output_df.dtypes == docs.dtypes
    # Without labels, the quality stage drops only blank texts. Near-duplicate removal collapses
    # duplicates and blank texts; passage removal drops every copy of a fully repeated text.
    num_dropped = {"quality": 5, "near_copies": 6, "repeated_passages": 6}.get(name, 0)
    assert collect_multiset(output_df, "score", "spans", "document") == {
        ("mine",) * 3: len(EDGE_CASE_ROWS) - num_dropped
    }


def test_encode_returns_same_ids_with_and_without_verification(
    spark, odd_docs, data_dir
):
    verified_df, unverified_df = (
        corpus_pipeline.encode(spark, odd_docs, data_dir, verify)
        for verify in (True, False)
    )
    assert collect_multiset(verified_df, "doc_id", "ids") == collect_multiset(
        unverified_df, "doc_id", "ids"
    )
    assert collect_multiset(unverified_df, "round_trip") == {
        (None,): len(EDGE_CASE_ROWS)
    }


def test_stages_handle_empty_input(spark, no_docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, data_dir).isEmpty()
