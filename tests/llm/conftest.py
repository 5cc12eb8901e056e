import gc

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_partitioned_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module", autouse=True)
def quick_collections():
    """Freeze the test run's objects so that garbage collection at task startup skips them."""
    gc.freeze()
    yield
    gc.unfreeze()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(create_partitioned_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_partitioned_df(spark, [])
