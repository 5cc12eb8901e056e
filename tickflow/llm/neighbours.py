"""Pair each document with the next one in `doc_id` order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, ifnull, lead, lit

from tickflow.plans.cuts import OWNED_COLUMN, SLICE_COLUMN, choose_slice_boundaries

SLICE_DOCUMENTS = 4000


def with_next_text(
    docs: DataFrame,
    ids: DataFrame | None = None,
    slice_documents: int = SLICE_DOCUMENTS,
) -> DataFrame:
    """Add `next_text` in ascending `doc_id` order, wrapping from the last document to the first.

    Texts are shuffled once into overlapping slices. Slice boundaries are sampled, so ids may be
    dense or sparse. Null texts become empty strings, null ids sort first, and text breaks ties.
    Pass `ids` to read the same `doc_id` column from a table that is cheaper to scan.
    """
    ids = (docs if ids is None else ids).select("doc_id")
    rows = docs.withColumn("text", ifnull("text", lit("")))
    min_id_row = ids.orderBy("doc_id").first()
    is_first = col("doc_id").eqNullSafe(min_id_row and min_id_row.doc_id)
    first_text = rows.filter(is_first).select("text").orderBy("text").limit(1).scalar()

    boundaries = choose_slice_boundaries(
        ids, ids.count(), [], ["doc_id"], 0, 1, slice_documents
    )
    if boundaries:
        sliced = boundaries.assign(rows).repartitionById(
            boundaries.slice_count, SLICE_COLUMN
        )
    else:
        sliced = rows.withColumns({SLICE_COLUMN: lit(0), OWNED_COLUMN: lit(True)})
    next_text = lead("text").over(
        Window.partitionBy(SLICE_COLUMN).orderBy("doc_id", "text")
    )
    return (
        sliced.withColumn("next_text", coalesce(next_text, first_text))
        .filter(OWNED_COLUMN)
        .drop(SLICE_COLUMN, OWNED_COLUMN)
    )
