"""Detect license text in documents by template matching. Requires no shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from tickflow.llm.batches import (
    unflatten_binary,
    flatten_binary,
    lists,
    make_batched_text_udf,
)
from tickflow.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES
from tickflow.llm.rows import with_struct_fields
from tickflow.llm.templates import OTHER, Automaton
from tickflow.llm.tokens import find_tokens, lower_ascii

# Number of matched mandatory words that halves the gap between the score and 1.
_SCORE_HALVING_WORDS = 3
_MATCH_FIELDS = {
    "template": "int",
    "label": "string",
    "first_word": "long",
    "end_word": "long",
    "mandatory_words": "int",
}


class _LicenseScanner:
    def __init__(self, templates: Sequence[tuple[str, str]]):
        vocabulary: dict[str, int] = {}
        self._labels = pa.array([label for label, _ in templates], pa.string())
        self._automata = [Automaton(markup, vocabulary) for _, markup in templates]
        self._vocabulary = pa.array(
            [word.encode() for word in vocabulary], pa.large_binary()
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_binary(texts)
        tokens = find_tokens(data, text_offsets)
        # Splitting at these offsets yields alternating words and separators.
        split_offsets = np.append(
            np.column_stack([tokens.starts, tokens.ends]).ravel(), len(data)
        )
        words = unflatten_binary(lower_ascii(data), split_offsets).take(
            np.arange(len(tokens.starts)) * 2
        )
        word_ids = (
            pc.index_in(words, value_set=self._vocabulary).fill_null(OTHER).to_numpy()
        )
        text_indices = tokens.owners()
        text_ends = tokens.bounds[text_indices + 1]

        spans = [automaton.find(word_ids, text_ends) for automaton in self._automata]
        starts, ends = map(np.concatenate, zip(*spans))
        template_ids = np.repeat(
            np.arange(len(spans), dtype=np.int32), [len(s) for s, _ in spans]
        )
        order = starts.argsort(kind="stable")
        starts = starts[order]
        ends = ends[order]
        template_ids = template_ids[order]
        text_starts = tokens.bounds[text_indices[starts]]
        mandatory_counts = np.array(
            [automaton.mandatory_words for automaton in self._automata], np.int32
        )
        positions = starts - text_starts, ends - text_starts
        fields = (
            template_ids,
            self._labels.take(template_ids),
            *positions,
            mandatory_counts[template_ids],
        )
        matches = pa.StructArray.from_arrays(fields, list(_MATCH_FIELDS))
        columns = np.diff(tokens.bounds), lists(
            matches, starts.searchsorted(tokens.bounds)
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "matches"])


def format_labels(matches: Column) -> Column:
    """Return the distinct labels in `matches` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = BASE_PHRASES + NOTICE_TEMPLATES,
) -> DataFrame:
    """Scan for (label, markup) templates and add `n_words`, `matches`, `labels` and `score`.

    Each match holds the template's index and label, the zero-based `first_word` and `end_word`, and
    the `mandatory_words` count. All matches are listed in text order, including overlapping ones.
    `score` increases from 0 towards 1 with the highest `mandatory_words` among the matches.
    A null or empty text has no words, matches or labels, and a score of 0.
    """
    if not templates:
        raise ValueError("there are no templates to scan for")
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _MATCH_FIELDS.items()
    )
    schema = f"n_words long, matches array<struct<{fields}>>"
    scan_result = make_batched_text_udf(_LicenseScanner(templates).scan, schema)("text")
    matches = col("matches")
    max_mandatory_words = coalesce(array_max(matches["mandatory_words"]), lit(0))
    return with_struct_fields(docs, scan_result, "n_words", "matches").withColumns(
        {
            "labels": format_labels(matches),
            "score": 1 - F.pow(0.5, max_mandatory_words / _SCORE_HALVING_WORDS),
        }
    )
