"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

from hypothesis import HealthCheck, settings

from tickflow.sources.tables import create_small_dataframe

# Generate the same examples on every run, regardless of machine load.
DETERMINISTIC_SETTINGS = settings(
    deadline=None, derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)
DOCUMENT_SCHEMA = "doc_id long, text string"
_SYLLABLES = "ka lo mi ren tu sa vé ßor ña th ing er".split()
_STOPWORDS = "the of and a is to".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudowords mixed with stopwords."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOPWORDS)
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return stem + rng.choice(["", "", "", "", "", ",", ".", ".\n"])

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "x",
    "Two Words",
    "\x00\x00 nul \x00",
    "  blanks   at  both\n\n ends  ",
    "no\u00a0break \u2003 \u3000 \x85\n wide\u2028 \x1c blanks",
    "ÀÉÎ İstanbul ǅ 日本語のテキスト 🙂🙂 e\u0301",
    "it's 'll 12,345.67 end.<|endoftext|>, next <|endoftext|> <s> </s>",
    "mark\u2581inside \u2581\u2581 run",
    "a" * 3000,
    "echo " * 700,
]
# Edge-case texts, null ids, an id with two texts, a duplicate row, duplicate texts and a long text.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=100),
    (None, generate_text(1, 80)),
    (None, None),
    (7, generate_text(2, 80)),
    (7, generate_text(3, 80)),
    (8, generate_text(4, 80)),
    (8, generate_text(4, 80)),
    (9, generate_text(5, 80)),
    (-1, generate_text(5, 80)),
    (2**40, generate_text(6, 60_000)),
]
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score words row key_id spans count bits ids n_tokens matches host item document".split()


def create_partitioned_df(spark, rows, schema: str = DOCUMENT_SCHEMA):
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def collect_multiset(df, *columns: str) -> Counter:
    """Collect the given columns as a multiset of rows, converting lists to tuples."""
    rows = df.select(*columns).toArrow().to_pylist()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in r.values()) for r in rows
    )


def min_component_ids(ids: list, has_edge) -> list:
    """Return the smallest id in each row's connected component. `has_edge` takes row indices."""
    components = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if components[i] != components[j] and has_edge(i, j):
                components = [
                    components[j] if c == components[i] else c for c in components
                ]
    members = list(zip(ids, components))
    return [
        min((i for i, label in members if label == c and i is not None), default=None)
        for c in components
    ]
