"""Small synthetic corpora and related test helpers."""

import random

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "host",
        "count",
        "place",
        "size",
        "lot",
        "block",
        "slot",
        "share",
        "kept",
    ),
    *(
        "score",
        "spans",
        "language",
        "fingerprint",
        "component_id",
        "start",
        "_slice",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "\n\n",
    "one",
    "Two Words",
    "1234 5678 !!!",
    "naïve Ünïcode 漢字 😀 no break\x1cseparators\x00 here",
    "same\nsame\r\nsame\n \n \nsame",
    "a b c a b c a b c d",
    "x" * 5000,
]


def prose(n_words, seed, syllables=("ka", "lo", "mi", "ren", "tu", "sa", "vo", "ne")):
    """Generate text from random synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)

    def generate_word():
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 3, 1])[0]
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + separator

    return "".join(generate_word() for _ in range(n_words)).strip()


def documents(spark, texts, lang="xx", source="web"):
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    rows = [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def collect_sorted_by_id(df, key="doc_id"):
    """Collect the rows as dicts, sorted by ``key``."""
    return sorted(df.toArrow().to_pylist(), key=lambda row: row[key])


def reference_connected_components(ids, edges):
    """Map each id to the minimum id in its connected component, using label propagation."""
    labels = {node: node for node in ids}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
