"""Small synthetic corpora and shared test helpers."""

import random
from collections import Counter

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
NULLS_LAST_KEY = float("inf")

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "id",
    "marks",
    "node",
    "bucket",
    "group",
    "rank",
    "digest",
    "rows",
    "a.b",
)
CONFLICTING_COLUMNS += (
    "_key",
    "_Facts",
    "_fields",
    "__fields",
    "_marks",
    "_rank",
    "_cell",
)


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text from random synthetic words, some containing multibyte characters."""
    word_ids = (rng.randrange(vocab_size) for _ in range(num_words))
    return " ".join(f"{'wé語x'[word_id % 4]}{word_id:x}" for word_id in word_ids)


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_texts(seed: int = 0) -> list[tuple]:
    """Return `(id, text)` rows covering edge cases.

    Includes duplicate texts, IDs and rows, shared passages, nulls and one very long text.
    """
    rng = random.Random(seed)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 60)
    other_text = random_text(rng, 40)
    rows = [
        (10 + n, f"{random_text(rng, n)} {passage}\n{random_text(rng, 30)}")
        for n in range(12)
    ]
    rows += [
        (40, base_text),
        (41, base_text),
        (42, replace_random_words(rng, base_text, 1)),
        (43, replace_random_words(rng, base_text, 25)),
    ]
    rows += [(50, None), (51, ""), (52, " \t\n"), (53, "one"), (54, "nul\0byte " * 30)]
    rows += [(55, "nul\0byte " * 9), (56, "a" * 400), (57, "a" * 50), (58, "a" * 49)]
    rows += [
        (60, other_text),
        (60, other_text),
        (60, f"{other_text} {passage}"),
        (-3, random_text(rng, 20)),
    ]
    rows += [(None, base_text), (None, random_text(rng, 30)), (None, None)]
    return [*rows, (70, f"{random_text(rng, 110_000)} {passage}")]


def make_documents_df(spark, rows, partitions: int = 3):
    """Create a DataFrame from `(id, text)` or longer rows, padding missing fields with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df, *extra_columns):
    """Add columns likely to cause name collisions, each with its own name as the value."""
    return df.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def to_multiset(rows, *columns) -> Counter:
    """Return the selected columns of the rows as a multiset of tuples."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def rank(doc_id):
    """Return a nulls-last sort key for an ID."""
    return NULLS_LAST_KEY if doc_id is None else doc_id


def label_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
