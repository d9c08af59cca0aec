"""Synthetic texts and document DataFrame builders for tests."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "document host content parts part found frequent count lane lanes hot_key kept score "
    "statistics label priority fingerprint identity leader leads spread digest locator first "
    "row_index ids position key payload original page blocks state after n_words"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "two words",
    "12345 !?",
    "No break and wide spaces\x1cstay\x85inside words",
    "Émile ÉMILE İstanbul 漢字 🙂🙂 a\x00b",
    "  leading and trailing  \n\n",
]


def generate_text(seed, num_words, syllables="ba de ki lo mu na pe ri so tu"):
    """Generate deterministic text from random pseudo-words, 12 per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, num_words, 12))


def documents(spark, rows):
    """Create a documents DataFrame from tuples, dicts or plain texts (with the index as doc_id)."""
    rows = [
        (n, row) if isinstance(row, str | None) else row for n, row in enumerate(rows)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
