"""Helpers for building small test corpora. All text is synthetic."""

import random

import numpy as np
from pyspark.sql.functions import lit

from flagfall.runtime.literal import create_literal_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu är öl".split()

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "toxic",
        "spans",
        "fingerprint",
        "component_id",
        "salt",
        "leads",
        "rows",
        "matches",
        "item_id",
    ),
    *(
        "domain",
        "rate",
        "copies",
        "of",
        "row",
        "scan",
        "phrases",
        "host",
        "group",
        "chosen",
        "_share",
        "a.b",
    ),
)


def generate_text(num_words: int, seed: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(df, column=None):
    return {row.doc_id: row[column] if column else row for row in df.collect()}


def assert_gradients_match(weights, loss_and_gradients):
    """Compare each array's gradient with a central difference in a random direction."""
    rng = np.random.default_rng(1)
    weights = {
        name: values + rng.normal(0, 0.05, values.shape)
        for name, values in weights.items()
    }
    _, gradients = loss_and_gradients(weights)
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        delta = rng.normal(0, 1e-7, values.shape)
        loss_plus, loss_minus = (
            loss_and_gradients(weights | {name: values + sign * delta})[0]
            for sign in (1, -1)
        )
        np.testing.assert_allclose(
            (gradients[name] * delta).sum(),
            (loss_plus - loss_minus) / 2,
            rtol=1e-3,
            err_msg=name,
        )
