"""Small test corpora. All texts, names and numbers are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "node",
    "given",
    "row_key",
    "digest",
    "kept",
    "count",
    "ids",
    "spans",
    "content",
    "a.b c",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two  words",
    "nul\x00byte and no-break space and more",
    "émoji 😀 and 中文 and İstanbul ǅ é",
    "it's <|endoftext|> and <|startoftext|>, <|ENDOFTEXT|> . ,  \n\n x",
)


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate words with skewed frequencies. Each seed produces a different sequence."""
    rng = random.Random(seed)
    syllables = "an be chi do el fa gu hö in jo ka lu mé no or pa".split()
    return [
        "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3, 3, 6))))
        for _ in range(n_words)
    ]


def text(seed: int, n_words: int = 60) -> str:
    return " ".join(generate_words(seed, n_words))


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with a null source and the conflicting columns."""
    columns = {
        "source": pa.nulls(len(rows), pa.string()),
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "n_chars": pa.array([row[1] and len(row[1]) or 0 for row in rows], pa.int64()),
    }
    extra_columns = dict.fromkeys(
        CONFLICTING_COLUMN_NAMES, pa.array(["extra"] * len(rows), pa.string())
    )
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple[int | None, str | None]]:
    """Number ``texts`` and the edge-case texts from 0, then append a duplicate of the first row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, text(-1_000_003))]
