"""Synthetic text and edge-case rows for the text corpus tests."""

from __future__ import annotations

import random
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"

# Syllables and function words for two synthetic languages.
SYLLABLES = {
    "xa": "ka lo mi ru te sa no pi we do".split(),
    "xb": "brö zün schä ost üml öff grä eck ärz ulf".split(),
}
FUNCTION_WORDS = {
    "xa": "ka no te do mi we".split(),
    "xb": "ost eck ulf zün öff ärz".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "xa") -> str:
    """Generate text in a synthetic language. Texts from different seeds share no long passages."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=3))

    return " ".join(generate_word() for _ in range(num_words))


def documents(
    spark: SparkSession, texts: list[str | None], lang: str = "xa"
) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return create_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, lang) for doc_id, text in enumerate(texts)],
    )


def by_id(df: DataFrame) -> list[dict]:
    """Collect all rows as dicts, sorted by ascending ``doc_id``."""
    return df.toArrow().sort_by("doc_id").to_pylist()


@cache
def stored(folder: str, table: str) -> list[dict]:
    """Read a Parquet table as dicts, sorted by its first column."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


EDGE_CASE_ROWS = [
    *(
        (doc_id, generate_text(doc_id, 120, lang), lang)
        for doc_id, lang in enumerate(["xa", "xb"] * 10)
    ),
    (20, None, "xa"),
    (21, "", "xb"),
    (22, " \n\t ", None),
    (23, generate_text(23, 120), None),
    (None, generate_text(24, 120), "xa"),
    (None, None, None),
    *[(25, generate_text(25, 120), "xa")] * 3,
    (26, generate_text(26, 120), "xa"),
    (26, generate_text(27, 120), "xa"),
    (-(2**63), "12345 \0 😀", "xa"),
    (28, generate_text(28, 200_000), "xa"),
    (29, "z" * 100_000, "xb"),
]
