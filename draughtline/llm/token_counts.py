"""Per-document token counts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draughtline.llm.bpe import SLICE_BYTES, load_encoder
from draughtline.llm.columns import sanitize_utf8, expand_struct
from draughtline.llm.tasks import apply_kernel


def count_tokens(
    docs: DataFrame, tokenizer_file: str | None = None, limit: int = 1024
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of the full text, and ``over_limit``.

    Pre-tokens known to be single tokens count as one, and only the rest go through BPE merging. No shuffle is needed.
    BOS and EOS tokens are not added, and a special token's string counts as one token. Null and empty texts have 0
    tokens, a text with exactly ``limit`` tokens is not over the limit, and duplicate rows are each counted. Existing
    ``n_tokens`` and ``over_limit`` columns are overwritten.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(load_encoder(tokenizer_file))

    def count(texts: pa.Array) -> list:
        return [encoder.value.count(texts)]

    counts_df = expand_struct(
        docs,
        apply_kernel(
            spark, count, "n_tokens long", sanitize_utf8(), slice_bytes=SLICE_BYTES
        ),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
