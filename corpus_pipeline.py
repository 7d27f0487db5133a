"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the input schema. Every stage accepts an empty DataFrame.

    spark-submit corpus_pipeline.py /data/tables /data/sequences --location /data/stages
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draughtline.llm.decontamination import drop_contaminated
from draughtline.llm.language import filter_by_language_score, train_language_model
from draughtline.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from draughtline.llm.repeats import remove_repeats
from draughtline.llm.simhash import drop_near_duplicates
from draughtline.llm.tables import read_table
from draughtline.session import start_session
from draughtline.sources.scratch import materialize, scratch_scope
from draughtline.sources.store import Draft, open_version


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that match no known language.

    Texts that are null, empty, contain no letters or use an unknown script are dropped. A null ``lang`` or id does not
    exclude a row, a score of exactly 0.5 passes, and duplicate rows are preserved. Long texts are scored without
    truncation. All columns pass through unchanged, regardless of name.
    """
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, Hamming distance up to 3), keeping the smallest id in each cluster.

    Null ids sort last, content hashes break ties between equal ids, and exact duplicates collapse to one row. Null and
    empty texts form a single cluster. Long texts are hashed without truncation. All columns pass through unchanged,
    regardless of name.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_first: bool = False
) -> DataFrame:
    """Remove every occurrence of duplicated substrings of at least 400 bytes or more than 50 words.

    Documents left empty, such as duplicate rows, are dropped. Null and empty input texts are unchanged, and long texts
    are searched without truncation. ``n_chars``, if present, is updated to the remaining length. All other columns pass
    through unchanged, regardless of name. With ``keep_first``, the first occurrence of each passage is retained
    (ordered by ascending id, nulls last), and duplicate rows all get the same result.
    """
    deduped_df = remove_repeats(
        docs, min_bytes=400, min_words=51, keep_first=keep_first
    )
    length_type = dict(docs.dtypes).get("n_chars")
    return (
        deduped_df.withColumn(
            "n_chars", F.coalesce(F.length("text").cast(length_type), "n_chars")
        )
        if length_type
        else deduped_df
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table, regardless of position or text length.

    Null texts, empty texts and uncontaminated duplicates are kept. All columns pass through unchanged, regardless of
    name.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a 2048-token sequence.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end token,
    and a long text is split into as many chunks as needed. ``doc_id`` and ``text`` are the only input columns read or
    returned.
    """
    return pack_pieces(split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    location: str | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory.

    If ``location`` is given, results are checkpointed there instead and a later call resumes after the last completed
    stage. ``keep_first`` retains one copy of each duplicated passage. A location is tied to its input files and
    ``keep_first`` value; reusing it with different ones raises ``ValueError``.
    """
    stages = dict(STAGES)
    if keep_first:
        stages["suffix_array_dedup"] = partial(cut_repeated_passages, keep_first=True)
    docs = read_table(spark, sf_dir, "documents")
    if location is None:
        for name, stage in stages.items():
            docs = materialize(stage(spark, docs, sf_dir), name)
        return docs

    checkpoint = open_version(spark, location)
    fingerprint = _input_files_fingerprint(spark, sf_dir)
    if checkpoint.properties.get("inputs", fingerprint) != fingerprint:
        raise ValueError(f"the stages at {location} come from other input files")
    if (
        checkpoint.number
        and checkpoint.properties.get("keep_first", False) != keep_first
    ):
        raise ValueError(
            f"the stages at {location} were run with keep_first={not keep_first}"
        )
    for name, stage in stages.items():
        if name not in checkpoint.tables:
            draft = Draft(checkpoint)
            with scratch_scope(spark):
                draft.replace(name, stage(spark, docs, sf_dir))
            checkpoint = draft.publish(inputs=fingerprint, keep_first=keep_first)
        docs = checkpoint.read(name)
    return docs


def _input_files_fingerprint(spark: SparkSession, sf_dir: str) -> int | None:
    """Hash the paths, sizes and modification times of the input files without reading any data columns."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    ).alias("file")
    documents, benchmark = (
        read_table(spark, sf_dir, table).select(file_hash)
        for table in ("documents", "benchmark")
    )
    return documents.union(benchmark).distinct().agg(F.bit_xor("file")).first()[0]


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences as Parquet")
    parser.add_argument(
        "--location",
        help="folder that keeps each stage's result, so that a stopped run can resume",
    )
    parser.add_argument(
        "--keep-first",
        action="store_true",
        help="leave the first copy of each repeated passage",
    )
    options = parser.parse_args()
    packed_df = run(
        start_session(), options.tables, options.location, options.keep_first
    )
    assemble_sequences(packed_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
