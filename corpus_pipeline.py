"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the dataset directory. Every stage except
the last preserves its input columns and requires `doc_id`, `text` and `source`. Additional columns pass
through unchanged, regardless of their names.

Texts are never truncated. Null text is treated as empty, and null is a valid id or source. Ties are broken by
the smallest `doc_id`, so deduplication keeps the first row or copy. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from chaintally.llm import (
    minhash,
    mixing,
    packing,
    quality_classifier,
    queries,
    sentence_spans,
)
from chaintally.llm.frames import flatten_row
from chaintally.llm.tokens import Tokenizer
from chaintally.scratch import ScratchTables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the dataset's labelled documents."""
    return quality_classifier.drop_low_quality(
        docs, queries.quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (at least 80% similarity on five-word shingles)."""
    return minhash.drop_near_duplicates(
        docs, minhash.MinHashConfig(shingle_words=5, threshold=0.8)
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages and update `n_chars` if present. Drop documents emptied by the removal."""
    deduped_df = sentence_spans.remove_repeated_spans(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_unchanged = size("removed") == 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return flatten_row(
        deduped_df.filter(is_unchanged | (col("text") != "")), **updated_columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Copies keep their `doc_id`."""
    return mixing.mix_sources(docs, queries.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a 2048-token sequence.

    Copies of a repeated document are numbered in `copy` and are never packed into the same sequence.
    """
    return packing.pack(
        packing.tokenize_into_pieces(docs, Tokenizer(spark)),
        apart=("doc_id", "piece", "ids"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Each stage reads the previous stage's output from Parquet."""
    docs = queries.table(spark, sf_dir, "documents")
    stale_tables = []
    with ScratchTables(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*stale_tables)
            stale_tables = [docs]
        return scratch.keep(docs)
