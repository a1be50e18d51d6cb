"""Report queries that run each operator with production settings on a full table from a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    crc32,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    zip_with,
)

from chaintally.llm import (
    chat_trees,
    embedding_dedup,
    license_scan,
    long_conversations,
    minhash,
    mixing,
    packing,
    quality_classifier,
    repetition,
    sentence_spans,
    suffix_dedup,
    url_filter,
    whitening,
)
from chaintally.llm.boosted_trees import Forest
from chaintally.llm.frames import utf8
from chaintally.llm.tokens import Tokenizer
from chaintally.llm.url_filter import ALLOW, BLOCK, SiteRule
from chaintally.session import scratch_table

MIXTURE = mixing.MixtureConfig(weights=(5, 2, 1))
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a dataset directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Encode conversations as prefix trees, then decode them and hash each one's turns and loss text."""
    tokenizer = Tokenizer(turns.sparkSession)
    conversations = chat_trees.decode_conversations(
        chat_trees.build_prefix_trees(turns, tokenizer), tokenizer
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the 2048-token sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(
        table(spark, data_dir, "documents"), Tokenizer(spark)
    )
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def texts_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen spans removed, plus the removed byte and span counts."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_spans.remove_repeated_spans(documents).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sentence_bytes AS n_removed_as_sentences",
    )


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and cluster within its label, at a cosine threshold of 0.93."""
    return embedding_dedup.find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in previously seen 100-byte substrings, and hash the remaining text."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = length(utf8("text")).cast("long")
    return suffix_dedup.remove_repeated_substrings(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the site rules, falling back to rules mined from labelled pages.

    A page is a bad example if the label with its id is toxic or low quality, and a good one if it is neither.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    labels = table(spark, data_dir, "labels").selectExpr(
        "doc_id AS page_id", "quality = 0 OR toxic = 1 AS bad"
    )
    examples = pages.join(labels, "page_id")
    classified_df = url_filter.classify_urls(
        pages, SITE_RULES, url_filter.mine_rules(examples)
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, data_dir: str) -> Forest:
    """Train the quality classifier on a dataset's labels, holding out a third for evaluation."""
    labels = table(spark, data_dir, "labels").filter(~_is_held_out())
    return quality_classifier.fit_classifier(
        table(spark, data_dir, "documents"), labels
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    scored_df = quality_classifier.score_quality(
        table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a Jaccard similarity threshold of 0.8."""
    return minhash.find_near_duplicate_classes(
        table(spark, data_dir, "documents"), minhash.MinHashConfig(shingle_words=2)
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filters."""
    return repetition.flag_repetitive_documents(
        table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2 and 1."""
    plan_df = mixing.plan_mix(table(spark, data_dir, "documents"), MIXTURE)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """Return each conversation's errors and minimum-cost repair, with a digest of its repaired `role:text` lines."""
    return long_conversations.compute_digests(long_conversations.repair_in_parts(turns))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and labels of each document's license mentions, and the labels of its license notices."""
    return license_scan.scan_licenses(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "bigint(size(matches)) AS n_matches",
    )


def compute_whitened_components(
    vectors: DataFrame, max_components: int = 32
) -> DataFrame:
    """Return one row per integer `embedding` and leading component, with the fit's sample count and measured error.

    `deviation` is the exact sum of `(n * entry - sum of entries)**2` over the dimensions, or null on long overflow.
    """
    model = whitening.fit_whitening(vectors, max_components=max_components)
    count = lit(model.moments.count).cast("long")
    zero = lit(0).cast("long")
    sums = lit(model.moments.sums.astype("int64"))
    centered = zip_with("embedding", sums, lambda entry, total: count * entry - total)
    deviation = aggregate(
        centered, zero, lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    per_vector_df = whitening.whiten(vectors, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    whitened_df = scratch_table(per_vector_df)
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        lit(model.explained)[col("place")].alias("explained"),
        lit(whitening.identity_error(whitened_df)).alias("identity_error"),
    )
