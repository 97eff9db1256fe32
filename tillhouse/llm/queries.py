"""Corpus operators with production settings, exposed as ``(spark, folder)`` query functions.

``folder`` contains the ``documents``, ``pages``, ``benchmark`` and ``labels`` Parquet tables. Each
query runs its operator over a full table and returns one summary row per document or page.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.frames import null_to_empty
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.license_rules import BASIC_PHRASE_RULES, RULES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_lines
from tillhouse.llm.quality import evaluate_quality, train_line_model
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tillhouse.llm.url_filter import apply_url_rules
from tillhouse.runtime.reports import create_report_df

N_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def build_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding held-out labels."""
    return train_toxicity_model(docs, read_training_labels(docs.sparkSession, folder))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's detected licenses and match positions for the three basic phrases."""
    basic_ranks = [RULES.index(rule) for rule in BASIC_PHRASE_RULES]
    basic_detections = F.filter("detections", lambda hit: hit["rank"].isin(basic_ranks))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned = scan_licenses(read_table(spark, folder, "documents")).withColumn(
        "plain", basic_detections
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("plain").cast("long").alias("n_base"),
        array_min("plain.first_word").alias("first_word"),
        array_max("plain.first_word").alias("last_word"),
        format_labels(col("plain.label")).alias("base_labels"),
        format_labels(concat("plain.label", "licenses")).alias("labels"),
        "score",
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return line deduplication counts and a digest of the remaining text for each document.

    Long lines that appear in five or more documents are kept only in the last of those documents.
    """
    deduplicated = remove_repeated_lines(
        read_table(spark, folder, "documents"), keep="last"
    )
    digest = sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. URLs that match no rule are allowed."""
    rules = [
        {"entry": entry, "verdict": verdict} for entry, verdict in URL_RULES.items()
    ]
    rules_df = create_report_df(spark, rules, "entry string, verdict string")
    pages = read_table(spark, folder, "pages")
    results = apply_url_rules(
        pages.select("page_id", "url"), rules_df.withColumn("scope", lit("prefix"))
    )
    return results.select("page_id", "host", "path", "rule", "verdict")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.round_trip(
        docs, load_default_vocabulary(tokenizer_dir), packed=True
    ).select(
        "doc_id",
        expr("length(token_ids) div 4 AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Train the line classifier and return each document's quality metrics and filter flags."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    results = evaluate_quality(
        docs, train_line_model(docs, read_training_labels(spark, folder))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "content_share")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum containment."""
    docs = read_table(spark, folder, "documents")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        coalesce(array_max("leaks.containment"), lit(0.0)).alias("containment"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, build_toxicity_model(docs, folder)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, record size and text checksum.

    Shards are balanced by row count (``law`` is ``rows``). Changing the shard count reassigns all
    rows, so ``grown_shard`` is always null.
    """
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("long") + 8).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    return assign_shards(records, N_SHARDS).withColumn(
        "grown_shard", lit(None).cast("int")
    )
