"""Corpus jobs. Each applies one operator to a full table in a source directory and reports on every row.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
)

from tillhouse.functions.text import trimmed
from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.llm import (
    decontamination,
    language_id,
    line_dedup,
    packing,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tillhouse.llm.documents import is_held_out
from tillhouse.llm.phrase_fingerprints import DEFAULT_NUM_HASHES, phrase_fingerprint
from tillhouse.llm.substring_dedup import remove_repeated_passages
from tillhouse.llm.tokenising import tokenize_into_pieces
from tillhouse.sources.storage import new_temp_path, materialise
from tillhouse.sources.tables import read_unchecked

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER_NAME = "byte_bpe_50k.json"


def read_tokenizer(tokenizer_file: str | None = None) -> str:
    """Read a tokenizer file on the driver. Defaults to ``TOKENIZER_NAME`` in ``$TOKENIZER_DIR``."""
    return Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    ).read_text(encoding="utf-8")


def shard_documents(
    spark: SparkSession,
    source_dir: str,
    shards: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign documents to contiguous shards of roughly equal byte size.

    If ``output_dir`` is set, the shards are also written to that new directory. Returns the shard
    manifest. Its ``law`` column (the sharding strategy) is ``bytes``: shards are balanced by size, so
    assignments are not guaranteed to be stable when the shard count changes, and ``grown_shard`` is null.
    """
    sharded_df = sharding.assign_shards(
        read_unchecked(spark, source_dir, "documents"), shards
    )
    if output_dir:
        sharding.write_shards(sharded_df, output_dir)
    return sharded_df.select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(
    spark: SparkSession, source_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Compute each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_unchecked(spark, source_dir, "documents"), shingle_words, radius
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(
    spark: SparkSession, source_dir: str, window_words: int = 10
) -> DataFrame:
    """Count the words in each document that overlap a passage of a benchmark item.

    ``items_sha256`` is the digest of the matched item ids, sorted as strings and joined with commas.
    """
    docs, benchmark = (
        read_unchecked(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark, window_words).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity. Labels in the 20% ``held_out`` split are excluded from training."""
    docs, labels = (
        read_unchecked(spark, source_dir, name) for name in ("documents", "labels")
    )
    scored_df = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels.filter(~is_held_out()))
    )
    predicted = (
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def boilerplate_removal(
    spark: SparkSession, source_dir: str, min_sites: int = 10
) -> DataFrame:
    """Remove boilerplate lines, those that appear across many sources, from each document."""
    cleaned_df = line_dedup.remove_boilerplate(
        read_unchecked(spark, source_dir, "documents"), min_sites
    )
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def packed_pieces(
    spark: SparkSession,
    source_dir: str,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize the documents and report each piece's position in the packed sequences and its token id checksum."""
    docs = read_unchecked(spark, source_dir, "documents")
    pieces_df = tokenize_into_pieces(
        docs, read_tokenizer(tokenizer_file), capacity, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def archive_pages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the pages to deduplicated WARC files in a new directory, then read them back and report on each record.

    Sizes and digests are computed from the stored payloads. A revisit record reports those of the
    response record that it ``refers_to``.
    """
    archive_dir = output_dir or new_temp_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_captures(read_unchecked(spark, source_dir, "pages"), as_of),
        archive_dir,
    )
    records_df = warc.read_archives(spark, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        coalesce(warc.payload_digest("payload"), "payload_digest").alias(
            "payload_digest"
        ),
        "record_type",
        "record_id",
    )
    resolved_df = warc.resolve_revisits(materialise(records_df), "payload_bytes")
    return resolved_df.withColumnRenamed("original_page_id", "refers_to").drop(
        "record_id", "original_record_id"
    )


def repeated_passage_removal(
    spark: SparkSession, source_dir: str, window_words: int = 35
) -> DataFrame:
    """Count each document's words in repeated passages, and hash the remaining words joined by single spaces."""
    cleaned_df = remove_repeated_passages(
        read_unchecked(spark, source_dir, "documents"), window_words
    )
    normalized_text = regexp_replace(
        trimmed(coalesce("text", lit(""))), r"\s{2,}|[\t-\r]", " "
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_fingerprints(
    spark: SparkSession, source_dir: str, hashes: int = DEFAULT_NUM_HASHES
) -> DataFrame:
    """Compute each document's fingerprint from its Lempel-Ziv phrases."""
    docs = read_unchecked(spark, source_dir, "documents")
    return docs.select(
        "doc_id", phrase_fingerprint("text", hashes).alias("fingerprint")
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language and language spans. The 20% ``held_out`` split is excluded from training."""
    docs = read_unchecked(spark, source_dir, "documents")
    predictions_df = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )
