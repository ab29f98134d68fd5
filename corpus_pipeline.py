"""Pipeline that turns raw documents into packed training sequences.

The stages filter out toxic documents, remove boilerplate lines, deduplicate near-duplicate documents,
drop documents that overlap a benchmark, and then tokenise and pack the remainder.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source directory containing ``labels``
and ``benchmark``. All stages except the last preserve the input schema. Edge-case rows are handled as
described in ``tillhouse.llm``, and every stage accepts an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.documents import is_held_out
from tillhouse.llm.jobs import END_OF_DOCUMENT, SEQUENCE_TOKENS, read_tokenizer
from tillhouse.llm.line_dedup import remove_boilerplate
from tillhouse.llm.packing import pack_pieces
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tokenising import tokenize_into_pieces
from tillhouse.llm.toxicity import drop_toxic, train_toxicity_model
from tillhouse.session import build_session, configure_session
from tillhouse.sources.storage import Location, new_temp_path, short_lived_copies
from tillhouse.sources.tables import read_unchecked


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic.

    Null or empty texts have no toxicity features. If there are no toxic labels, all documents are kept.
    """
    train_labels = read_unchecked(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity_model(docs, train_labels))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars`` for modified texts. No rows are dropped.

    A document mirrored in full by many sources is left intact, so that the next stage can keep one copy.
    """
    configure_session(spark)
    cleaned_df = remove_boilerplate(
        docs.select("doc_id", "text", "source", struct("*").alias("row")),
        keep_mirrors=True,
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return cleaned_df.select(updated_row.alias("row")).select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by keeping the first document of each SimHash cluster.

    Texts without words form a single cluster, as do copies of the same row.
    """
    configure_session(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Documents with null text are kept.
    """
    return drop_contaminated(
        docs, read_unchecked(spark, sf_dir, "benchmark"), window_words=10
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents, returning one row per piece with its token ``ids`` and sequence position.

    A null text produces only the end-of-document token.
    """
    configure_session(spark)
    pieces_df = tokenize_into_pieces(
        docs, read_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed pieces written to the new directory ``output_dir``.

    Each stage's output is written to the shared temp directory, read by the next stage, and deleted once
    that stage has written its own. If ``output_dir`` is not set, the final output stays in the temp directory.
    """
    docs = read_unchecked(spark, sf_dir, "documents")
    previous_location = None
    for name, stage in STAGES:
        temp_location = Location(spark, new_temp_path(spark, name)).claim()
        stage_output_dir = (
            output_dir if output_dir and name == STAGES[-1][0] else temp_location.url
        )
        with short_lived_copies():
            stage(spark, docs, sf_dir).write.parquet(stage_output_dir)
        if previous_location:
            previous_location.remove_if_own()
        docs = spark.read.parquet(stage_output_dir)
        previous_location = temp_location
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "sf_dir",
        metavar="source_dir",
        help="the folder of documents, labels and benchmark",
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    options = vars(parser.parse_args())
    run(build_session(), **options)
