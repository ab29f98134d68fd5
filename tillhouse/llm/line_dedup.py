"""Line-level deduplication that removes boilerplate lines shared by many sites.

Lines are counted by distinct site, so a line repeated within one large site is kept. Each line hash
gets a HyperLogLog sketch of its sites. Sketches are merged map-side and again after the shuffle, so
even the most frequent line shuffles only one small sketch per task. Exact distinct counts are computed
only for lines whose estimate is close to the threshold. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.functions.text import trimmed
from tillhouse.llm.documents import join_by_document_key, document_key
from tillhouse.operators.joins import unique_column_name
from tillhouse.sources.storage import materialise

# HyperLogLog's relative standard error is this constant divided by the square root of the register count.
_HLL_ERROR_FACTOR = 1.04
_STANDARD_ERRORS = 6


def extract_line_occurrences(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line, with the document's ``key`` and ``site``, ``position`` and ``line_hash``."""
    lines = posexplode(split("text", "\n")).alias("position", "line")
    lines_df = docs.select(
        document_key().alias("key"), col(site_col).alias("site"), "text"
    ).select("key", "site", lines)
    line_hash = unhex(md5(trimmed("line"))).alias("line_hash")
    return lines_df.filter(trimmed("line") != "").select(
        "key", "site", "position", line_hash
    )


def find_boilerplate_lines(
    occurrences_df: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return ``line_hash``, the ``sites`` count and an ``is_exact`` flag for lines on at least ``min_sites`` sites.

    Each sketch has ``2 ** sketch_bits`` registers. Its estimate is used only if it differs from the
    threshold by more than six standard errors and more than one site; otherwise the count is exact.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = max(
        min_sites * _STANDARD_ERRORS * _HLL_ERROR_FACTOR / 2 ** (sketch_bits / 2), 1
    )
    with_site_df = occurrences_df.filter(col("site").isNotNull())
    approx_sites = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("site"), sketch_bits)
    ).alias("sites")
    candidates_df = materialise(
        with_site_df.groupBy("line_hash")
        .agg(approx_sites)
        .filter(col("sites") >= min_sites - margin)
    )

    is_above_margin = col("sites") > min_sites + margin
    borderline_df = with_site_df.join(
        candidates_df.filter(~is_above_margin), "line_hash", "left_semi"
    )
    exact_counts_df = borderline_df.groupBy("line_hash").agg(
        count_distinct("site").alias("sites")
    )
    confirmed_df = exact_counts_df.filter(col("sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return confirmed_df.unionByName(
        candidates_df.filter(is_above_margin).withColumn("is_exact", lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    sketch_bits: int = 10,
    keep_mirrors: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank lines are always
    kept. Documents with a null site do not contribute to site counts, but are still cleaned. No rows
    are dropped: a text that is entirely boilerplate becomes empty, and a null text stays null. Null
    and empty texts have zero lines.

    If many sites mirror a document, all its lines count as boilerplate and every copy would become
    empty. ``keep_mirrors`` leaves such texts unchanged, so document deduplication can keep one copy.
    """
    occurrences_df = materialise(extract_line_occurrences(docs, site_col))
    boilerplate_df = materialise(
        find_boilerplate_lines(occurrences_df, min_sites, sketch_bits)
    )
    removed_col, lines_col, cleaned_col = (
        unique_column_name(docs, base_name)
        for base_name in ("removed", "lines", "rest")
    )
    to_remove_df = occurrences_df.join(boilerplate_df, "line_hash", "left_semi")
    flagged_df = join_by_document_key(
        docs,
        to_remove_df.groupBy("key").agg(collect_set("position").alias(removed_col)),
    )

    kept_positions = array_except(
        sequence(lit(0), array_size(lines_col) - 1), removed_col
    )
    cleaned_text = array_join(
        transform(kept_positions, lambda position: get(lines_col, position)), "\n"
    )
    use_cleaned = (
        col(cleaned_col).rlike(r"\S") if keep_mirrors else col(cleaned_col).isNotNull()
    )
    output_cols = {
        "text": when(use_cleaned, col(cleaned_col)).otherwise(col("text")),
        "n_lines": when(col("text") != "", array_size(lines_col))
        .otherwise(0)
        .cast("long"),
        "n_removed": when(use_cleaned, array_size(removed_col))
        .otherwise(0)
        .cast("long"),
    }
    split_df = flagged_df.withColumn(lines_col, split("text", "\n"))
    cleaned_df = split_df.withColumn(
        cleaned_col, when(col(removed_col).isNotNull(), cleaned_text)
    )
    return cleaned_df.withColumns(output_cols).drop(removed_col, lines_col, cleaned_col)
