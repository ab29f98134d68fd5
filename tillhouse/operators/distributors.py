"""The distributor dimension: version history, hierarchy, and SLA rollups over that hierarchy."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.measures import is_true, round_money, null_to_zero, safe_divide
from tillhouse.functions.text import empty_to_null
from tillhouse.functions.times import valid_to
from tillhouse.operators.deliveries import PENALTY_PER_DAY, get_parcels_with_due_date
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import first_per_key
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.sources.storage import materialise

ADDRESS_COLUMNS = (
    "address_line1",
    "address_line2",
    "city",
    "state",
    "postal_code",
    "country",
)

_VERSIONS_PER_CHUNK = 1000


def _oldest_first() -> list[Column]:
    """Return the sort order for a distributor's versions. A null start date sorts as the newest."""
    return [col("effective_from").isNull(), col("effective_from"), col("feed_row")]


def _normalise_parent_ids(master: DataFrame) -> DataFrame:
    return master.withColumn(
        "parent_distributor_id", empty_to_null("parent_distributor_id")
    )


def get_latest_distributors(master: DataFrame) -> DataFrame:
    """Return the latest version of each distributor."""
    rows_with_id = _normalise_parent_ids(master).filter(
        col("distributor_id").isNotNull()
    )
    return first_per_key(
        rows_with_id, ["distributor_id"], [column.desc() for column in _oldest_first()]
    )


def build_distributor_versions(master: DataFrame) -> DataFrame:
    """Return every master row with its per-distributor version number and validity interval."""
    versions = SkewAwareWindow(master, ["distributor_id"], _oldest_first()).scan(
        _normalise_parent_ids(master),
        totals={"version_number": lit(1)},
        following={"next_start": col("effective_from")},
    )
    is_open = col("effective_to").isNull() & col("next_start").isNull()
    return versions.select(
        "feed_row",
        "distributor_id",
        col("version_number").cast("int"),
        "distributor_name",
        "parent_distributor_id",
        "zone",
        *ADDRESS_COLUMNS,
        col("effective_from").alias("valid_from"),
        valid_to("next_start", stated_end=col("effective_to")).alias("valid_to"),
        (is_true("is_current") | is_open).alias("current_flag"),
    )


def build_lineages(master: DataFrame) -> DataFrame:
    """Return each distributor reachable from a root, with its ``lineage``: the ids and names from the root down to it.

    Uses pointer jumping: each iteration prepends the next ancestor's lineage, doubling the length, so
    depth *d* takes log2(*d*) iterations. Orphans drop out of the join, and members of a cycle never reach
    a root. The loop stops when no rooted lineage has the current maximum length, as none can then be longer.
    """
    node = struct(
        col("distributor_id").alias("id"), col("distributor_name").alias("name")
    )
    lineages = get_latest_distributors(master).select(
        "distributor_id",
        "parent_distributor_id",
        col("parent_distributor_id").alias("above"),
        array(node).alias("lineage"),
    )
    max_length = 1
    while True:
        lineages = materialise(_extend_lineages(lineages))
        max_length = 2 * max_length
        rooted = lineages.filter(col("above").isNull())
        if rooted.filter(array_size("lineage") == max_length).isEmpty():
            return rooted.drop("above")


def _extend_lineages(lineages: DataFrame) -> DataFrame:
    """Prefix each incomplete lineage with the lineage of its next ancestor, whose id is in ``above``."""
    ancestors = lineages.select("distributor_id", "above", "lineage").toDF(
        "above", "next_above", "upper_lineage"
    )
    extended = lineages.join(ancestors, "above").select(
        "distributor_id",
        "parent_distributor_id",
        col("next_above").alias("above"),
        concat("upper_lineage", "lineage").alias("lineage"),
    )
    return lineages.filter(col("above").isNull()).unionByName(extended)


def build_hierarchy(master: DataFrame) -> DataFrame:
    """Return the root, depth and name path of each distributor reachable from a root, using the latest versions."""
    names = col("lineage.name")
    return build_lineages(master).select(
        "distributor_id",
        "parent_distributor_id",
        col("lineage")[0]["id"].alias("root_distributor_id"),
        (array_size("lineage") - 1).alias("hierarchy_depth"),
        when(forall(names, isnotnull), array_join(names, " > ")).alias(
            "hierarchy_path"
        ),
    )


def build_distributor_history(master: DataFrame) -> DataFrame:
    """Return every version with its distributor's current position in the hierarchy."""
    hierarchy = build_hierarchy(master).select(
        "distributor_id", "root_distributor_id", "hierarchy_path", "hierarchy_depth"
    )
    versions = build_distributor_versions(master)
    return versions.join(hierarchy, "distributor_id", "left").select(
        *versions.columns, *hierarchy.columns[1:]
    )


def compute_sla_by_hierarchy(history: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the daily service metrics of each current version, sorted by newest day and then by path.

    A distributor's current versions differ only in version number here. The numbers are collected into
    chunks and exploded after the sort, which keeps the join and sort cheap for distributors with many versions.
    """
    chunk_id = floor(col("version_number") / _VERSIONS_PER_CHUNK)
    current_versions = (
        history.filter("current_flag")
        .groupBy("distributor_id", "root_distributor_id", "hierarchy_path", chunk_id)
        .agg(collect_list("version_number").alias("version_numbers"))
    )
    return (
        join_dimension(metrics, current_versions, "distributor_id", "inner")
        .orderBy(
            desc("delivery_day"),
            asc_nulls_last("hierarchy_path"),
            "distributor_id",
            "delivery_zone",
        )
        .select(
            "distributor_id",
            explode("version_numbers").alias("version_number"),
            "delivery_zone",
            "delivery_day",
            "root_distributor_id",
            "hierarchy_path",
            "total_deliveries",
            "sla_adherence_rate",
            "delay_penalty_amount",
        )
    )


def compute_network_sla(
    master: DataFrame, deliveries: DataFrame, penalty_per_day: Decimal = PENALTY_PER_DAY
) -> DataFrame:
    """Roll up deliveries and penalties over each distributor and all of its descendants.

    Parcels are pre-aggregated per distributor, so only the totals are fanned out to its ancestors.
    """
    distributor_totals = (
        get_parcels_with_due_date(deliveries)
        .groupBy("distributor_id")
        .agg(
            count("*").alias("parcels"),
            count_if("sla_met").alias("met"),
            F.sum("delay_days").alias("delay"),
        )
    )
    return (
        build_lineages(master)
        .join(distributor_totals, "distributor_id", "left")
        .select(
            posexplode("lineage.id").alias("hierarchy_depth", "distributor_id"),
            "parcels",
            "met",
            "delay",
        )
        .groupBy("distributor_id", "hierarchy_depth")
        .agg(
            count("*").alias("network_size"),
            null_to_zero(F.sum("parcels")).alias("total_deliveries"),
            null_to_zero(F.sum("met")).alias("sla_met_deliveries"),
            safe_divide(F.sum("met"), F.sum("parcels")).alias("sla_adherence_rate"),
            round_money(null_to_zero(F.sum("delay")) * penalty_per_day).alias(
                "delay_penalty_amount"
            ),
        )
    )
