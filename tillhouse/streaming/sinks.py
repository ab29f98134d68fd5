"""Streaming sinks. None uses a watermark, because events can arrive days late and must not be dropped.

Carts, sessions and KPIs keep their state in tables rather than in Spark's state store. The state
store would send all events for a hot customer key to one task, whereas the batch operators handle
that skew. Reusing those operators also keeps each stream consistent with its batch job.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    unix_seconds,
    when,
)

from tillhouse.functions.measures import is_true
from tillhouse.operators import carts, orders, quality, sales, stock, validation, visits
from tillhouse.operators.increments import build_id_range_filters
from tillhouse.operators.joins import null_safe_join, join_dimension, union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.sharding import ShardedTable
from tillhouse.sources.storage import materialise
from tillhouse.sources.warehouse import Release, Warehouse
from tillhouse.streaming.batches import Sink

EVENTS_TABLE = "analytics_events"
KPIS_TABLE = "live_category_kpis"
BASKETS_TABLE = ShardedTable("live_basket_entries", "customer_id", ids_per_range=256)
ALERTS_TABLE = "live_stock_alerts"
SESSIONS_TABLE = "visit_sessions"
END_WEEK_COLUMN = "end_week"
_LONG_SESSIONS_PARTITION = 2**31 - 1


def build_event_log_sink() -> Sink:
    """Build a sink that appends valid events to the events table and invalid ones to a rejects table."""

    def process_batch(events_df: DataFrame, _: Warehouse, release: Release) -> None:
        release.divide(
            validation.validate_events(events_df),
            EVENTS_TABLE,
            "analytics_event_rejects",
            append=True,
        )

    return Sink(EVENTS_TABLE, process_batch)


def stock_alerts(
    clock: Callable[[], datetime],
    mismatch_units: int = stock.MISMATCH_UNITS,
    stale_minutes: int = stock.STALE_MINUTES,
) -> Sink:
    """Build a sink that keeps running totals per storage area and overwrites alerts each batch, as of ``clock()``."""

    def process_batch(
        area_totals_df: DataFrame, _: Warehouse, release: Release
    ) -> None:
        release.replace(
            ALERTS_TABLE,
            stock.stock_alerts(area_totals_df, clock(), mismatch_units, stale_minutes),
        )

    return Sink(ALERTS_TABLE, process_batch, aggregate=stock.area_totals)


def _filter_state_by_keys(
    state_df: DataFrame, batch_df: DataFrame, join_key: str, how: str = "left_semi"
) -> DataFrame:
    """Return the state rows whose key appears in the batch. Small batches avoid shuffling the state."""
    return join_dimension(state_df, batch_df.select(join_key).distinct(), join_key, how)


def _week_index(timestamp_column: str, offset_minutes: int = 0) -> Column:
    return floor(
        (unix_seconds(timestamp_column) + 60 * offset_minutes) / (7 * 24 * 60 * 60)
    ).cast("int")


def _collect_distinct_weeks(df: DataFrame, week: Column) -> set[int]:
    return {value for (value,) in df.select(week).distinct().collect()}


def visit_sessions(gap_minutes: int = visits.SESSION_GAP_MINUTES) -> Sink:
    """Build a sink that merges events into customer sessions, regardless of arrival order.

    Sessions are partitioned by end week, with a separate partition for the few that started before
    the preceding week. An event can therefore only affect that partition and the weeks around its
    own. Only customers in the batch are re-sessionised, and only changed partitions are rewritten.
    """

    def process_batch(
        events_df: DataFrame, warehouse: Warehouse, release: Release
    ) -> None:
        is_long_session = _week_index("session_start") < _week_index("session_end") - 1
        partition_expr = when(is_long_session, _LONG_SESSIONS_PARTITION).otherwise(
            _week_index("session_end")
        )
        nearby_weeks = sequence(
            _week_index("session_start", -gap_minutes),
            _week_index("session_end", gap_minutes) + 1,
        )

        spans_df = materialise(visits.build_activity_spans(events_df, gap_minutes))
        candidate_partitions = _collect_distinct_weeks(
            spans_df, explode(nearby_weeks)
        ) | {_LONG_SESSIONS_PARTITION}
        state_df = warehouse.read_partitions(
            SESSIONS_TABLE, spans_df.schema, candidate_partitions.__contains__
        )
        previous_df = _filter_state_by_keys(state_df, spans_df, "customer_id")
        # Old sessions count as -1 and recomputed ones as +1, so unchanged sessions cancel out.
        delta_df = materialise(
            union_by_name(
                [
                    previous_df.withColumn("sign", lit(-1)),
                    visits.sessionise(previous_df.unionByName(spans_df), gap_minutes),
                ]
            )
            .groupBy(*visits.SPAN_COLUMNS)
            .agg(F.sum(coalesce("sign", lit(1))).alias("sign"))
            .filter("sign != 0")
        )
        changed_partitions = _collect_distinct_weeks(delta_df, partition_expr)
        unchanged_df = warehouse.read_partitions(
            SESSIONS_TABLE, spans_df.schema, changed_partitions.__contains__
        ).join(
            delta_df.filter("sign < 0"), ["customer_id", "session_start"], "left_anti"
        )
        sessions_df = visits.with_conversion(
            unchanged_df.unionByName(delta_df.filter("sign > 0").drop("sign"))
        )
        partitioned_df = sessions_df.withColumn(END_WEEK_COLUMN, partition_expr).hint(
            "rebalance", END_WEEK_COLUMN
        )
        release.replace_partitions(
            SESSIONS_TABLE,
            partitioned_df,
            END_WEEK_COLUMN,
            changed_partitions.__contains__,
        )

    return Sink(SESSIONS_TABLE, process_batch)


def build_baskets_sink(products_df: DataFrame) -> Sink:
    """Build a sink that updates cart and wishlist state and appends each batch's changes to a changelog.

    Each customer's batches must arrive in ``event_id`` order. Only shards containing the batch's
    customers are read, and only changed shards are rewritten.
    """

    def process_batch(
        events_df: DataFrame, warehouse: Warehouse, release: Release
    ) -> None:
        actions_df, _ = carts.extract_basket_actions(events_df, products_df)
        state_df = BASKETS_TABLE.read_shards(
            warehouse, BASKETS_TABLE.touched_by(actions_df), carts.entry_schema()
        )
        previous_df = _filter_state_by_keys(state_df, actions_df, "customer_id")
        updated_df = carts.replay_actions(
            actions_df.unionByName(carts.to_initial_actions(previous_df))
        )
        batch_id = lit(warehouse.mark(BASKETS_TABLE.name, -1) + 1)
        diff_df = carts.diff_entries(previous_df, updated_df).withColumn(
            "batch_id", batch_id
        )
        changes_df = release.append("basket_changes", diff_df)

        changed_shards = BASKETS_TABLE.touched_by(changes_df)
        unchanged_df = BASKETS_TABLE.read_shards(
            warehouse, changed_shards, state_df.schema
        ).join(changes_df, list(carts.ENTRY_KEY), "left_anti")
        upserts_df = changes_df.filter(col("change") != "removed").select(
            *state_df.columns
        )
        BASKETS_TABLE.replace_shards(
            release, changed_shards, unchanged_df.unionByName(upserts_df)
        )

    return Sink(BASKETS_TABLE.name, process_batch)


def category_kpis(deliveries_df: DataFrame) -> Sink:
    """Build a sink that incrementally updates category KPIs from order lines that pass the quality rules.

    Batches must arrive in ``feed_row`` order. A product's category and a payment's order are then
    fixed by their first occurrence, so only the orders in a batch can change the totals: their
    previous contribution is retracted and their new one added.
    """

    def process_batch(
        batch_df: DataFrame, warehouse: Warehouse, release: Release
    ) -> None:
        range_filters = build_id_range_filters(
            batch_df, "order_id", "product_id", "payment_id"
        )

        def filter_to_batch_orders(df: DataFrame) -> DataFrame:
            return _filter_state_by_keys(
                df.filter(range_filters["order_id"]), batch_df, "order_id"
            )

        existing_lines_df = filter_to_batch_orders(
            warehouse.read_or_empty("live_order_lines", batch_df.schema)
        )
        validated_df = _validate_order_lines(batch_df, existing_lines_df)
        valid_df, _ = release.divide(
            validated_df, "live_order_lines", "live_order_quarantine", append=True
        )

        def append_new_records(
            table: str, join_key: str, incoming_df: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            existing_df = warehouse.read_or_empty(table, incoming_df.schema)
            duplicates_df = null_safe_join(
                existing_df.filter(range_filters[join_key]),
                incoming_df,
                [join_key],
                "left_semi",
            )
            return existing_df, release.append(
                table,
                null_safe_join(incoming_df, duplicates_df, [join_key], "left_anti"),
            )

        _, (existing_payments_df, new_payments_df) = run_concurrently(
            warehouse.spark,
            lambda: append_new_records(
                "live_products", "product_id", orders.split_products(valid_df)
            ),
            lambda: append_new_records(
                "live_payments", "payment_id", orders.split_payments(valid_df)
            ),
        )
        delta_df = sales.compute_totals_delta(
            sales.build_signed_changelog(existing_lines_df, valid_df),
            release.read("live_products"),
            sales.build_signed_changelog(
                filter_to_batch_orders(existing_payments_df), new_payments_df
            ),
            filter_to_batch_orders(deliveries_df),
        )
        totals_df = sales.apply_totals_delta(
            warehouse.read_or_empty("live_category_totals", delta_df.schema), delta_df
        )
        release.replace(
            KPIS_TABLE,
            sales.category_kpis(
                release.replace("live_category_totals", totals_df), deliveries_df
            ),
        )

    return Sink(KPIS_TABLE, process_batch)


def _validate_order_lines(
    batch_df: DataFrame, existing_lines_df: DataFrame
) -> DataFrame:
    """Add rejection ``reasons`` to each line, also flagging duplicates of previously accepted (order, product) keys."""
    existing_keys_df = existing_lines_df.select(
        *quality.ORDER_LINE_KEY, lit(True).alias("is_seen")
    )
    validated_df = null_safe_join(
        quality.validate_order_lines(batch_df, F.min("feed_row")),
        existing_keys_df,
        quality.ORDER_LINE_KEY,
        "left",
    )
    is_duplicate = is_true("is_seen") & (col("reasons") == "")
    reasons = when(is_duplicate, quality.DUPLICATE_LINE).otherwise(col("reasons"))
    return validated_df.withColumn("reasons", reasons).drop("is_seen")
