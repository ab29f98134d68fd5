"""Cart jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.times import DEFAULT_AS_OF
from tillhouse.operators import carts
from tillhouse.operators.carts import DEFAULT_COUPONS, Coupon
from tillhouse.sources.storage import materialise
from tillhouse.sources.tables import read_table, read_tables
from tillhouse.sources.warehouse import Warehouse


def replay_cart_events(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay cart events and publish each customer's final cart and wishlist, plus the rejected additions."""
    actions, rejected = carts.extract_basket_actions(
        *read_tables(spark, source_dir, "store_events", "product_catalog")
    )
    basket_items = materialise(carts.replay_actions(actions))
    item_tables = {
        f"{basket_type}_items": basket_items.filter(col("place") == basket_type)
        for basket_type in ("cart", "wishlist")
    }
    published = Warehouse(spark, output_dir).replace_all(
        item_tables | {"cart_rejects": rejected}
    )
    return published["cart_items"].unionByName(published["wishlist_items"])


def cart_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's cart value at current prices, with their cart and wishlist contents."""
    events, catalogue = read_tables(
        spark, source_dir, "store_events", "product_catalog"
    )
    return carts.build_cart_snapshots(
        carts.replay_actions(carts.extract_basket_actions(events, catalogue).accepted),
        catalogue,
    )


def validate_coupons(
    spark: SparkSession, source_dir: str, *, coupons: Sequence[Coupon] = DEFAULT_COUPONS
) -> DataFrame:
    """Check for each coupon request whether the code was active and its minimum spend was met."""
    return carts.validate_coupons(
        read_table(spark, source_dir, "store_events"),
        carts.build_coupon_table(spark, coupons),
    )


def checkout_totals(
    spark: SparkSession,
    source_dir: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    coupons: Sequence[Coupon] = DEFAULT_COUPONS,
) -> DataFrame:
    """Compute the total of each open cart after applying the customer's latest coupon."""
    events, catalogue = read_tables(
        spark, source_dir, "store_events", "product_catalog"
    )
    basket_items = carts.replay_actions(
        carts.extract_basket_actions(events, catalogue).accepted
    )
    return carts.checkout_totals(
        basket_items, catalogue, events, carts.build_coupon_table(spark, coupons), as_of
    )
