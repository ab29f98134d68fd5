"""Carts, wishlists, coupons and checkout.

A customer's *entry* for a product is in the cart, on the wishlist, or absent:

================== ==========================================================================
cart_add           adds at least 1 to the cart line; a wishlist entry is dropped, not moved
cart_set           sets the quantity of an existing cart line; below 1 removes it
cart_remove        removes the cart line
wishlist_remove    removes the wishlist entry
cart_to_wishlist   moves the cart line, with its quantity
wishlist_to_cart   moves the wishlist entry, with its quantity
cart_clear         removes all of the customer's cart lines
================== ==========================================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    greatest,
    inline,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.measures import is_not_true, is_true, round_money, null_to_zero
from tillhouse.functions.patches import last_non_null
from tillhouse.functions.text import normalize_code, first_matching_label
from tillhouse.functions.times import to_utc, timestamp_literal
from tillhouse.operators.screening import ValidationResult
from tillhouse.operators.sequences import SkewAwareWindow
from tillhouse.sources.storage import materialise

MAX_QUANTITY = 999
CLEAR_ACTION = "cart_clear"
ENTRY_ACTIONS = (
    "cart_add",
    "cart_set",
    "cart_remove",
    "wishlist_remove",
    "cart_to_wishlist",
    "wishlist_to_cart",
)
ENTRY_KEY = ("customer_id", "product_id")


@dataclass(frozen=True)
class Coupon:
    """A discount of ``percent`` of the subtotal if set, otherwise a fixed ``amount``. Validity bounds are inclusive."""

    code: str
    percent: Decimal | None = None
    amount: Decimal | None = None
    min_subtotal: Decimal | None = None
    starts_at: datetime | None = None
    expires_at: datetime | None = None
    is_active: bool = True
    message: str | None = None


DEFAULT_COUPONS = (
    Coupon("HELLO10", percent=Decimal(10)),
    Coupon("POST15", amount=Decimal(15), min_subtotal=Decimal(75)),
    Coupon(
        "CROWN25",
        percent=Decimal(25),
        min_subtotal=Decimal(200),
        starts_at=datetime(2025, 3, 1),
        expires_at=datetime(2025, 7, 1),
    ),
    Coupon("PAUSED5", amount=Decimal(5), is_active=False),
)


def extract_basket_actions(events: DataFrame, catalogue: DataFrame) -> ValidationResult:
    """Return the events that can change a basket, and the ``cart_add`` events rejected for an unknown product."""
    event_type = col("event_type")
    customer_events = events.filter(col("customer_id").isNotNull()).select(
        "event_id", "created_at", "event_type", *ENTRY_KEY, "quantity"
    )
    entry_actions = customer_events.filter(event_type.isin(*ENTRY_ACTIONS)).join(
        catalogue, "product_id", "left_semi"
    )
    unmatched_adds = customer_events.filter(event_type == "cart_add").join(
        catalogue, "product_id", "left_anti"
    )
    return ValidationResult(
        customer_events.filter(event_type == CLEAR_ACTION).unionByName(entry_actions),
        unmatched_adds.withColumn("reasons", lit("unknown_product")),
    )


def replay_actions(actions: DataFrame) -> DataFrame:
    """Replay actions in ``event_id`` order and return each remaining entry's ``place``, ``quantity`` and ``updated_at``.

    No task iterates over a customer's full history. Two invariants make the final state an aggregation:

    * An existing entry is always at the destination of the latest addition or move. That one preceding
      action therefore determines whether the current action applies to the entry.
    * Additions are positive, so their running total serves as a logical clock. Removing an entry cancels
      the units added up to that point, and a ``cart_set`` applies only if units were added since then.
    """
    actions = materialise(actions)
    event_type = col("event_type")
    event_id = col("event_id")
    is_addition = event_type == "cart_add"
    added_quantity = when(is_addition, greatest("quantity", lit(1))).otherwise(0)
    destination = first_matching_label(
        {
            "cart": event_type.isin("cart_add", "wishlist_to_cart"),
            "wishlist": event_type == "cart_to_wishlist",
        }
    )

    customer_window = SkewAwareWindow(actions, ["customer_id"], ["event_id"])
    with_next_clear = customer_window.scan(
        actions, following={"next_clear": when(event_type == CLEAR_ACTION, event_id)}
    )
    entry_actions = SkewAwareWindow(
        actions.filter(event_type != CLEAR_ACTION), ENTRY_KEY, ["event_id"]
    ).scan(
        with_next_clear.filter(event_type != CLEAR_ACTION),
        totals={"clock": added_quantity},
        previous={"was_in": destination},
        following={"next_aimed": when(destination.isNotNull(), event_id)},
    )

    clock = col("clock")
    in_cart = col("was_in") == "cart"
    on_wishlist = col("was_in") == "wishlist"
    sets_quantity = in_cart & (event_type == "cart_set") & (col("quantity") >= 1)
    is_removal = in_cart & (
        (event_type == "cart_remove")
        | ((event_type == "cart_set") & is_not_true(sets_quantity))
    )
    is_removal |= on_wishlist & (event_type == "wishlist_remove")
    next_clear = col("next_clear")
    is_cleared_next = (
        (destination == "cart")
        & next_clear.isNotNull()
        & is_not_true(col("next_aimed") < next_clear)
    )
    emptied_at = when(is_removal | is_cleared_next, clock).when(
        is_addition & on_wishlist, clock - added_quantity
    )
    updates_entry = is_addition | sets_quantity | (destination != col("was_in"))
    entries = entry_actions.groupBy(*ENTRY_KEY).agg(
        F.max(clock).alias("now"),
        null_to_zero(F.max(emptied_at)).alias("emptied_at"),
        F.max(when(sets_quantity, clock)).alias("set_at"),
        last_non_null(when(sets_quantity, col("quantity")), event_id).alias("set_to"),
        last_non_null(destination == "cart", event_id).alias("ends_in_cart"),
        last_non_null(when(updates_entry, col("created_at")), event_id).alias(
            "updated_at"
        ),
    )

    added_since_emptied = col("now") - col("emptied_at")
    added_since_set = col("now") - col("set_at")
    quantity = when(
        added_since_set < added_since_emptied, col("set_to") + added_since_set
    ).otherwise(added_since_emptied)
    return entries.filter(added_since_emptied > 0).select(
        *ENTRY_KEY,
        when(col("ends_in_cart"), "cart").otherwise("wishlist").alias("place"),
        least(quantity, lit(MAX_QUANTITY)).cast("int").alias("quantity"),
        "updated_at",
    )


def entry_schema() -> StructType:
    """Return the output schema of ``replay_actions``."""
    return StructType.fromDDL(
        "customer_id bigint, product_id bigint, place string, quantity int, updated_at timestamp"
    )


def diff_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the entries that differ, with their new values and a ``change`` of ``added``, ``changed`` or ``removed``."""
    state = struct("place", "quantity", "updated_at")
    old, new = col("old"), col("new")
    change_type = first_matching_label(
        {"added": old.isNull(), "removed": new.isNull()}, "changed"
    )
    return (
        before.select(*ENTRY_KEY, state.alias("old"))
        .join(after.select(*ENTRY_KEY, state.alias("new")), list(ENTRY_KEY), "full")
        .filter(~old.eqNullSafe(new))
        .select(*ENTRY_KEY, "new.*", change_type.alias("change"))
    )


def to_initial_actions(entries: DataFrame) -> DataFrame:
    """Convert entries to synthetic actions that recreate them and sort before every real event."""
    event_types = when(col("place") == "cart", lit(["cart_add"])).otherwise(
        lit(["cart_add", "cart_to_wishlist"])
    )
    initial_actions = entries.select(
        *ENTRY_KEY,
        "quantity",
        col("updated_at").alias("created_at"),
        posexplode(event_types).alias("step", "event_type"),
    )
    return initial_actions.withColumn("event_id", lit(-(2**63)) + col("step")).drop(
        "step"
    )


def _join_prices(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    return entries.join(catalogue.select("product_id", "price"), "product_id")


def _sum_over_cart(value: Column) -> Column:
    return null_to_zero(F.sum(when(col("place") == "cart", value)))


def _subtotal() -> Column:
    return round_money(_sum_over_cart(col("price") * col("quantity"))).alias("subtotal")


def build_cart_snapshots(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarize each customer's cart at current prices, listing cart and wishlist items most recently updated first."""

    def format_items(place: str) -> Column:
        entry = struct(
            "updated_at",
            "product_id",
            concat_ws(":", "product_id", "quantity").alias("text"),
        )
        sorted_entries = sort_array(
            collect_list(when(col("place") == place, entry)), asc=False
        )
        return array_join(sorted_entries["text"], ",").alias(f"{place}_items")

    return (
        _join_prices(entries, catalogue)
        .groupBy("customer_id")
        .agg(
            _sum_over_cart(col("quantity")).alias("total_items"),
            _subtotal(),
            format_items("cart"),
            format_items("wishlist"),
        )
    )


def build_coupon_table(
    spark: SparkSession, coupons: Sequence[Coupon] = DEFAULT_COUPONS
) -> DataFrame:
    """Build the coupon lookup table used by ``validate_coupons`` and ``checkout_totals``.

    The table is broadcast because it comes from a parameter and does not grow with the data.
    """
    if len({coupon.code for coupon in coupons}) < len(coupons):
        raise ValueError("coupon codes must be unique")
    schema = """array<struct<code: string, percent: decimal(18,2), amount: decimal(18,2),
        min_subtotal: decimal(18,2), starts_at: timestamp, expires_at: timestamp,
        is_active: boolean, message: string>>"""
    rows = [
        struct(
            *[
                lit(to_utc(value) if isinstance(value, datetime) else value)
                for value in astuple(coupon)
            ]
        )
        for coupon in coupons
    ]
    return broadcast(spark.sql("SELECT 1").select(inline(array(*rows).cast(schema))))


def _coupon_outcome(as_of: Column) -> Column:
    is_current = (
        is_true("is_active")
        & is_not_true(as_of < col("starts_at"))
        & is_not_true(as_of > col("expires_at"))
    )
    return first_matching_label(
        {
            "not_active": ~is_current,
            "below_minimum": col("subtotal") < col("min_subtotal"),
        },
        "valid",
    )


def _extract_coupon_requests(events: DataFrame) -> DataFrame:
    return events.filter(col("event_type") == "coupon_check").select(
        "event_id",
        "created_at",
        "customer_id",
        normalize_code("coupon.code").alias("code"),
        round_money(null_to_zero("coupon.subtotal")).alias("subtotal"),
    )


def validate_coupons(events: DataFrame, coupons: DataFrame) -> DataFrame:
    """Validate each coupon request as of its event time."""
    message = coalesce("message", concat("code", lit(" is applied to your order")))
    return (
        _extract_coupon_requests(events)
        .join(coupons, "code", "left")
        .withColumn("outcome", _coupon_outcome(col("created_at")))
        .withColumn("message", when(col("outcome") == "valid", message))
        .select("event_id", "customer_id", "code", "subtotal", "outcome", "message")
    )


def checkout_totals(
    entries: DataFrame,
    catalogue: DataFrame,
    events: DataFrame,
    coupons: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Compute each open cart's total, applying the customer's last requested coupon if it is valid at ``as_of``."""
    carts = (
        _join_prices(entries.filter(col("place") == "cart"), catalogue)
        .groupBy("customer_id")
        .agg(_subtotal())
    )
    latest_codes = (
        _extract_coupon_requests(events)
        .groupBy("customer_id")
        .agg(max_by("code", "event_id").alias("code"))
    )
    subtotal = col("subtotal")
    is_coupon_valid = _coupon_outcome(timestamp_literal(as_of)) == "valid"
    uncapped_discount = coalesce(
        round_money(subtotal * col("percent") / 100), "amount", lit(0)
    )
    discount = round_money(
        when(is_coupon_valid, least(uncapped_discount, subtotal)).otherwise(0)
    )
    return (
        carts.join(latest_codes, "customer_id", "left")
        .join(coupons, "code", "left")
        .select(
            "customer_id",
            subtotal,
            when(is_coupon_valid, col("code")).alias("applied_code"),
            discount.alias("discount"),
            round_money(greatest(subtotal - discount, lit(0))).alias("total"),
        )
    )
