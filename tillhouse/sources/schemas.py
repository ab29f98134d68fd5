"""Explicit schemas for every raw table and CSV feed. Types are never inferred."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.parsing import ISO_TIMESTAMP_PATTERN, TIMESTAMP_SECONDS_PATTERN

TABLE_SCHEMAS = {
    "order_feed": """
        feed_row bigint, order_id bigint, customer_id bigint, order_date timestamp,
        total_amount decimal(18,2), order_level_payment_status string, product_id bigint,
        product_name string, category string, price decimal(18,2), quantity int, payment_id bigint,
        payment_method string, transaction_payment_status string, channel string, currency string,
        discount_amount decimal(18,2), updated_at timestamp""",
    "customers_source": """
        customer_id bigint, first_name string, last_name string, email string, phone string,
        address string, gender string, role string, theme_preference string, region string,
        signup_date timestamp, updated_at timestamp""",
    "product_catalog": """
        product_id bigint, name string, category string, price decimal(18,2), image_url string,
        created_at timestamp, updated_at timestamp,
        csr struct<carbon_footprint_kg: decimal(10,2), supplier_certifications: string,
                   last_verified: date, data_source: string, data_completeness: string>,
        segment string, affinity_score double""",
    "delivery_feed": """
        delivery_id string, order_id bigint, customer_id bigint, distributor_id string,
        stockist_id bigint, delivery_status string, status_timestamp timestamp,
        delivery_partner string, delivery_zone string, shipped_at timestamp,
        promised_delivery_ts timestamp, actual_delivery_ts timestamp, sla_due_date date,
        actual_delivery_date date, exception_flag string""",
    "support_interactions": """
        interaction_id bigint, order_id bigint, customer_id bigint, csr_id bigint,
        interaction_ts timestamp, channel string, resolution_minutes int, resolution_status string,
        sentiment string""",
    "csr_badges": """
        csr_id bigint, badge_type string, awarded_at timestamp, expires_at timestamp,
        customer_id bigint""",
    "distributor_master": """
        feed_row bigint, distributor_id string, distributor_name string,
        parent_distributor_id string, zone string, address_line1 string, address_line2 string,
        city string, state string, postal_code string, country string, effective_from date,
        effective_to date, is_current boolean""",
    "stockist_inventory": """
        feed_row bigint, snapshot_id string, stockist_id bigint, stockist_name string,
        distributor_id string, inventory_date date, sku_id bigint, sku_name string,
        on_hand_qty decimal(18,2), on_order_qty decimal(18,2), inventory_days_on_hand int,
        area_id string, erp_quantity string, warehouse_quantity string, snapshot_ts timestamp""",
    "loyalty_affinity": """
        feed_row bigint, customer_id bigint, product_id bigint, add_on_name string,
        affinity_score double, primary_category string""",
    "reminder_preferences": """
        preference_id bigint, customer_id bigint, product_id bigint, preferred_channel string,
        reminder_frequency string, reminder_window string, frequency_per_month decimal(4,1),
        timezone string, bundle_preferences string, quiet_hours_start string,
        quiet_hours_end string, last_notified timestamp, next_scheduled timestamp,
        last_modified_by string, updated_at timestamp""",
    "store_events": """
        event_id bigint, created_at timestamp, event_type string, source string,
        customer_id bigint, product_id bigint, order_id bigint, quantity int,
        review struct<rating: int, comment: string>,
        coupon struct<code: string, subtotal: decimal(12,2)>,
        order_doc struct<total_amount: decimal(12,2), payment_status: string, order_date: timestamp,
                         payment: struct<method: string, status: string>,
                         items: array<struct<product_id: bigint, product_name: string,
                                             category: string, price: decimal(12,2), quantity: int>>>,
        payload string""",
    "landed_files": """
        upload_id bigint, path string, feed string, origin string, uploaded_at timestamp,
        content string""",
}


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns."""


@cache
def _parse_ddl(columns: str) -> StructType:
    return StructType.fromDDL(columns)


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition: its schema, required columns, and boolean columns that default to false.

    ``time_form`` is the pattern that timestamps in partner uploads must match. ``coded_ids`` are ID
    columns that are numeric in uploads, but that other systems write as codes such as ``ST-01``.
    """

    columns: str
    required: tuple[str, ...] = ()
    false_by_default: tuple[str, ...] = ()
    time_form: str = ISO_TIMESTAMP_PATTERN
    coded_ids: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return _parse_ddl(self.columns)

    @property
    def schema_with_codes(self) -> StructType:
        string_overrides = {
            name: StructField(name, StringType()) for name in self.coded_ids
        }
        return StructType(
            [string_overrides.get(column.name, column) for column in self.schema]
        )

    def with_defaults(self, df: DataFrame) -> DataFrame:
        return df.fillna(False, list(self.false_by_default))


FEEDS = {
    "orders": Feed(
        """order_id bigint, customer_id bigint, order_date timestamp, total_amount decimal(18,2),
        order_level_payment_status string, product_id bigint, product_name string, category string,
        price decimal(18,2), payment_id bigint, payment_method string,
        transaction_payment_status string, channel string, currency string, updated_at timestamp""",
        time_form=TIMESTAMP_SECONDS_PATTERN,
    ),
    "customers": Feed(
        """customer_id bigint, first_name string, last_name string, email string, phone string,
        address string, signup_date timestamp""",
        time_form=TIMESTAMP_SECONDS_PATTERN,
    ),
    "deliveries": Feed(
        """order_id bigint, promised_delivery_ts timestamp, actual_delivery_ts timestamp,
        delivery_partner string, exception_flag string""",
        required=(
            "order_id",
            "promised_delivery_ts",
            "actual_delivery_ts",
            "delivery_partner",
            "exception_flag",
        ),
        time_form=TIMESTAMP_SECONDS_PATTERN,
    ),
    "delivery_status": Feed(
        """delivery_id string, order_id bigint, distributor_id string, stockist_id bigint,
        delivery_status string, status_timestamp timestamp, delivery_agent_id string,
        sla_due_date date, estimated_delivery_date date, actual_delivery_date date,
        delivery_zone string""",
        time_form=TIMESTAMP_SECONDS_PATTERN,
        coded_ids=("stockist_id",),
    ),
    "support_interactions": Feed(
        """interaction_id bigint, order_id bigint, csr_id bigint, interaction_ts timestamp,
        channel string, resolution_minutes bigint, resolution_status string""",
        required=(
            "interaction_id",
            "order_id",
            "csr_id",
            "interaction_ts",
            "channel",
            "resolution_minutes",
            "resolution_status",
        ),
        time_form=TIMESTAMP_SECONDS_PATTERN,
    ),
    "csr_badges": Feed(
        "csr_id bigint, badge_type string, awarded_at timestamp, expires_at timestamp",
        required=("csr_id", "badge_type", "awarded_at", "expires_at"),
        time_form=TIMESTAMP_SECONDS_PATTERN,
    ),
    "distributor_master": Feed(
        """distributor_id string, distributor_name string, parent_distributor_id string, zone string,
        address_line1 string, address_line2 string, city string, state string, postal_code string,
        country string, effective_from date, effective_to date, is_current boolean""",
        false_by_default=("is_current",),
    ),
    "stockist_inventory": Feed(
        """snapshot_id string, stockist_id bigint, distributor_id string, inventory_date date,
        sku_id bigint, sku_name string, on_hand_qty decimal(18,2), on_order_qty decimal(18,2)""",
        coded_ids=("stockist_id", "sku_id"),
    ),
    "support_cases": Feed(
        """case_id string, customer_id string, resolution_minutes int, sentiment string,
        breach_flag boolean, resolved_at timestamp"""
    ),
    "logistics_delivery_status": Feed(
        """shipment_id bigint, order_id bigint, distributor_id bigint, stockist_id bigint,
        shipped_at timestamp, delivered_at timestamp, status string"""
    ),
    "logistics_distributor_master": Feed(
        "distributor_id bigint, distributor_name string, region string, onboarded_at timestamp"
    ),
    "logistics_stockist_inventory": Feed(
        """stockist_id bigint, stockist_name string, distributor_id bigint,
        inventory_days_on_hand int, updated_at timestamp"""
    ),
    "loyalty_purchases": Feed(
        """customer_id bigint, order_id bigint, purchase_date timestamp,
        purchase_amount decimal(18,2), product_id bigint, product_category string"""
    ),
    "loyalty_preferences": Feed(
        """customer_id bigint, preferred_channel string, reminder_window string,
        frequency_per_month decimal(4,1), timezone string"""
    ),
    "loyalty_affinity": Feed(
        """customer_id bigint, product_id bigint, add_on_name string, affinity_score double,
        primary_category string"""
    ),
    "fx_rates": Feed("currency string, rate_hour timestamp, eur_rate decimal(18,6)"),
}


def get_table_schema(name: str) -> StructType:
    return _parse_ddl(TABLE_SCHEMAS[name])


def get_feed(name: str) -> Feed:
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; the feeds are {', '.join(FEEDS)}")
    return FEEDS[name]


def require_columns(
    actual_cols: Iterable[str], required_cols: Iterable[str], source_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any missing required columns. Extra columns are allowed."""
    missing_cols = sorted(set(required_cols) - set(actual_cols))
    if missing_cols:
        raise MissingColumnsError(
            f"{source_name} lacks the columns {', '.join(missing_cols)}"
        )
