"""The product catalogue: sales, reviews, sustainability, search, changes and history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    json_array_length,
    lit,
    lower,
    min_by,
    posexplode,
    replace,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.json_text import (
    json_array_or_empty,
    extract_json_strings,
    to_json_with_nulls,
)
from tillhouse.functions.measures import is_true
from tillhouse.functions.parsing import parse_decimal
from tillhouse.functions.patches import make_patch
from tillhouse.functions.text import (
    contains_ignore_case_and_accents,
    empty_to_null,
    first_matching_label,
    labels,
    default_if_empty,
    trimmed,
)
from tillhouse.operators.history import build_scd2_versions
from tillhouse.operators.joins import join_dimension, union_by_name
from tillhouse.operators.listing import (
    ListingSpec,
    parse_search_id,
    where_between,
    where_equal,
)
from tillhouse.operators.orders import units
from tillhouse.operators.ranking import top_per_key
from tillhouse.operators.reviews import author_name
from tillhouse.operators.screening import MergeResult, split_rejected_rows
from tillhouse.operators.upserts import apply_patches
from tillhouse.operators.validation import (
    member,
    product_error_conditions,
    parse_requests,
    has_any_member,
)
from tillhouse.sources.storage import materialise

WRITABLE_FIELDS = ("name", "category", "price", "image_url")

# Maps the storefront's sort option names to sort specifications.
STOREFRONT_SORTS = {
    "name": "name",
    "price_asc": "price",
    "price_desc": "price:desc",
    "newest": "created_at:desc",
    "popular": "total_sold:desc",
}
STOREFRONT_LISTING = ListingSpec(
    sortable=("name", "price", "created_at", "total_sold"),
    default_sort="name",
    key=("product_id",),
    max_size=50,
)
ADMIN_LISTING = ListingSpec(
    sortable=("created_at", "updated_at", "name", "category", "price"),
    default_sort="created_at:desc",
    key=("product_id",),
    default_size=10,
    max_size=100,
)


def extract_reviews(events: DataFrame) -> DataFrame:
    """Return the submitted reviews that have a rating from 1 to 5."""
    valid_reviews = events.filter(
        (col("event_type") == "review_create") & col("review.rating").between(1, 5)
    )
    return valid_reviews.select(
        "product_id",
        "event_id",
        "created_at",
        "customer_id",
        "review.rating",
        "review.comment",
    )


def _certification_count() -> Column:
    return json_array_length(json_array_or_empty("csr.supplier_certifications"))


def with_sales_and_ratings(
    products: DataFrame, items: DataFrame, events: DataFrame
) -> DataFrame:
    """Add ``total_sold``, ``review_count`` and ``average_rating``, each defaulting to 0."""
    sales = items.groupBy("product_id").agg(F.sum(units()).alias("total_sold"))
    ratings = (
        extract_reviews(events)
        .groupBy("product_id")
        .agg(count("*").alias("review_count"), avg("rating").alias("average_rating"))
    )
    joined = products.join(sales, "product_id", "left").join(
        ratings, "product_id", "left"
    )
    return joined.fillna(0, ["total_sold", "review_count", "average_rating"])


def product_stats(
    catalogue: DataFrame, items: DataFrame, events: DataFrame
) -> DataFrame:
    """Return units sold, ratings and sustainability data for every product."""
    return with_sales_and_ratings(catalogue, items, events).select(
        "product_id",
        "name",
        "category",
        "price",
        "total_sold",
        "review_count",
        "average_rating",
        *_sustainability_columns(),
        _certification_count().alias("certification_count"),
    )


def _sustainability_columns() -> list[Column]:
    return [
        col("csr.carbon_footprint_kg")
        .cast("decimal(18,2)")
        .alias("carbon_footprint_kg"),
        default_if_empty("csr.data_completeness", "missing").alias("data_completeness"),
    ]


def product_details(
    catalogue: DataFrame, items: DataFrame, events: DataFrame, recent_orders: DataFrame
) -> DataFrame:
    """Build the product page data, given the output of ``recent_orders_per_product``. Arrays are serialized as strings."""
    order = struct(
        col("order_id").alias("id"),
        col("order_date").alias("date"),
        col("total_amount").alias("totalAmount"),
        col("payment_status").alias("status"),
    )
    orders_newest_first = sort_array(
        collect_list(struct("position", order.alias("order")))
    )["order"]
    orders_by_product = recent_orders.groupBy("product_id").agg(
        orders_newest_first.alias("orders")
    )
    products = with_sales_and_ratings(catalogue, items, events).join(
        orders_by_product, "product_id", "left"
    )
    return products.select(
        "product_id",
        *WRITABLE_FIELDS,
        "created_at",
        "total_sold",
        "review_count",
        "average_rating",
        *_sustainability_columns(),
        "csr.last_verified",
        "csr.data_source",
        concat_ws("|", extract_json_strings("csr.supplier_certifications")).alias(
            "certifications"
        ),
        concat_ws("|", _alert_messages()).alias("alerts"),
        concat_ws(",", col("orders.id").cast("array<string>")).alias(
            "recent_order_ids"
        ),
        default_if_empty(to_json_with_nulls(col("orders")), "[]").alias(
            "recent_orders"
        ),
    )


def find_products(
    catalogue: DataFrame,
    *,
    category: str | None = None,
    min_price: Decimal | None = None,
    max_price: Decimal | None = None,
    search: str | None = None,
    match_id: bool = False,
) -> DataFrame:
    """Filter the catalogue. ``search`` matches a substring of the name or, with ``match_id``, the product id."""
    filtered = where_between(
        where_equal(catalogue, category=category), "price", min_price, max_price
    )
    if not search:
        return filtered
    name_matches = contains_ignore_case_and_accents("name", search)
    return filtered.filter(
        name_matches | (col("product_id") == parse_search_id(search))
        if match_id
        else name_matches
    )


def _alert_messages() -> Column:
    alerts = {
        "Carbon footprint data pending supplier confirmation": col(
            "csr.carbon_footprint_kg"
        ).isNull(),
        "Supplier certifications not yet documented": _certification_count() == 0,
        "CSR data marked as missing; please verify before promoting": col(
            "csr.data_completeness"
        )
        == "missing",
    }
    return array_compact(
        array(*[when(condition, message) for message, condition in alerts.items()])
    )


def sustainability_alerts(catalogue: DataFrame) -> DataFrame:
    """Return one row per product and alert about missing sustainability data."""
    alerts = catalogue.select(
        "product_id", posexplode(_alert_messages()).alias("position", "message")
    )
    return alerts.withColumn("position", col("position") + 1)


def get_latest_reviews(
    events: DataFrame,
    catalogue: DataFrame,
    customers: DataFrame,
    limit: int = 10,
    offset: int = 0,
) -> DataFrame:
    """Return one page of reviews per product, newest first, with the author's name."""
    latest_reviews = top_per_key(
        extract_reviews(events),
        ["product_id"],
        [desc("created_at"), desc("event_id")],
        offset + limit,
    )
    return (
        latest_reviews.filter(col("position") > offset)
        .join(catalogue.select("product_id"), "product_id")
        .join(customers, "customer_id", "left")
        .select(
            "product_id",
            "position",
            "event_id",
            "created_at",
            "rating",
            "comment",
            author_name(),
        )
    )


def build_category_bundles(catalogue: DataFrame, bundle_size: int = 4) -> DataFrame:
    """Return the first ``bundle_size`` products by id per category, with the bundle key and the category's product count."""
    category_counts = catalogue.groupBy("category").agg(
        count("*").alias("product_count")
    )
    bundle_key = replace(lower("category"), lit(" "), lit("-")).alias("bundle_key")
    return (
        top_per_key(catalogue, ["category"], ["product_id"], bundle_size)
        .join(category_counts, "category")
        .select(
            "category",
            "position",
            bundle_key,
            "product_count",
            "product_id",
            "name",
            "price",
            "image_url",
        )
    )


def _parse_product_requests(events: DataFrame) -> DataFrame:
    """Parse create and update requests into one patch per writable field, plus their validation ``errors``."""
    is_creation = col("event_type") == "product_create"
    values = {
        "name": trimmed(member("name")),
        "category": trimmed(member("category")),
        "price": parse_decimal(member("price")),
        "image_url": empty_to_null(member("image_url")),
    }
    error_conditions = {
        name: (is_creation | has_any_member(name))
        & (is_invalid | values[name].isNull())
        for name, is_invalid in product_error_conditions().items()
    }
    error_conditions["product_id"] = col("product_id").isNull()
    error_conditions["no_writable_field"] = ~has_any_member(*WRITABLE_FIELDS)
    return parse_requests(events, "product_create", "product_update").select(
        "event_id",
        "event_type",
        "created_at",
        "product_id",
        "payload",
        is_creation.alias("is_creation"),
        labels(error_conditions).alias("errors"),
        *[
            make_patch(value, has_any_member(name)).alias(name)
            for name, value in values.items()
        ],
    )


def merge_changes(catalogue: DataFrame, events: DataFrame) -> MergeResult:
    """Merge create and update requests in arrival order, recording each product's outcome in ``action``.

    The first valid create request for an unused id inserts the product. An update applies only once the
    product exists, and is rejected entirely if any field that it supplies is invalid.
    """
    existing_ids = catalogue.select("product_id", lit(True).alias("is_stored"))
    requests = materialise(
        _parse_product_requests(events).join(existing_ids, "product_id", "left")
    )
    inserts = (
        requests.filter(
            col("is_creation") & (col("errors") == "") & col("is_stored").isNull()
        )
        .groupBy("product_id")
        .agg(
            F.min("event_id").alias("born_with"),
            min_by("created_at", "event_id").alias("created_at"),
        )
    )
    exists_before_event = is_true("is_stored") | is_true(
        col("born_with") < col("event_id")
    )
    conflict_conditions = {
        "duplicate_id": col("is_creation") & exists_before_event,
        "unknown_product": ~col("is_creation") & ~exists_before_event,
    }
    accepted, rejected = split_rejected_rows(
        join_dimension(requests, inserts.drop("created_at"), "product_id"),
        coalesce(empty_to_null("errors"), first_matching_label(conflict_conditions)),
    )
    products = union_by_name(
        [
            catalogue,
            inserts.select("product_id", "created_at", lit(True).alias("is_new")),
        ]
    )
    patches = {name: col(name) for name in WRITABLE_FIELDS} | {
        "updated_at": make_patch("created_at")
    }
    merged = apply_patches(products, accepted, "product_id", "event_id", patches)
    action = first_matching_label(
        {"inserted": col("is_new"), "updated": col("patch_count") > 0}, "kept"
    )
    return MergeResult(
        merged.select(*catalogue.columns, action.alias("action")),
        rejected.select(
            "event_id", "event_type", "created_at", "product_id", "payload", "reasons"
        ),
    )


def product_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, category and price from its order lines."""
    tracked_cols = ["product_name", "category", "price"]
    observations = feed.dropna(
        subset=["product_id", "order_date", *tracked_cols]
    ).select(
        "product_id",
        col("order_date").alias("valid_from"),
        "feed_row",
        *[make_patch(name).alias(name) for name in tracked_cols],
    )
    return build_scd2_versions(
        observations, "product_id", ["valid_from", "feed_row"], tracked_cols
    )
