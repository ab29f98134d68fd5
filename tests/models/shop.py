"""Reference implementations of the event log jobs, applying one event at a time."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

from tests.helpers import read_source_rows
from tests.models.files import WHITESPACE, parse_decimal

CUSTOMER_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "gender",
    "role",
    "theme_preference",
)
CONTACT_FIELDS = ("email", "phone", "address")
PRODUCT_FIELDS = ("name", "category", "price", "image_url")


def _read_events(source, *event_types):
    events = sorted(
        read_source_rows(source, "store_events"), key=lambda event: event["event_id"]
    )
    return [
        event
        for event in events
        if not event_types or event["event_type"] in event_types
    ]


def _customers_by_id(source):
    return {
        row["customer_id"]: row for row in read_source_rows(source, "customers_source")
    }


def _products_by_id(source):
    return {
        row["product_id"]: row for row in read_source_rows(source, "product_catalog")
    }


def _select_fields(row, *names):
    return {name: row.get(name) for name in names}


def _parse_json_or_empty(text, expected_type):
    try:
        value = json.loads(text or "", parse_float=str, parse_int=str)
    except ValueError:
        return expected_type()
    return value if isinstance(value, expected_type) else expected_type()


def _is_email(text):
    local, _, domain = text.partition("@")
    return (
        bool(local)
        and "@" not in domain
        and "." in domain[1:-1]
        and not set(text) & set(WHITESPACE)
    )


def _is_valid_field(name, value):
    if name == "gender":
        return value in (None, "male", "female", "other")
    if name == "role":
        return value in (None, "customer", "admin")
    if value is None:
        return False
    if name == "email":
        return _is_email(value)
    if name == "price":
        return parse_decimal(value) is not None and Decimal(value) >= 0
    if name == "rating":
        return 1 <= value <= 5
    return len(value) >= 4 if name == "comment" else len(value.strip(WHITESPACE)) >= 2


def _get_invalid_fields(event):
    if event["event_type"] == "review_create":
        fields, names_to_validate = event["review"] or {}, ("rating", "comment")
    elif event["event_type"] == "product_create":
        fields, names_to_validate = _parse_json_or_empty(event["payload"], dict), (
            "name",
            "category",
            "price",
        )
    else:
        fields, names_to_validate = _parse_json_or_empty(event["payload"], dict), (
            "email",
            "first_name",
            "last_name",
            "gender",
            "role",
        )
    return [
        name
        for name in names_to_validate
        if not _is_valid_field(name, fields.get(name))
    ]


def validate_store_records(source):
    for event in _read_events(
        source, "customer_create", "product_create", "review_create"
    ):
        errors = _get_invalid_fields(event)
        yield _select_fields(event, "event_id", "event_type") | dict(
            errors=",".join(errors), is_valid=not errors
        )


def register_customers(source):
    customers = _customers_by_id(source)
    seen_ids = set(customers)
    seen_emails = {
        row["email"].lower() for row in customers.values() if row["email"] is not None
    }
    for event in _read_events(source, "customer_create"):
        fields = _parse_json_or_empty(event["payload"], dict)
        profile = {}
        if event["customer_id"] is None or _get_invalid_fields(event):
            outcome = "invalid"
        elif event["customer_id"] in seen_ids:
            outcome = "duplicate_id"
        else:
            seen_ids.add(event["customer_id"])
            outcome = (
                "duplicate_email"
                if fields["email"].lower() in seen_emails
                else "inserted"
            )
        if outcome == "inserted":
            seen_emails.add(fields["email"].lower())
            profile = dict(
                email=fields["email"],
                first_name=fields["first_name"].strip(WHITESPACE),
                last_name=fields["last_name"].strip(WHITESPACE),
                gender=fields.get("gender") or "other",
                role=fields.get("role") or "customer",
                theme_preference=fields.get("theme_preference") or "sunrise",
                signup_date=event["created_at"],
            )
        output_fields = _select_fields(
            profile,
            "email",
            "first_name",
            "last_name",
            "gender",
            "role",
            "theme_preference",
            "signup_date",
        )
        yield _select_fields(event, "event_id", "customer_id") | dict(
            outcome=outcome
        ) | output_fields


def _build_customer_patch(event, names):
    supplied = {
        name: value
        for name, value in _parse_json_or_empty(event["payload"], dict).items()
        if name in names
    }
    blank_defaults = {"phone": None, "address": None, "gender": "other"}
    return {
        name: value or blank_defaults.get(name, value)
        for name, value in supplied.items()
    }


def patch_customers(source):
    customers = {
        key: row | {"patch_count": 0} for key, row in _customers_by_id(source).items()
    }
    for event in _read_events(source, "customer_update"):
        row, patch = customers.get(event["customer_id"]), _build_customer_patch(
            event, CUSTOMER_FIELDS
        )
        if row and patch:
            row.update(
                patch,
                patch_count=row["patch_count"] + 1,
                updated_at=event["created_at"],
            )
    return [
        _select_fields(
            row, "customer_id", *CUSTOMER_FIELDS, "patch_count", "updated_at"
        )
        for row in customers.values()
    ]


def customer_history_scd2(source):
    histories = {
        key: [(row["signup_date"], _select_fields(row, *CONTACT_FIELDS))]
        for key, row in _customers_by_id(source).items()
    }
    for event in sorted(
        _read_events(source, "customer_update"), key=lambda event: event["created_at"]
    ):
        if history := histories.get(event["customer_id"]):
            contact = history[-1][1] | _build_customer_patch(event, CONTACT_FIELDS)
            if contact != history[-1][1]:
                history.append((event["created_at"], contact))
    for customer_id, history in histories.items():
        end_times = [
            f"{start - timedelta(seconds=1):%Y-%m-%d %H:%M:%S}"
            for start, _ in history[1:]
        ]
        for version, ((start, contact), end) in enumerate(
            zip(history, [*end_times, "9999-12-31 23:59:59"]), 1
        ):
            validity = dict(
                valid_from=start, valid_to=end, current_flag=version == len(history)
            )
            yield dict(
                customer_id=customer_id, version_number=version
            ) | contact | validity


def merge_product_changes(source):
    products = {
        key: row | {"action": "kept"} for key, row in _products_by_id(source).items()
    }
    for event in _read_events(source, "product_create", "product_update"):
        key = event["product_id"]
        patch = {
            name: value
            for name, value in _parse_json_or_empty(event["payload"], dict).items()
            if name in PRODUCT_FIELDS
        }
        if event["event_type"] == "product_create":
            if key is None or key in products or _get_invalid_fields(event):
                continue
            products[key] = dict(product_id=key, action="inserted")
        elif key not in products or not patch:
            continue
        elif not all(
            name == "image_url" or _is_valid_field(name, value)
            for name, value in patch.items()
        ):
            continue
        row = products[key]
        for name, value in patch.items():
            if name == "image_url":
                row[name] = value or None
            else:
                row[name] = (
                    parse_decimal(value) if name == "price" else value.strip(WHITESPACE)
                )
        row.update(
            updated_at=event["created_at"],
            action=row["action"].replace("kept", "updated"),
        )
    return [
        _select_fields(row, "product_id", *PRODUCT_FIELDS, "updated_at", "action")
        for row in products.values()
    ]


def delete_with_cascade(source):
    events, order_lines = _read_events(source), read_source_rows(source, "order_feed")
    preference_counts = Counter(
        row["customer_id"] for row in read_source_rows(source, "reminder_preferences")
    )
    ids_by_entity = dict(
        order={line["order_id"] for line in order_lines},
        product=_products_by_id(source),
        customer=_customers_by_id(source),
    )
    for entity, ids in ids_by_entity.items():
        key = f"{entity}_id"
        for entity_id in {
            event[key] for event in _read_events(source, f"{entity}_delete")
        } - {None}:
            line_count = sum(line[key] == entity_id for line in order_lines)
            row = dict(
                entity=entity,
                entity_id=entity_id,
                outcome="deleted",
                rows_removed=0,
                rows_unlinked=0,
            )
            if entity_id not in ids:
                row["outcome"] = "not_found"
            elif entity == "order":
                order_lines, row["rows_removed"] = [
                    line for line in order_lines if line[key] != entity_id
                ], line_count
            elif line_count:
                row["outcome"] = "refused"
            else:
                related_events = {
                    event["event_id"]: event["event_type"] or ""
                    for event in events
                    if event[key] == entity_id
                }
                deleted_ids = {
                    event_id
                    for event_id, event_type in related_events.items()
                    if event_type.startswith(("cart_", "wishlist_"))
                    or (entity, event_type) == ("product", "review_create")
                }
                events, row["rows_removed"] = [
                    event for event in events if event["event_id"] not in deleted_ids
                ], len(deleted_ids)
                if entity == "customer":
                    row.update(
                        rows_removed=len(deleted_ids) + preference_counts[entity_id],
                        rows_unlinked=len(related_events) - len(deleted_ids),
                    )
            yield row


def replay_cart_events(source):
    products = _products_by_id(source)
    baskets = defaultdict(dict)
    for event in _read_events(source):
        event_type = event["event_type"]
        product_id = event["product_id"]
        requested_qty = event["quantity"] or 0
        if event["customer_id"] is None:
            continue
        basket, event_time = baskets[event["customer_id"]], event["created_at"]
        place, quantity, _ = basket.get(product_id, (None, 0, None))
        if event_type == "cart_clear":
            baskets[event["customer_id"]] = {
                key: entry for key, entry in basket.items() if entry[0] != "cart"
            }
        elif event_type == "cart_add" and product_id in products:
            basket[product_id] = (
                "cart",
                min((quantity if place == "cart" else 0) + max(requested_qty, 1), 999),
                event_time,
            )
        elif (event_type, place) == ("cart_set", "cart") and requested_qty >= 1:
            basket[product_id] = "cart", min(requested_qty, 999), event_time
        elif (event_type, place) in (
            ("cart_set", "cart"),
            ("cart_remove", "cart"),
            ("wishlist_remove", "wishlist"),
        ):
            del basket[product_id]
        elif (event_type, place) in (
            ("cart_to_wishlist", "cart"),
            ("wishlist_to_cart", "wishlist"),
        ):
            basket[product_id] = event_type.rpartition("_")[2], quantity, event_time
    for customer_id, basket in baskets.items():
        for product_id, (place, quantity, updated_at) in basket.items():
            yield dict(
                customer_id=customer_id,
                product_id=product_id,
                place=place,
                quantity=quantity,
                updated_at=updated_at,
            )


def cart_snapshots(source):
    products = _products_by_id(source)
    baskets = defaultdict(lambda: {"cart": [], "wishlist": []})
    for entry in sorted(
        replay_cart_events(source),
        key=lambda row: (row["updated_at"], row["product_id"]),
    ):
        baskets[entry["customer_id"]][entry["place"]].insert(
            0, (entry["product_id"], entry["quantity"])
        )
    for customer_id, basket in baskets.items():
        yield dict(
            customer_id=customer_id,
            total_items=sum(quantity for _, quantity in basket["cart"]),
            subtotal=sum(
                products[product_id]["price"] * quantity
                for product_id, quantity in basket["cart"]
            ),
            **{
                f"{place}_items": ",".join(
                    f"{product_id}:{quantity}" for product_id, quantity in basket[place]
                )
                for place in basket
            },
        )


def checkout_totals(source):
    coupon_codes = {
        event["customer_id"]: (event["coupon"] or {}).get("code")
        for event in _read_events(source, "coupon_check")
    }
    for cart in cart_snapshots(source):
        subtotal = cart["subtotal"]
        code = (coupon_codes.get(cart["customer_id"]) or "").strip(WHITESPACE).upper()
        eligible_discounts = {"HELLO10": Decimal(subtotal) / 10}
        if subtotal >= 75:
            eligible_discounts["POST15"] = Decimal(15)
        if subtotal >= 200:
            eligible_discounts["CROWN25"] = subtotal / 4
        discount = (
            min(parse_decimal(f"{eligible_discounts[code]:f}"), subtotal)
            if code in eligible_discounts
            else 0
        )
        if cart["cart_items"]:
            discount_fields = dict(
                applied_code=code if code in eligible_discounts else None,
                discount=discount,
            )
            yield _select_fields(
                cart, "customer_id", "subtotal"
            ) | discount_fields | dict(total=max(subtotal - discount, 0))


def reminder_outbox(source):
    customers = _customers_by_id(source)
    for preference in read_source_rows(source, "reminder_preferences"):
        customer = customers.get(preference["customer_id"])
        if preference["product_id"] is not None or customer is None:
            continue
        channel = preference["preferred_channel"]
        frequency = preference["reminder_frequency"]
        channel = channel if channel in ("sms", "push") else "email"
        bundles = _parse_json_or_empty(preference["bundle_preferences"], list)
        names = [
            bundle if isinstance(bundle, str) else bundle.get("name") or None
            for bundle in bundles
        ]
        bullets = "\n".join(f"• {name}" for name in names if name is not None)
        yield _select_fields(preference, "preference_id", "customer_id") | dict(
            recipient_email=customer["email"],
            channel=channel,
            subject="Reminder preferences updated",
            status="pending",
            body=(
                f"Hi {customer['first_name'] or 'there'},\n\nThanks for refreshing your reminder cadence.\n"
                f"Frequency: {frequency if frequency in ('daily', 'monthly', 'quarterly') else 'weekly'}\n"
                f"Channel: {channel}\nPreferred bundles:\n{bullets if bundles else 'No bundles selected'}"
            ),
        )
