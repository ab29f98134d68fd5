"""Reference implementations of the file ingestion jobs, using Python's built-in CSV reader."""

from __future__ import annotations

import csv
import hashlib
import io
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from tests.helpers import run_sql, read_source_rows
from tillhouse.plans.statements import load_statement

WHITESPACE = " \t\n\v\f\r"
NULL_TOKENS = {None, "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}
REQUIRED_COLUMNS = {
    "deliveries": "order_id promised_delivery_ts actual_delivery_ts delivery_partner exception_flag",
    "support_interactions": (
        "interaction_id order_id csr_id interaction_ts channel resolution_minutes resolution_status"
    ),
    "csr_badges": "csr_id badge_type awarded_at expires_at",
}
SERVICE_FEEDS = (
    *REQUIRED_COLUMNS,
    "delivery_status",
    "distributor_master",
    "stockist_inventory",
)


def parse_csv(content: str | None) -> tuple[list[str] | None, list[dict]]:
    """Return the header and records. The header is None if the file is missing, empty or unparsable."""
    if content is None or content.count('"') % 2:
        return None, []
    lines = [
        line
        for line in csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if line
    ]
    return (
        (lines[0], [dict(zip(lines[0], line)) for line in lines[1:]])
        if lines
        else (None, [])
    )


def text(value):
    return None if value in NULL_TOKENS else value


def parse_integer(value):
    return (
        int(Decimal(value))
        if re.fullmatch(r"[+-]?[0-9]+(\.0+)?", value or "")
        else None
    )


def parse_decimal(value, quantum="0.01"):
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", value or ""):
        return Decimal(value).quantize(Decimal(quantum), ROUND_HALF_UP)
    return None


def moment(value, fmt="%Y-%m-%d %H:%M:%S"):
    try:
        parsed = datetime.strptime(value or "", fmt)
    except ValueError:
        return None
    return (
        parsed.replace(tzinfo=timezone.utc) if parsed.strftime(fmt) == value else None
    )


def _read_uploads(source, **filters):
    uploads = sorted(
        read_source_rows(source, "landed_files"), key=lambda upload: upload["upload_id"]
    )
    return [upload for upload in uploads if filters.items() <= upload.items()]


def _current(source, **filters):
    latest_uploads = {}
    for upload in _read_uploads(source, origin="bucket", **filters):
        key = upload["feed"], upload["path"]
        if upload["content"] is not None or key not in latest_uploads:
            latest_uploads[key] = upload
    return latest_uploads.values()


def _iter_records(uploads):
    for upload in uploads:
        for record_number, record in enumerate(parse_csv(upload["content"])[1], 1):
            yield upload, record_number, record.get


def land_changed_files(source):
    stored = {}
    for upload in _read_uploads(source, origin="bucket"):
        path, content = upload["path"], upload["content"]
        row = dict(
            upload_id=upload["upload_id"],
            path=path,
            content_md5=None,
            size_bytes=None,
            action="missing",
        )
        if content is not None:
            action = (
                "new"
                if path not in stored
                else "unchanged" if stored[path] == content else "changed"
            )
            data = content.encode()
            row.update(
                content_md5=hashlib.md5(data).hexdigest(),
                size_bytes=len(data),
                action=action,
            )
            stored[path] = content
        yield row


def _build_load_report(upload):
    header, records = parse_csv(upload["content"])
    missing_columns = (
        sorted(set(REQUIRED_COLUMNS.get(upload["feed"], "").split()) - set(header))
        if header
        else []
    )
    if upload["content"] is None:
        outcome = "missing"
    else:
        outcome = (
            "unparsable"
            if header is None
            else "rejected" if missing_columns else "loaded"
        )
    return dict(
        feed=upload["feed"],
        path=upload["path"],
        upload_id=None if outcome == "missing" else upload["upload_id"],
        outcome=outcome,
        missing_columns=",".join(missing_columns),
        record_count=len(records) if outcome == "loaded" else 0,
    )


def load_raw_feeds(source):
    return map(_build_load_report, _current(source))


def loyalty_feed_ingest(source):
    uploads_by_file = defaultdict(dict)
    for upload in _read_uploads(source):
        if upload["feed"] in (
            "loyalty_purchases",
            "loyalty_preferences",
            "loyalty_affinity",
        ):
            uploads_by_file[upload["feed"], upload["path"]][upload["origin"]] = upload
    for (feed, path), latest_by_origin in uploads_by_file.items():
        candidates = [
            latest_by_origin.get("bucket", {}),
            latest_by_origin.get("fallback", {}),
        ]
        selected = next(
            (upload for upload in candidates if upload.get("content") is not None), {}
        )
        header, records = parse_csv(selected.get("content"))
        yield dict(
            feed=feed,
            path=path,
            upload_id=selected.get("upload_id"),
            origin=selected.get("origin"),
            outcome="failed" if header is None else "loaded" if records else "skipped",
            record_count=len(records),
        )


def stage_order_files(source):
    for upload, record_number, get_field in _iter_records(
        _current(source, feed="orders")
    ):
        yield dict(
            path=upload["path"],
            record_number=record_number,
            **{
                name: parse_integer(get_field(name))
                for name in ("order_id", "customer_id", "product_id")
            },
            order_status=text(get_field("order_level_payment_status")),
            total_amount=parse_decimal(get_field("total_amount")),
            order_date=moment(get_field("order_date")),
        )


def stage_customer_files(source):
    for upload, record_number, get_field in _iter_records(
        _current(source, feed="customers")
    ):
        yield dict(
            path=upload["path"],
            record_number=record_number,
            customer_id=parse_integer(get_field("customer_id")),
            **{
                name: text(get_field(name))
                for name in ("first_name", "last_name", "email", "phone", "address")
            },
            signup_date=moment(get_field("signup_date")),
        )


def _parse_service_value(name, value):
    if name == "is_current":
        return (value or "").lower() == "true"
    if name in (
        "order_id",
        "interaction_id",
        "csr_id",
        "stockist_id",
        "sku_id",
        "resolution_minutes",
    ):
        return parse_integer(value)
    if name.endswith("_qty"):
        return parse_decimal(value, "1e-12")
    if name.endswith(("_ts", "_at", "_timestamp")):
        return moment(value)
    return (
        moment(value, "%Y-%m-%d")
        if name.endswith(("_date", "_from", "_to"))
        else text(value)
    )


def stage_service_files(source):
    for feed in SERVICE_FEEDS:
        loaded = [
            upload
            for upload in _current(source, feed=feed)
            if _build_load_report(upload)["outcome"] == "loaded"
        ]
        field_getters = [get_field for _, _, get_field in _iter_records(loaded)]
        for name in {
            name for upload in loaded for name in parse_csv(upload["content"])[0]
        }:
            column = [
                _parse_service_value(name, get_field(name))
                for get_field in field_getters
            ]
            yield dict(
                feed=feed,
                column_name=name,
                record_count=len(column),
                null_count=column.count(None),
                distinct_count=len(set(column) - {None}),
            )


def bronze_capture(source):
    for upload, record_number, get_field in _iter_records(
        _read_uploads(source, feed="orders")
    ):
        yield dict(
            upload_id=upload["upload_id"],
            record_number=record_number,
            path=upload["path"],
            landing_date=upload["uploaded_at"].date(),
            **{
                name: get_field(name) or None
                for name in (
                    "order_id",
                    "total_amount",
                    "product_name",
                    "discount_code",
                )
            },
        )


def medallion_refresh(source):
    valid_records = []
    for upload, record_number, get_field in _iter_records(
        _read_uploads(source, feed="orders")
    ):
        order_id, order_date, amount = (
            parse_integer(get_field("order_id")),
            moment(get_field("order_date")),
            parse_decimal(get_field("total_amount")),
        )
        currency = (get_field("currency") or "").strip(WHITESPACE).upper()
        is_complete = None not in (order_id, order_date, amount) and currency in (
            "EUR",
            "USD",
            "GBP",
            "CHF",
        )
        if is_complete and text(get_field("discount_code")) is None:
            updated_at = moment(get_field("updated_at"))
            sort_key = (
                updated_at is not None,
                updated_at,
                upload["upload_id"],
                record_number,
            )
            valid_records.append(
                (
                    sort_key,
                    order_id,
                    (order_date.date(), text(get_field("channel")), currency),
                    amount,
                )
            )
    silver = {
        order_id: (group_key, amount)
        for _, order_id, group_key, amount in sorted(valid_records)
    }
    gold = defaultdict(list)
    for group_key, amount in silver.values():
        gold[group_key].append(amount)
    for (day, channel, currency), amounts in gold.items():
        yield dict(
            order_day=day,
            channel=channel,
            currency=currency,
            orders=len(amounts),
            revenue=sum(amounts),
        )


def convert_order_currency(source):
    rates = {}
    for _, _, get_field in _iter_records(_read_uploads(source, feed="fx_rates")):
        rate = (
            text(get_field("currency")),
            moment(get_field("rate_hour")),
            parse_decimal(get_field("eur_rate"), "0.000001"),
        )
        if None not in rate:
            rates[rate[:2]] = rate[2]
    for order in run_sql(source, load_statement("latest_orders")).to_pylist():
        currency = order["currency"] and order["currency"].strip(WHITESPACE).upper()
        hour = order["order_date"] and order["order_date"].replace(
            minute=0, second=0, microsecond=0
        )
        rate = Decimal(1) if currency == "EUR" else rates.get((currency, hour))
        amount = order["total_amount"]
        yield dict(
            order_id=order["order_id"],
            order_date=order["order_date"],
            currency=currency,
            total_amount=amount,
            eur_rate=rate,
            amount_eur=(
                None if None in (rate, amount) else parse_decimal(f"{rate * amount:f}")
            ),
        )
