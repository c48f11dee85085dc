"""Schemas of the source tables."""

SCHEMAS: dict[str, dict[str, str]] = {
    "market_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_seq": "bigint",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_description_length": "int",
        "product_photos_qty": "int",
        "product_weight_g": "int",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "complaint_taxonomy": {
        "category_id": "bigint",
        "category_name": "string",
        "category_name_pt": "string",
        "category_description": "string",
        "keywords": "array<string>",
    },
    "label_log": {
        "log_seq": "bigint",
        "order_id": "string",
        "category_id": "bigint",
    },
    "classifier_calls": {
        "call_id": "bigint",
        "batch_id": "bigint",
        "attempt": "int",
        "order_ids": "array<string>",
        "reply": "string",
    },
}

COMPLAINT_TABLES = ("complaint_taxonomy", "label_log", "classifier_calls")
# The nine tables that the marketplace exports.
CORE_TABLES = tuple(name for name in SCHEMAS if name not in COMPLAINT_TABLES)

# Timestamps that the source systems store as free text. A table may hold them as strings or as timestamps.
STRING_TIMESTAMP_COLUMNS = (
    "order_approved_at",
    "order_delivered_carrier_date",
    "shipping_limit_date",
    "review_creation_date",
)

# Typed when present, but not required by any job.
OPTIONAL_COLUMNS = (
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "shipping_limit_date",
    "review_creation_date",
)


def ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def missing_columns(table: str, actual_columns: list[str]) -> list[str]:
    """Return the required columns missing from a source table, formatted as ``table.column``."""
    return [
        f"{table}.{name}"
        for name in SCHEMAS[table]
        if name not in (*actual_columns, *OPTIONAL_COLUMNS)
    ]
