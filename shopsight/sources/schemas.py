"""Declared schemas of the shop and chat tables, their keys and required columns.

Tables are always read with these schemas (never inferred), so a file whose
columns drift fails loudly at the scan instead of deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
TS = T.TimestampNTZType()
STR = T.StringType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WEBSITE_SESSIONS = _schema(
    ("website_session_id", LONG), ("created_at", TS), ("user_id", LONG),
    ("is_repeat_session", LONG), ("utm_source", STR), ("utm_campaign", STR),
    ("utm_content", STR), ("device_type", STR), ("http_referer", STR),
)
WEBSITE_PAGEVIEWS = _schema(
    ("website_pageview_id", LONG), ("created_at", TS), ("website_session_id", LONG),
    ("pageview_url", STR),
)
SHOP_ORDERS = _schema(
    ("order_id", LONG), ("created_at", TS), ("website_session_id", LONG),
    ("primary_product_id", LONG), ("items_purchased", LONG), ("price_usd", MONEY),
    ("cogs_usd", MONEY),
)
ORDER_ITEMS = _schema(
    ("order_item_id", LONG), ("created_at", TS), ("order_id", LONG), ("product_id", LONG),
    ("price_usd", MONEY), ("cogs_usd", MONEY), ("is_primary_item", LONG),
)
ORDER_ITEM_REFUNDS = _schema(
    ("order_item_refund_id", LONG), ("created_at", TS), ("order_item_id", LONG),
    ("order_id", LONG), ("refund_amount_usd", MONEY),
)
PRODUCTS = _schema(("product_id", LONG), ("created_at", TS), ("product_name", STR))
USERS = _schema(("user_id", LONG), ("created_at", TS), ("first_name", STR), ("last_name", STR))
SUPPORT_MEMBERS = _schema(
    ("support_member_id", LONG), ("created_at", TS), ("first_name", STR), ("last_name", STR),
)
CHAT_SESSIONS = _schema(
    ("chat_session_id", LONG), ("created_at", TS), ("user_id", LONG),
    ("support_member_id", LONG), ("website_session_id", LONG),
)
CHAT_MESSAGES = _schema(
    ("chat_messages_id", LONG), ("created_at", TS), ("chat_session_id", LONG),
    ("user_id", LONG), ("support_member_id", LONG), ("message_text", STR),
)
EXTRACT_LINES = _schema(("source_file", STR), ("line_number", LONG), ("line", STR))

SCHEMAS: dict[str, T.StructType] = {
    "website_sessions": WEBSITE_SESSIONS,
    "website_pageviews": WEBSITE_PAGEVIEWS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_item_refunds": ORDER_ITEM_REFUNDS,
    "products": PRODUCTS,
    "users": USERS,
    "support_members": SUPPORT_MEMBERS,
    "chat_sessions": CHAT_SESSIONS,
    "chat_messages": CHAT_MESSAGES,
    "extract_lines": EXTRACT_LINES,
    "traffic_extract_lines": EXTRACT_LINES,
}

SHOP_TABLES = (
    "website_sessions", "website_pageviews", "shop_orders", "order_items", "order_item_refunds",
)
CHAT_TABLES = ("users", "support_members", "chat_sessions", "chat_messages")
ALL_TABLES = SHOP_TABLES + ("products",) + CHAT_TABLES


def key_of(table: str) -> str:
    """Primary key column: the first column (chat_messages is keyed by its message id)."""
    return SCHEMAS[table].fieldNames()[0]


# Columns that must never be NULL, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "website_sessions": (
        "website_session_id", "created_at", "user_id", "is_repeat_session", "device_type",
    ),
    "website_pageviews": tuple(WEBSITE_PAGEVIEWS.fieldNames()),
    "shop_orders": tuple(SHOP_ORDERS.fieldNames()),
    "order_items": tuple(c for c in ORDER_ITEMS.fieldNames() if c != "is_primary_item"),
    "order_item_refunds": tuple(ORDER_ITEM_REFUNDS.fieldNames()),
    "products": tuple(PRODUCTS.fieldNames()),
    "users": tuple(USERS.fieldNames()),
    "support_members": tuple(SUPPORT_MEMBERS.fieldNames()),
    "chat_sessions": tuple(CHAT_SESSIONS.fieldNames()),
    "chat_messages": ("chat_messages_id", "created_at", "chat_session_id", "message_text"),
}

# Foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("website_pageviews", "website_session_id", "website_sessions", "website_session_id"),
    ("shop_orders", "website_session_id", "website_sessions", "website_session_id"),
    ("chat_sessions", "website_session_id", "website_sessions", "website_session_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_item_refunds", "order_id", "shop_orders", "order_id"),
    ("order_item_refunds", "order_item_id", "order_items", "order_item_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("shop_orders", "primary_product_id", "products", "product_id"),
    ("website_sessions", "user_id", "users", "user_id"),
    ("chat_sessions", "user_id", "users", "user_id"),
    ("chat_messages", "user_id", "users", "user_id"),
    ("chat_sessions", "support_member_id", "support_members", "support_member_id"),
    ("chat_messages", "support_member_id", "support_members", "support_member_id"),
    ("chat_messages", "chat_session_id", "chat_sessions", "chat_session_id"),
)

# String length limits of the source schema: table -> {column: limit}.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "users": {"first_name": 50, "last_name": 50},
    "support_members": {"first_name": 50, "last_name": 50},
    "chat_messages": {"message_text": 200},
}
