"""The shop's tables: one declared schema, key, limit set and layout per table.

Schemas are fixed and never inferred. The first column of every table is the
key a constrained staging database would hold as its primary key. The layout
says how the warehouse copy is distributed: hashed by a key column, spread with
no key, or replicated to every worker.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Layout:
    """How a warehouse table is distributed.

    ``policy`` is ``"hash"`` (rows with equal ``key`` in the same bucket),
    ``"random"`` (no key) or ``"replicated"`` (one copy read whole by every task).
    """

    policy: str
    key: str | None = None

    def describe(self) -> str:
        return f"hash({self.key})" if self.policy == "hash" else self.policy


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    layout: Layout
    # Staging limits: column -> maximum length in characters.
    max_length: dict[str, int] = field(default_factory=dict)
    # Money columns, which a staging NUMBER(10,2) bounds below 10^8.
    money: tuple[str, ...] = ()
    # 0/1 flags stored in one decimal digit.
    flags: tuple[str, ...] = ()
    # Name of the CSV export file holding this table.
    export_file: str = ""

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def id_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.LongType)]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()

PRODUCTS = TableSpec(
    "products",
    _schema(("product_id", L), ("created_at", TS), ("product_name", S)),
    Layout("random"),
    max_length={"product_name": 200},
    export_file="products.csv",
)

WEBSITE_SESSIONS = TableSpec(
    "website_sessions",
    _schema(
        ("website_session_id", L), ("created_at", TS), ("user_id", L), ("is_repeat_session", I),
        ("utm_source", S), ("utm_campaign", S), ("utm_content", S), ("device_type", S), ("http_referer", S),
    ),
    Layout("hash", "website_session_id"),
    max_length={"utm_source": 100, "utm_campaign": 100, "utm_content": 100, "device_type": 50, "http_referer": 200},
    flags=("is_repeat_session",),
    export_file="website_sessions.csv",
)

WEBSITE_PAGEVIEWS = TableSpec(
    "website_pageviews",
    _schema(("website_pageview_id", L), ("created_at", TS), ("website_session_id", L), ("pageview_url", S)),
    Layout("hash", "website_session_id"),
    max_length={"pageview_url": 200},
    export_file="website_pageviews.csv",
)

SHOP_ORDERS = TableSpec(
    "shop_orders",
    _schema(
        ("order_id", L), ("created_at", TS), ("website_session_id", L), ("user_id", L),
        ("primary_product_id", L), ("items_purchased", I), ("price_usd", MONEY), ("cogs_usd", MONEY),
    ),
    Layout("hash", "website_session_id"),
    money=("price_usd", "cogs_usd"),
    export_file="orders.csv",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    _schema(
        ("order_item_id", L), ("created_at", TS), ("order_id", L), ("product_id", L),
        ("is_primary_item", I), ("price_usd", MONEY), ("cogs_usd", MONEY),
    ),
    Layout("hash", "order_id"),
    money=("price_usd", "cogs_usd"),
    flags=("is_primary_item",),
    export_file="order_items.csv",
)

ORDER_ITEM_REFUNDS = TableSpec(
    "order_item_refunds",
    _schema(
        ("order_item_refund_id", L), ("created_at", TS), ("order_item_id", L), ("order_id", L),
        ("refund_amount_usd", MONEY),
    ),
    Layout("hash", "order_id"),
    money=("refund_amount_usd",),
    export_file="order_item_refunds.csv",
)

SHOP_TABLES: tuple[TableSpec, ...] = (
    PRODUCTS, WEBSITE_SESSIONS, WEBSITE_PAGEVIEWS, SHOP_ORDERS, ORDER_ITEMS, ORDER_ITEM_REFUNDS,
)
SPECS: dict[str, TableSpec] = {s.name: s for s in SHOP_TABLES}
SPEC_BY_EXPORT_FILE: dict[str, TableSpec] = {s.export_file: s for s in SHOP_TABLES}

# Tables stored hashed by a key, in the order audits report them.
HASHED_TABLES: tuple[TableSpec, ...] = tuple(s for s in SHOP_TABLES if s.layout.policy == "hash")
