"""Declared schemas, natural keys and column descriptions of every table.

Nothing is inferred from data: extract and warehouse tables are read with the
schemas below, and a file that lacks a declared column or stores it with
another type is rejected (see :func:`martforge.sources.tables.scan_table`).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(15, 2)


def _fields(spec: str) -> list[StructField]:
    types = {
        "bigint": LongType(),
        "int": IntegerType(),
        "string": StringType(),
        "date": DateType(),
        "price": PRICE,
        "ts": TimestampNTZType(),
        "boolean": BooleanType(),
    }
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append(StructField(name, types[typ], True))
    return out


ORDER_FIELDS = _fields(
    "order_id bigint, order_created_date date, order_completion_date date, order_status string"
)
CRAFTSMAN_FIELDS = _fields(
    "craftsman_id bigint, craftsman_name string, craftsman_address string, "
    "craftsman_birthday date, craftsman_email string"
)
PRODUCT_FIELDS = _fields(
    "product_id bigint, product_name string, product_description string, "
    "product_type string, product_price price"
)
CUSTOMER_FIELDS = _fields(
    "customer_id bigint, customer_name string, customer_address string, "
    "customer_birthday date, customer_email string"
)
LOAD_STAMP = StructField("load_dttm", TimestampNTZType(), True)

#: The conformed order record: order, craftsman, product and customer fields.
ORDERS19 = StructType(ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS)
ORDERS19_COLUMNS = ORDERS19.fieldNames()


def _pick(fields: list[StructField], *names: str) -> list[StructField]:
    by_name = {f.name: f for f in fields}
    return [by_name[n] for n in names]


EXTRACT_SCHEMAS: dict[str, StructType] = {
    "craft_market_wide": ORDERS19,
    "craft_market_masters_products": StructType(CRAFTSMAN_FIELDS + PRODUCT_FIELDS),
    "craft_market_orders_customers": StructType(
        ORDER_FIELDS
        + _pick(CRAFTSMAN_FIELDS, "craftsman_id")
        + _pick(PRODUCT_FIELDS, "product_id")
        + CUSTOMER_FIELDS
    ),
    "craft_market_orders": StructType(
        ORDER_FIELDS
        + PRODUCT_FIELDS
        + _pick(CRAFTSMAN_FIELDS, "craftsman_id")
        + _pick(CUSTOMER_FIELDS, "customer_id")
    ),
    "craft_market_craftsmans": StructType(CRAFTSMAN_FIELDS),
    "craft_market_customers": StructType(CUSTOMER_FIELDS),
    "craft_products_orders": StructType(
        ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + _pick(CUSTOMER_FIELDS, "customer_id")
    ),
    "ext_customers": StructType(CUSTOMER_FIELDS),
}

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "d_craftsman": StructType(CRAFTSMAN_FIELDS + [LOAD_STAMP]),
    "d_product": StructType(PRODUCT_FIELDS + [LOAD_STAMP]),
    "d_customer": StructType(CUSTOMER_FIELDS + [LOAD_STAMP]),
    "f_order": StructType(
        _fields(
            "order_id bigint, product_id bigint, craftsman_id bigint, customer_id bigint, "
            "order_created_date date, order_completion_date date, order_status string"
        )
        + [LOAD_STAMP]
    ),
}

TABLE_SCHEMAS: dict[str, StructType] = {**EXTRACT_SCHEMAS, **WAREHOUSE_SCHEMAS}

EXTRACT_TABLES = tuple(EXTRACT_SCHEMAS)
WAREHOUSE_TABLES = tuple(WAREHOUSE_SCHEMAS)


class Dimension:
    """How one type-1 dimension is keyed, updated and fed from conformed orders."""

    def __init__(self, name: str, table: str, id_col: str, keys: list[str], updates: list[str]):
        self.name = name
        self.table = table
        self.id_col = id_col
        self.keys = keys
        self.updates = updates

    @property
    def attributes(self) -> list[str]:
        """Natural key and updatable columns in table order."""
        order = WAREHOUSE_SCHEMAS[self.table].fieldNames()
        wanted = set(self.keys) | set(self.updates)
        return [c for c in order if c in wanted]

    @property
    def columns(self) -> list[str]:
        return WAREHOUSE_SCHEMAS[self.table].fieldNames()


CRAFTSMAN = Dimension(
    "craftsman", "d_craftsman", "craftsman_id",
    ["craftsman_name", "craftsman_email"], ["craftsman_address", "craftsman_birthday"],
)
PRODUCT = Dimension(
    "product", "d_product", "product_id",
    ["product_name", "product_description", "product_price"], ["product_type"],
)
CUSTOMER = Dimension(
    "customer", "d_customer", "customer_id",
    ["customer_name", "customer_email"], ["customer_address", "customer_birthday"],
)
DIMENSIONS = (CRAFTSMAN, PRODUCT, CUSTOMER)

#: Natural key of an order fact: its three dimension ids and its creation date.
FACT_KEY = ["product_id", "craftsman_id", "customer_id", "order_created_date"]
FACT_UPDATES = ["order_completion_date", "order_status"]

#: Source orders without a creation date, which no fact key can match, and the fact made from each.
UNDATED_ORDERS = StructType([
    StructField("order_id", LongType()), StructField("product_id", LongType()), StructField("craftsman_id", LongType()),
    StructField("customer_id", LongType()), StructField("order_completion_date", DateType()),
    StructField("order_status", StringType()), StructField("source_order_id", LongType()),
])

#: The four statuses the report counts one by one; any other value is "not done" only.
STATUSES = ("created", "in progress", "delivery", "done")

# name, type, nullable, description
_MART_SPEC = [
    ("id", LongType(), False, "Unique number of this row; a refresh never changes it"),
    ("customer_id", LongType(), False, "Warehouse id of the customer"),
    ("customer_name", StringType(), False, "Name from the customer dimension"),
    ("customer_address", StringType(), False, "Latest address from the customer dimension"),
    ("customer_birthday", DateType(), False, "Birthday from the customer dimension"),
    ("customer_email", StringType(), False, "Email from the customer dimension"),
    ("customer_money", DecimalType(15, 2), False, "Sum of product prices over the month's orders"),
    ("platform_money", LongType(), False, "A tenth of customer_money, rounded once to whole units"),
    ("count_order", LongType(), False, "All orders placed in the month, whatever their status"),
    ("avg_price_order", DecimalType(10, 2), False, "customer_money divided by count_order"),
    ("median_time_order_completed", DecimalType(10, 1), True,
     "Exact median of days between placing and completing; NULL if nothing was completed"),
    ("top_product_category", StringType(), False,
     "Product type with most orders in the month; ties go to the first by name"),
    ("top_craftsman_id", LongType(), False,
     "Craftsman with most orders of this customer over all months; ties go to the lowest id"),
    ("count_order_created", LongType(), False, "Orders whose status is 'created'"),
    ("count_order_in_progress", LongType(), False, "Orders whose status is 'in progress'"),
    ("count_order_delivery", LongType(), False, "Orders whose status is 'delivery'"),
    ("count_order_done", LongType(), False, "Orders whose status is 'done'"),
    ("count_order_not_done", LongType(), False, "Orders with any other status than 'done'"),
    ("report_period", StringType(), False, "Month in which the orders were placed, as yyyy-MM"),
]

MART_SCHEMA = StructType(
    [StructField(n, t, nullable, {"comment": doc}) for n, t, nullable, doc in _MART_SPEC]
)
MART_COLUMNS = MART_SCHEMA.fieldNames()
#: Report columns without the stored row id.
REPORT_COLUMNS = MART_COLUMNS[1:]
REPORT_SCHEMA = StructType(MART_SCHEMA.fields[1:])
REPORT_COMMENT = "Orders, spend and favourites of each customer by month"
#: Columns a refresh overwrites on a matched mart row.
MART_BUSINESS_COLUMNS = [c for c in REPORT_COLUMNS if c not in ("customer_id", "report_period")]
MART_KEY = ["customer_id", "report_period"]
MART_NOT_NULL = [n for n, _, nullable, _ in _MART_SPEC if not nullable]

LOG_SCHEMA = StructType(
    [
        StructField("id", LongType(), False, {"comment": "Row id"}),
        StructField("load_dttm", TimestampNTZType(), False,
                    {"comment": "Latest load stamp the refresh has seen"}),
    ]
)

#: Mark used when the load log is empty: every warehouse row is newer than it.
EMPTY_LOG_MARK = "1900-01-01 00:00:00"
