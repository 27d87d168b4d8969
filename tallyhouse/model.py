"""Schema definitions for the staged orders and the four warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(15, 2)
MONEY_TOTAL = DecimalType(25, 2)


def column(
    name: str,
    data_type: DataType,
    comment: str | None = None,
    *,
    required: bool = False,
) -> StructField:
    """Define a column. ``required`` adds a NOT NULL constraint that is enforced on write."""
    return StructField(
        name, data_type, not required, {"comment": comment} if comment else {}
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and constraints.

    ``id_column`` is the primary key. ``month_column`` is the date column used to partition the
    table by month on every write.
    """

    name: str
    fields: tuple[StructField, ...]
    comment: str = ""
    id_column: str | None = None
    month_column: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


@dataclass(frozen=True, eq=False, kw_only=True)
class MergedTable(Table):
    """A warehouse table loaded by upsert: rows match on ``key`` and ``attributes`` are overwritten."""

    entity: str
    key: tuple[str, ...]
    attributes: tuple[str, ...]


def _person_fields(role: str) -> tuple[StructField, ...]:
    return (
        column(f"{role}_id", BIGINT),
        column(f"{role}_name", TEXT),
        column(f"{role}_address", TEXT),
        column(f"{role}_birthday", DATE),
        column(f"{role}_email", TEXT),
    )


ORDER_FIELDS = (
    column("order_id", BIGINT),
    column("order_created_date", DATE),
    column("order_completion_date", DATE),
    column("order_status", TEXT),
)
CRAFTSMAN_FIELDS = _person_fields("craftsman")
PRODUCT_FIELDS = (
    column("product_id", BIGINT),
    column("product_name", TEXT),
    column("product_description", TEXT),
    column("product_type", TEXT),
    column("product_price", PRICE),
)
CUSTOMER_FIELDS = _person_fields("customer")

STAGED = Table(
    "staged_orders",
    ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS,
    "Orders of every source in one shape. The four ids are the source's own.",
)

LOAD_TIMESTAMP_COLUMN = "load_dttm"
_LOAD_TIMESTAMP_FIELD = column(
    LOAD_TIMESTAMP_COLUMN, TIMESTAMP, "When a load last wrote the row", required=True
)


def _surrogate_key_field(entity: str) -> StructField:
    return column(
        f"{entity}_id", BIGINT, f"The warehouse's id of the {entity}", required=True
    )


def _define_dimension(
    entity: str, fields: tuple[StructField, ...], natural_key: tuple[str, ...]
) -> MergedTable:
    non_id_fields = fields[1:]
    return MergedTable(
        f"d_{entity}",
        (_surrogate_key_field(entity), *non_id_fields, _LOAD_TIMESTAMP_FIELD),
        f"The latest loaded state of each {entity}.",
        id_column=f"{entity}_id",
        entity=entity,
        key=natural_key,
        attributes=tuple(
            field.name for field in non_id_fields if field.name not in natural_key
        ),
    )


CRAFTSMEN = _define_dimension(
    "craftsman", CRAFTSMAN_FIELDS, ("craftsman_name", "craftsman_email")
)
# Price is in the natural key, so a price change creates a new product and old orders keep their price.
PRODUCTS = _define_dimension(
    "product", PRODUCT_FIELDS, ("product_name", "product_description", "product_price")
)
CUSTOMERS = _define_dimension(
    "customer", CUSTOMER_FIELDS, ("customer_name", "customer_email")
)
ORDERS = MergedTable(
    "f_order",
    (
        *(
            _surrogate_key_field(entity)
            for entity in ("order", "product", "craftsman", "customer")
        ),
        *ORDER_FIELDS[1:],
        _LOAD_TIMESTAMP_FIELD,
    ),
    "The latest loaded state of each order. An order is one unit of one product.",
    id_column="order_id",
    month_column="order_created_date",
    entity="order",
    key=("product_id", "craftsman_id", "customer_id", "order_created_date"),
    attributes=("order_completion_date", "order_status"),
)

DIMENSIONS = (CRAFTSMEN, PRODUCTS, CUSTOMERS)
STAR_TABLES = (*DIMENSIONS, ORDERS)

# Identifies an order before its dimension surrogate keys are resolved.
ORDER_NATURAL_KEY = (
    *CRAFTSMEN.key,
    *PRODUCTS.key,
    *CUSTOMERS.key,
    "order_created_date",
)

# A denormalized order with the attributes needed for reporting and analysis.
FLAT_ORDER_FIELDS = (
    column("order_id", BIGINT),
    *CUSTOMER_FIELDS,
    column("product_id", BIGINT),
    column("product_price", PRICE),
    column("product_type", TEXT),
    column("craftsman_id", BIGINT),
    column("diff_order_date", INT, "Days from creation to completion"),
    column("order_status", TEXT),
    column("report_period", TEXT, "The month in which the order was created, yyyy-MM"),
)
