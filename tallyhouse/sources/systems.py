"""Source system definitions. Each splits the same 19 order columns across tables differently.

To add a system, declare another ``Source``; the merges are source-agnostic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType

from tallyhouse.model import (
    CRAFTSMAN_FIELDS,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    PRODUCT_FIELDS,
    STAGED,
    Table,
)
from tallyhouse.operators.constraints import SchemaMismatchError, check_schema


@dataclass(frozen=True)
class Lookup:
    """A lookup table for the entity ``subject``, joined to orders on the key columns ``on``."""

    subject: str
    table: Table
    on: tuple[str, ...]


@dataclass(frozen=True, eq=False)
class Source:
    """A source system's order table, lookup tables and column mapping.

    ``renames`` maps source column names to staging column names, where the two differ.
    Construction fails unless every staging column is supplied exactly once with the right type.
    """

    name: str
    orders: Table
    lookups: tuple[Lookup, ...] = ()
    renames: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        source_fields = list(self.orders.fields)
        for lookup in self.lookups:
            if not set(lookup.on) <= set(self.orders.columns) & set(
                lookup.table.columns
            ):
                raise SchemaMismatchError(
                    f"source {self.name}: {self.orders.name} and {lookup.table.name} "
                    f"don't share {', '.join(lookup.on)}"
                )
            source_fields += [f for f in lookup.table.fields if f.name not in lookup.on]
        renamed = [
            StructField(self.renames.get(f.name, f.name), f.dataType)
            for f in source_fields
        ]
        check_schema(StructType(renamed), STAGED, f"source {self.name}")

    @property
    def tables(self) -> tuple[Table, ...]:
        return (self.orders, *(lookup.table for lookup in self.lookups))


_CRAFTSMAN_ID, _PRODUCT_ID, _CUSTOMER_ID = (
    fields[:1] for fields in (CRAFTSMAN_FIELDS, PRODUCT_FIELDS, CUSTOMER_FIELDS)
)

WIDE_SOURCE = Source("src1", Table("src1_orders_wide", STAGED.fields))

# Two craftsmen may use the same product id, so offers need a composite join key.
OFFERS_SOURCE = Source(
    "src2",
    Table(
        "src2_orders_customers",
        ORDER_FIELDS + _CRAFTSMAN_ID + _PRODUCT_ID + CUSTOMER_FIELDS,
    ),
    (
        Lookup(
            "offer",
            Table("src2_masters_products", CRAFTSMAN_FIELDS + PRODUCT_FIELDS),
            ("product_id", "craftsman_id"),
        ),
    ),
)

NORMALISED_SOURCE = Source(
    "src3",
    Table("src3_orders", ORDER_FIELDS + PRODUCT_FIELDS + _CRAFTSMAN_ID + _CUSTOMER_ID),
    (
        Lookup(
            "craftsman", Table("src3_craftsmen", CRAFTSMAN_FIELDS), ("craftsman_id",)
        ),
        Lookup("customer", Table("src3_customers", CUSTOMER_FIELDS), ("customer_id",)),
    ),
)

EXTERNAL_SOURCE = Source(
    "ext",
    Table(
        "ext_products_orders",
        ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + _CUSTOMER_ID,
    ),
    (Lookup("customer", Table("ext_customers", CUSTOMER_FIELDS), ("customer_id",)),),
)

SOURCES = (WIDE_SOURCE, OFFERS_SOURCE, NORMALISED_SOURCE, EXTERNAL_SOURCE)
