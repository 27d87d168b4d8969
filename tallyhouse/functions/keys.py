"""Column expressions for merge keys and row hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, sha2, struct, to_json, unhex, when

from tallyhouse.model import PRICE, MergedTable

COMMON_KEY = ("key_name", "key_detail", "key_price")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null. A key containing a null never matches."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def row_hash(columns: Iterable[str]) -> Column:
    """Fingerprint a wide row with a SHA-256 of the columns. Null and empty strings differ."""
    return unhex(sha2(to_json(struct(*columns)), 256))


def short_row_hash(columns: Iterable[str]) -> Column:
    """Return a non-null SHA-256 of the columns, truncated to 128 bits, to reduce shuffle size.

    Each value is length-prefixed and hashed byte for byte, so null and empty strings differ. The
    probability of any collision among ten billion distinct rows is below 1 in 10^18.
    """
    string_exprs = (f"CAST(`{name}` AS STRING)" for name in columns)
    prefixed = ", ".join(
        f"coalesce(concat(octet_length({x}), ':', {x}), '-')" for x in string_exprs
    )
    # Coalesce marks the hash non-nullable; otherwise a join recomputes it to filter out nulls.
    return expr(f"coalesce(unhex(left(sha2(concat({prefixed}), 256), 32)), X'')")


def common_key(dimension: MergedTable) -> Column:
    """Return a dimension's merge key as a common struct type, or null if any key column is null.

    This lets one pass over the staged rows serve all three dimensions. The price field is null
    for customers and craftsmen.
    """
    values = [*map(col, dimension.key), lit(None).cast(PRICE)]
    fields = (value.alias(name) for name, value in zip(COMMON_KEY, values))
    return when(all_not_null(dimension.key), struct(*fields))
