"""Id bitmaps for filtering a large table without shuffling it.

Surrogate keys are dense, so a bitmap needs little more than one bit per id in its table, and Spark
can broadcast it at sizes where the raw ids would have to be shuffled. Membership is exact for any
ids. Sparse ids take one row each, and Spark picks the join strategy based on the resulting size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    isnotnull,
    shiftright,
)

RowFilter = Callable[[DataFrame], DataFrame]


def _word_index(column: str) -> Column:
    return shiftright(column, 6)


def _bit_mask(column: str) -> Column:
    return expr(f"shiftleft(1L, int(`{column}` & 63))")


@dataclass(frozen=True)
class IdBitmap:
    """Bitmap of the values in an id ``column``. Each row of ``words`` covers 64 consecutive ids."""

    column: str
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, column: str, materialize: RowFilter) -> IdBitmap:
        """Build a bitmap of the non-null ids. ``materialize`` writes it so Spark knows its size."""
        grouped = df.groupBy(_word_index(column).alias("_word"))
        bits = bit_or(_bit_mask(column))
        has_duplicates = count(column) > bit_count(bits)
        return cls(
            column,
            materialize(
                grouped.agg(bits.alias("_bits"), has_duplicates.alias("_repeats"))
            ),
        )

    def had_repeats(self) -> bool:
        """Return whether the source DataFrame contained duplicate ids."""
        return not self.words.where("_repeats").isEmpty()

    def members(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is in the bitmap."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose id is null or not in the bitmap."""
        return self._join(df, "left_anti")

    def flagged(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean column indicating whether each row's id is in the bitmap."""
        joined = self._join(df, "left")
        return joined.withColumn(flag_column, isnotnull("_bits")).drop(
            *self.words.columns
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        is_set = col("_bits").bitwiseAND(_bit_mask(self.column)) != 0
        return df.join(
            self.words, (col("_word") == _word_index(self.column)) & is_set, how
        )
