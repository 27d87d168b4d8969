"""Generic monthly report definition, used by both the full build and the incremental refresh."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tallyhouse.model import BIGINT, DATE, TEXT, TIMESTAMP, MergedTable, Table, column
from tallyhouse.operators.constraints import flag_violations
from tallyhouse.operators.frames import union_by_name
from tallyhouse.reports.tallies import AGGREGATE_FIELDS
from tallyhouse.warehouse.star import Star

ROW_ID = column(
    "id", BIGINT, "Number of the row, kept for as long as the row stays", required=True
)


@dataclass(frozen=True, eq=False)
class MonthlyReport:
    """A materialized report with one row per ``owner`` and month.

    ``tally`` pre-aggregates a star schema's orders. ``summarise`` builds the report rows, without
    ids, from those aggregates and the owner dimension, and adds ``dimension_stamp``: the latest
    load timestamp of the contributing dimension rows. An owner's rows must depend only on that
    owner's orders, so that an incremental refresh can skip all other owners.
    ``scope`` filters out orders that the report ignores, so that they don't trigger a refresh.
    ``details`` maps each non-owner dimension to the columns that ``tally`` reads. If set, the first
    refresh joins these dimensions once, both to find affected owners and to aggregate their orders.
    Later refreshes skip joining the owners' order history to dimensions with no required columns.
    """

    table: Table
    log_name: str
    owner: str
    tally: Callable[[Star], DataFrame]
    summarise: Callable[[DataFrame, Star], DataFrame]
    scope: Callable[[Star], Star] = lambda star: star
    details: Mapping[MergedTable, Sequence[str]] | None = None

    @property
    def key(self) -> list[str]:
        return [self.owner, "report_period"]

    @property
    def value_fields(self) -> list[StructField]:
        return [field for field in self.table.fields if field is not ROW_ID]

    def tallied(self, star: Star) -> DataFrame:
        return self.tally(self.scope(star))

    def screened(self, star: Star, aggregates: DataFrame | None = None) -> DataFrame:
        """Return report rows cast to their declared types, flagging rejects in ``violations``.

        Rows are computed from ``aggregates`` if provided, otherwise from the star schema's orders.
        """
        report_df = self.summarise(
            self.tallied(star) if aggregates is None else aggregates, star
        )
        return flag_violations(
            report_df.select(*self.table.columns[1:], "dimension_stamp"),
            self.value_fields,
        )

    def screened_apart(self, star: Star, hot_keys: Sequence[int]) -> DataFrame:
        """Return the ``screened`` rows, aggregating before the shuffle only for ``hot_keys``."""
        return union_by_name(map(self.screened, star.split(self.owner, hot_keys)))

    @cached_property
    def tallies(self) -> Table:
        return Table(
            f"{self.table.name}_tallies",
            (column(self.owner, BIGINT), *AGGREGATE_FIELDS),
            f"The counts to which a stream adds its batches, to keep {self.table.name} current.",
        )

    @cached_property
    def rejected(self) -> Table:
        nullable_fields = (
            StructField(f.name, f.dataType, True, f.metadata) for f in self.value_fields
        )
        return Table(
            f"{self.table.name}_rejected",
            (
                *nullable_fields,
                column("violations", TEXT, "Each column that doesn't fit, and why"),
            ),
            f"Rows that the constraints of {self.table.name} keep out of it.",
        )

    @cached_property
    def log(self) -> Table:
        watermark_field = column(
            "load_dttm", DATE, "Later loads await the next refresh", required=True
        )
        return Table(
            self.log_name,
            (ROW_ID, watermark_field),
            f"One row per refresh of {self.table.name}.",
            "id",
        )

    @cached_property
    def touched(self) -> Table:
        return Table(
            f"{self.table.name}_touched",
            (
                column(self.owner, BIGINT),
                column("changed_orders", BIGINT),
                column(
                    "dimension_stamp", TIMESTAMP, "Latest stamp of their dimension rows"
                ),
                column(
                    "latest_stamp",
                    TIMESTAMP,
                    "The same, counting the orders' own stamps",
                ),
            ),
            f"Whose rows the latest refresh of {self.table.name} recomputed, and why.",
        )
