"""Incremental table refreshes based on high-water marks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named
from tallyhouse.sources.tables import TableChange, Table


@dataclass(frozen=True)
class IncrementalSpec:
    """Incremental refresh settings: rows with ``changed_at`` after the watermark are upserted by key.

    The watermark is the stored table's maximum ``changed_at``, or that of the ``mark`` column if set.

    For aggregate tables (``totals``), a key counts as changed if any of its rows changed, and key matching
    is null-safe. Aggregates are always computed over the full source, never just the new rows.
    """

    keys: Sequence[str]
    changed_at: str = "updated_at"
    mark: str | None = None
    totals: bool = False

    @property
    def dated_by(self) -> str:
        """The watermark column. The table is partitioned by its month, so the watermark is in the latest partition."""
        return self.mark or self.changed_at

    def mark_of(self, table: Table) -> date | None:
        return table.greatest(self.dated_by)

    def is_changed(self, watermark: date | None) -> str:
        """Return a SQL predicate for rows changed after ``watermark``. No rows match if it is None."""
        return f"{self.changed_at} > {literal(watermark)}"

    def refresh(self, table: Table, full_refresh_df: DataFrame) -> TableChange:
        """Create or incrementally update ``table`` from ``full_refresh_df``, the lazy plan of a full rebuild."""
        if not table.exists():
            return table.replace(full_refresh_df, dated_by=self.dated_by)
        return self.apply(table, full_refresh_df, self.mark_of(table))

    def apply(
        self, table: Table, full_refresh_df: DataFrame, watermark: date | None
    ) -> TableChange:
        """Upsert the rows that changed after ``watermark``.

        Predicate pushdown avoids computing the unchanged rows.
        """
        predicate = self.is_changed(watermark)
        if self.totals:
            predicate = (
                f"bool_or({predicate}) OVER (PARTITION BY {', '.join(self.keys)})"
            )
        changed_df = (
            full_refresh_df.select("*", *named(_changed=predicate))
            .filter("_changed")
            .drop("_changed")
        )
        return table.replace_keys(
            changed_df, self.keys, dated_by=self.dated_by, nulls_match=self.totals
        )
