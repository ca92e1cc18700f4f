"""Incremental aggregation over a table that receives out-of-order upserts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import total
from tallyhouse.functions.expressions import named
from tallyhouse.landing.loads import fetched_later
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.sources.tables import TableChange, Table


@dataclass(frozen=True)
class IncrementalAggregate:
    """A ``totals`` table maintained incrementally from upserts to a ``transactions`` table.

    ``entries`` maps transactions to the rows to aggregate, with the ``keys`` and ``amounts`` columns. A
    batch adds its own entries and retracts those of the rows it replaces, so the stored
    transactions are never re-aggregated. ``finish`` may derive more columns from the totals.
    """

    transactions: Table
    totals: Table
    entries: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    amounts: Sequence[str]
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch with one row per ``txn_id`` and update the totals.

        The totals are committed first, tagged with the pending version number of the transactions
        table. If the job fails between the two commits, the replayed batch finds that number and
        avoids double counting.
        """
        resolver = partial(fetched_later, key="txn_id")
        self.transactions.upsert(
            batch_df,
            ["txn_id"],
            dated_by="fetched_at",
            resolve=resolver,
            before_commit=self._count,
        )

    def _count(self, change: TableChange) -> None:
        totals_version = self.totals.version()
        if totals_version and totals_version.progress == change.after.number:
            return
        dfs = [self._signed(change.written(), 1)]
        if change.before:
            dfs += [self._signed(change.replaced("txn_id"), -1), self.totals.read()]
        self.totals.replace(
            self._added_up(union_by_name(*dfs)), progress=change.after.number
        )

    def _signed(self, transactions_df: DataFrame, sign: int) -> DataFrame:
        signed_amounts = {amount: f"{sign} * {amount}" for amount in self.amounts}
        return self.entries(transactions_df).select(
            *self.keys, *named(**signed_amounts, txn_count=f"{sign}L")
        )

    def _added_up(self, entries_df: DataFrame) -> DataFrame:
        sums = named(
            **{amount: total(amount) for amount in self.amounts},
            txn_count="sum(txn_count)",
        )
        return self.finish(
            entries_df.groupBy(*self.keys).agg(*sums).filter("txn_count > 0")
        )
