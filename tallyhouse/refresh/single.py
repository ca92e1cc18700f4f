"""Refreshes one warehouse table directly from the exports, without materialising its upstream layers."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallyhouse.defaults import TODAY
from tallyhouse.gold.models import gold_models
from tallyhouse.gold.views import gold_view
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.incremental import IncrementalSpec
from tallyhouse.sources.registry import BUSINESS_VAULT, GOLD
from tallyhouse.sources.tables import TableStore, Table
from tallyhouse.vault.business import REFRESH_RULES, Vault

# Builds a table from the vault. The second argument is the SQL predicate the refresh uses to select changed rows.
View = Callable[[Vault, str], DataFrame]


@dataclass(frozen=True)
class SingleTableRefresh:
    """Refreshes a table using its incremental spec and returns it with upserted rows flagged ``refreshed``.

    A missing table is first built as of ``cutover``.
    """

    exports: Exports
    store: TableStore
    cutover: datetime | None

    def vault_table(self, name: str) -> DataFrame:
        table = self.store.table(BUSINESS_VAULT, name)
        return self._refresh(
            table, REFRESH_RULES[name], lambda vault, is_changed: vault.as_stored(name)
        )

    def gold_table(
        self, name: str, today: date = TODAY, view: View | None = None
    ) -> DataFrame:
        table = self.store.table(GOLD, name)
        spec = gold_models(today)[name].incremental
        return self._refresh(
            table,
            spec,
            view or (lambda vault, is_changed: gold_view(vault, name, today)),
        )

    def _refresh(self, table: Table, spec: IncrementalSpec, view: View) -> DataFrame:
        if not table.exists():
            table.replace(
                view(Vault(self.exports.before(self.cutover)), "false"),
                dated_by=spec.dated_by,
            )
        watermark = spec.mark_of(table)
        source_df = view(
            Vault(self.exports.changed_after(watermark)), spec.is_changed(watermark)
        )
        return spec.apply(table, source_df, watermark).flagged("refreshed")
