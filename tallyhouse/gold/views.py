"""Gold tables as views over the exports, so one can be built without materialising upstream layers."""

from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.defaults import TODAY
from tallyhouse.gold.models import gold_models
from tallyhouse.sources.registry import GOLD
from tallyhouse.sources.tables import TableChange, TableStore
from tallyhouse.vault.business import Vault


def gold_view(vault: Vault, name: str, today: date = TODAY) -> DataFrame:
    """Return a DataFrame that computes a full gold table, including its metadata columns."""
    models = gold_models(today)
    model = models[name]

    def read_input(table_name: str) -> DataFrame:
        if table_name in models:
            return gold_view(vault, table_name, today)
        return (
            vault.categorised_transactions
            if model.needs_categories
            else vault[table_name]
        )

    return model.build(*map(read_input, model.reads))


def write_gold(
    vault: Vault, store: TableStore, name: str, today: date = TODAY
) -> TableChange:
    """Fully rebuild a gold table and overwrite the stored version."""
    return store.table(GOLD, name).replace(
        gold_view(vault, name, today), dated_by=gold_models(today)[name].dated_by
    )
