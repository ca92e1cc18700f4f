"""Referential integrity checks.

Fact tables keep rows with orphaned foreign keys and leave the name unresolved, so only this audit counts them.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import rounded_percent
from tallyhouse.functions.expressions import literal, named
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.vault.business import Vault

# Vault table -> {foreign key column: referenced table}.
FOREIGN_KEYS = {
    "marketplace.orders": {
        "customer_id": "marketplace.customers",
        "branch_id": "marketplace.branches",
        "user_id": "marketplace.users",
    },
    "marketplace.wallets": {
        "customer_id": "marketplace.customers",
        "branch_id": "marketplace.branches",
    },
    "procurement.receipts": {"customer_id": "procurement.customers"},
    "procurement.timelines": {"order_id": "procurement.receipts"},
    "procurement.products": {"category_id": "procurement.categories"},
    "bank.transactions": {"account_id": "bank.accounts"},
}

_FOREIGN_KEY_COLUMNS = ("table_name", "column_name", "target_table")


def check_referential_integrity(vault: Vault) -> DataFrame:
    """Count referencing rows, orphaned rows and distinct orphaned ids for each populated foreign key.

    Foreign and primary key values are unioned and aggregated by id, which avoids a join on skewed keys.
    """
    foreign_keys = [
        (table, column, target)
        for table, columns in FOREIGN_KEYS.items()
        for column, target in columns.items()
    ]
    key_dfs = []
    for table in dict.fromkeys(
        name for source, _, target in foreign_keys for name in (source, target)
    ):
        df = vault[table]
        fk_columns = {fk: fk[1] for fk in foreign_keys if fk[0] == table}
        pk_columns = {fk: df.columns[0] for fk in foreign_keys if fk[2] == table}
        key_dfs.append(_explode_key_values(df, fk_columns, pk_columns))

    grouped_ids = (
        union_by_name(*key_dfs)
        .filter("id IS NOT NULL")
        .groupBy(*_FOREIGN_KEY_COLUMNS, "id")
    )
    referenced_df = grouped_ids.agg(
        *named(uses="count_if(is_use)", is_broken="every(is_use)")
    ).filter("uses > 0")
    metrics = named(
        linked_rows="sum(uses)",
        broken_rows="sum(IF(is_broken, uses, 0))",
        broken_ids="count_if(is_broken)",
    )
    broken_pct = named(broken_pct=rounded_percent("broken_rows", "linked_rows"))
    return (
        referenced_df.groupBy(*_FOREIGN_KEY_COLUMNS)
        .agg(*metrics)
        .select("*", *broken_pct)
    )


def _explode_key_values(
    df: DataFrame, fk_columns: Mapping[tuple, str], pk_columns: Mapping[tuple, str]
) -> DataFrame:
    """Explode each row into one row per outgoing or incoming foreign key, in a single table scan."""
    structs = [
        f"struct({', '.join(map(literal, fk))}, {column} AS id, {is_foreign_key})"
        for is_foreign_key, columns in (("true", fk_columns), ("false", pk_columns))
        for fk, column in columns.items()
    ]
    return df.selectExpr(
        f"inline(array({', '.join(structs)})) AS ({', '.join(_FOREIGN_KEY_COLUMNS)}, id, is_use)"
    )
