"""Cash position and monthly expenses, aggregated incrementally from bank transactions."""

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import cast_to_total
from tallyhouse.functions.expressions import named
from tallyhouse.gold import cash
from tallyhouse.operators.ranking import latest_per_key
from tallyhouse.sources.registry import LIVE
from tallyhouse.sources.schemas import FETCH_COLUMNS
from tallyhouse.sources.tables import TableStore
from tallyhouse.streaming.upserts import IncrementalAggregate
from tallyhouse.vault.bank import TRANSACTIONS

# The columns that must be stored to retract a transaction from the cash position later.
POSITION_COLUMNS = (
    "txn_id",
    *FETCH_COLUMNS,
    "account_id",
    "txn_type",
    "txn_status",
    "amount",
    "completed_at",
)


def get_latest_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the latest record for each transaction, with typed columns and fetch metadata."""
    return TRANSACTIONS.build(latest_per_key(raw_df, ["txn_id"]), keep=FETCH_COLUMNS)


def build_account_positions(store: TableStore) -> IncrementalAggregate:
    """Build the aggregate of daily inflow, outflow and cumulative net per account."""

    def get_cash_flows(transactions_df: DataFrame) -> DataFrame:
        flow_columns = named(
            position_date="txn_date",
            inflow=f"IF({cash.IS_CREDIT}, amount, 0)",
            outflow=f"IF({cash.IS_DEBIT}, amount, 0)",
        )
        return cash.settled(transactions_df).select("account_id", *flow_columns)

    def add_cumulative_net(daily_df: DataFrame) -> DataFrame:
        cumulative_expr = "sum(inflow - outflow) OVER (PARTITION BY account_id ORDER BY position_date)"
        return daily_df.select(
            "*", *named(cumulative_net=cast_to_total(cumulative_expr))
        )

    return IncrementalAggregate(
        store.table(LIVE, "cash_transactions"),
        store.table(LIVE, "cash_position"),
        get_cash_flows,
        keys=["account_id", "position_date"],
        amounts=["inflow", "outflow"],
        finish=add_cumulative_net,
    )


def monthly_expenses(store: TableStore) -> IncrementalAggregate:
    """Build the aggregate of spend and fees per month and category from categorised transactions."""
    return IncrementalAggregate(
        store.table(LIVE, "categorised_transactions"),
        store.table(LIVE, "monthly_expenses"),
        lambda transactions_df: cash.expenses(transactions_df).withColumnRenamed(
            "fee", "fees"
        ),
        keys=["expense_month", "category"],
        amounts=["amount", "fees"],
    )
