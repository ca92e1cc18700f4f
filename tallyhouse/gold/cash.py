"""Expenses, cash flow and cash position, built from bank transactions."""

from pyspark.sql import DataFrame

from tallyhouse.functions.amounts import cast_to_total, total
from tallyhouse.functions.dates import day_of, month_start, year_start
from tallyhouse.functions.expressions import label_by_substring, label_by_value, named
from tallyhouse.narrations.rules import UNCATEGORIZED

IS_SETTLED = "txn_status = 'successful' AND completed_at IS NOT NULL"
IS_CREDIT = "txn_type = 'credit'"
IS_DEBIT = "txn_type = 'debit'"

DIRECTIONS = {"Inflow": ("credit",), "Outflow": ("debit",)}

# Maps each expense group to its categories.
EXPENSE_GROUPS = {
    "People & Payroll": ("Salaries", "Staff Welfare", "Rider Commission"),
    "Logistics & Fuel": ("Fuel & Diesel", "Transport"),
    "Operations & Maintenance": ("Repairs & Maintenance", "Utilities"),
    "Admin & Compliance": ("Data & Calls", "Docs & Compliance"),
    "Bank & Finance": ("Bank Charges", "Inward Transfer"),
    "Supplies & Procurement": ("Supplies & Procurement",),
    "Marketing": ("Marketing",),
}

# Categories whose cost does not vary with order volume.
FIXED_CATEGORIES = (
    "Salaries",
    "Utilities",
    "Data & Calls",
    "Docs & Compliance",
    "Repairs & Maintenance",
)

# Narration substrings that identify the source of a credit. The first matching entry is used.
INFLOW_SOURCES = {
    "Drucard Settlement": ("drucard",),
    "ULA Transfer": ("ula",),
    "Inward Transfer": ("inward",),
}


def settled(transactions: DataFrame) -> DataFrame:
    """Filter to settled transactions and add the completion date as ``txn_date``."""
    return transactions.filter(IS_SETTLED).select(
        "*", *named(txn_date=day_of("completed_at"))
    )


def expenses(categorised: DataFrame) -> DataFrame:
    """Return settled debits with their expense group and cost type (fixed or variable)."""
    return (
        settled(categorised)
        .filter(IS_DEBIT)
        .select(
            "txn_id",
            *named(
                expense_date="txn_date",
                expense_month=month_start("txn_date"),
                expense_year=year_start("txn_date"),
                category="category",
                expense_group=label_by_value("category", EXPENSE_GROUPS, UNCATEGORIZED),
                expense_type=label_by_value(
                    "category", {"Fixed": FIXED_CATEGORIES}, "Variable"
                ),
            ),
            "narration",
            "txn_ref",
            "account_id",
            "amount",
            "fee",
        )
    )


def cash_flow(categorised: DataFrame) -> DataFrame:
    """Return settled transactions as signed cash movements. All non-credit amounts are negated."""
    source_expr = label_by_substring("lower(narration)", INFLOW_SOURCES, "Other Inflow")
    return settled(categorised).select(
        "txn_id",
        "txn_date",
        *named(txn_month=month_start("txn_date")),
        "txn_type",
        "narration",
        "account_id",
        "category",
        *named(
            inflow=f"IF({IS_CREDIT}, amount, 0)",
            outflow=f"IF({IS_DEBIT}, amount, 0)",
            net_movement=f"IF({IS_CREDIT}, amount, -amount)",
            fee="fee",
            direction=label_by_value("txn_type", DIRECTIONS),
            inflow_source=f"IF({IS_CREDIT}, {source_expr}, NULL)",
        ),
    )


def cash_position(transactions: DataFrame) -> DataFrame:
    """Compute daily inflow, outflow and cumulative net cash movement.

    The running sum is computed after the daily aggregation, so the window sorts only one row per day.
    """
    agg_exprs = named(
        inflow=total("amount", IS_CREDIT),
        outflow=total("amount", IS_DEBIT),
        txn_count="count(*)",
    )
    daily_df = settled(transactions).groupBy("txn_date").agg(*agg_exprs)
    return daily_df.select(
        *named(
            position_date="txn_date",
            position_month=month_start("txn_date"),
            position_year=year_start("txn_date"),
        ),
        "inflow",
        "outflow",
        *named(
            net_movement=cast_to_total("inflow - outflow"),
            cumulative_net=cast_to_total(
                "sum(inflow - outflow) OVER (ORDER BY txn_date)"
            ),
        ),
        "txn_count",
    )
