"""Tests that code paths used only for large datasets still match the reference SQL.

Disabling broadcasts forces shuffle joins and hot-key salting. The exports are deliberately skewed so that
there are hot keys to salt.
"""

import json

import pytest

from tests.awkward import EdgeCaseGenerator
from tests.support import assert_matches_sql, settings, write_exports
from tests.test_against_sql import JOBS, get_reference_sql

# Column overrides applied to a third of each export's rows to create skew.
SKEWED_VALUES = {
    "market_orders": lambda n: {
        "customer_id": "c1",
        "order_ref": "r1",
        "gateway_ref": "g1",
        "user_id": None,
    },
    "procure_orders": lambda n: {"order_id": "o1"},
    "bank_transactions": lambda n: {"narration": "fuel", "completed_at": "2025-05-01"},
    "card_transactions": lambda n: {
        "customer_json": json.dumps({"customer_code": f"H{n}", "phone": "0"})
    },
}


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    exports = EdgeCaseGenerator(seed=2).exports()
    for name, skew_fn in SKEWED_VALUES.items():
        exports[name] = [
            row | skew_fn(row["load_seq"]) if row["load_seq"] % 3 == 0 else row
            for row in exports[name]
        ]
    return write_exports(tmp_path_factory.mktemp("skewed"), **exports)


@pytest.mark.parametrize(
    "name",
    [
        "fact_revenue",
        "fact_marketplace_orders",
        "fact_order_product_details",
        "fact_wallet_balances",
        "fact_customer_activity",
        "dim_procurement_products",
        "procurement_incremental_load",
        "bank_incremental_load",
        "schema_evolution",
        "refresh_order_line_items",
        "refresh_platform_fee",
        "lookback_miss_audit",
        "card_order_reconciliation",
        "payer_identity_clusters",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(spark, skewed_dir, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            JOBS[name](spark, skewed_dir), get_reference_sql(name), skewed_dir
        )
