"""Analytics jobs that read the exports in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.expressions import literal, named
from tallyhouse.gold import marketplace, procurement
from tallyhouse.insights import estimates, payers
from tallyhouse.operators.shaping import union_by_name
from tallyhouse.sources.registry import MARKETPLACE, PROCUREMENT
from tallyhouse.vault.business import Vault


def payer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster card payers into customer identities by shared emails, phones and cards."""
    return payers.cluster_payers(Vault.over(spark, data_dir)["card.transactions"])


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct diners per restaurant and month, per month, and overall."""
    return estimates.estimate_monthly_diners(
        Vault.over(spark, data_dir)["marketplace.orders"]
    )


def approx_fulfillment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail fulfilment times per service line and month."""
    vault = Vault.over(spark, data_dir)
    timelines = {
        MARKETPLACE: marketplace.with_milestones(vault["marketplace.orders"]),
        PROCUREMENT: procurement.timelines(
            vault["procurement.receipts"], vault["procurement.timelines"]
        ),
    }
    service_line_dfs = (
        df.select(
            *named(service_line=literal(service_line)),
            "created_at",
            "fulfillment_minutes"
        )
        for service_line, df in timelines.items()
    )
    return estimates.estimate_fulfillment_percentiles(union_by_name(*service_line_dfs))
