"""Identity resolution for card payers who share an email, phone or card."""

from pyspark.sql import DataFrame

from tallyhouse.functions.expressions import literal, named
from tallyhouse.functions.text import null_if_blank
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.operators.shaping import evaluate_once
from tallyhouse.sources.folders import materialise, scratch_folder

IDENTIFIERS = {
    "email": null_if_blank("lower(payer_email)"),
    "phone": null_if_blank("payer_phone"),
    "card": null_if_blank("card_authorization_code"),
}


def cluster_payers(payments: DataFrame) -> DataFrame:
    """Assign each payer to a cluster of payers transitively connected by shared identifiers."""
    with scratch_folder(payments.sparkSession) as scratch_dir:
        payer_identifiers = materialise(
            evaluate_once(payments, customer_code="payer_customer_code")
            .filter("customer_code != ''")
            .groupBy("customer_code", *named(**IDENTIFIERS))
            .agg(*named(successes="count_if(txn_status = 'success')")),
            scratch_dir,
        )
        components = connected_components(
            _build_edges(payer_identifiers), scratch_dir
        ).toDF("customer_code", "root")
        payers = materialise(
            payer_identifiers.groupBy("customer_code")
            .agg(*named(successes="sum(successes)"))
            .join(components, "customer_code", "left")
            .select(
                "customer_code",
                *named(cluster_id="coalesce(root, customer_code)"),
                "successes",
            )
        )
    cluster_stats = payers.groupBy("cluster_id").agg(
        *named(cluster_size="count(*)", cluster_payments="sum(successes)")
    )
    members = payers.drop("successes")
    return skew_aware_join(
        members, cluster_stats, ["cluster_id"], "inner", spread_by=["customer_code"]
    )


def _build_edges(payer_identifiers: DataFrame) -> DataFrame:
    """Link payers sharing an identifier to its lowest customer code, giving one edge per payer, not per pair."""
    stack_args = ", ".join(f"{literal(kind)}, {kind}" for kind in IDENTIFIERS)
    unpivot_expr = f"stack({len(IDENTIFIERS)}, {stack_args}) AS (kind, value)"
    unpivoted = payer_identifiers.selectExpr("customer_code", unpivot_expr).filter(
        "value IS NOT NULL"
    )
    shared_identifiers = (
        unpivoted.groupBy("kind", "value")
        .agg(
            *named(first_holder="min(customer_code)", last_holder="max(customer_code)")
        )
        .filter("first_holder != last_holder")
    )
    edges = skew_aware_join(
        unpivoted,
        shared_identifiers,
        ["kind", "value"],
        "inner",
        spread_by=["customer_code"],
    )
    return edges.select("customer_code", "first_holder")
