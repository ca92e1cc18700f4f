"""The card gateway's business vault table."""

import re
from collections.abc import Iterable

from tallyhouse.functions.amounts import from_minor_units
from tallyhouse.functions.expressions import identifier
from tallyhouse.functions.json_text import parse_json, string_struct_type
from tallyhouse.functions.parsing import parse_time
from tallyhouse.vault.entity import Entity

# The keys to extract from each of a payment's JSON columns.
_PAYER_KEYS = (
    "id",
    "email",
    "first_name",
    "last_name",
    "phone",
    "customer_code",
    "risk_action",
)
_CARD_KEYS = (
    "authorization_code",
    "bin",
    "last4",
    "exp_month",
    "exp_year",
    "card_type",
    "bank",
    "country_code",
    "brand",
    "reusable",
    "account_name",
)
_SOURCE_KEYS = ("source", "type", "entry_point")
_METADATA_KEYS = ("userId", "paymentReference", "referrer")
_ORDER_KEYS = (
    "branch",
    "customer",
    "paymentMethod",
    "deliveryType",
    "orderType",
    "channel",
    "phoneNumber",
)
_ADDRESS_KEYS = ("streetAddress", "state", "lga")
_SCHEDULE_KEYS = ("date", "time")

_ORDER_SCHEMA = string_struct_type(
    (*_ORDER_KEYS, "products"),
    address=string_struct_type(_ADDRESS_KEYS),
    scheduleDetails=string_struct_type(_SCHEDULE_KEYS),
)


def _flatten_fields(prefix: str, path: str, keys: Iterable[str]) -> dict[str, str]:
    """Map column names (``prefix`` plus the snake_case key) to the fields of the struct at ``path``."""
    return {
        prefix + re.sub("([A-Z])", r"_\1", key).lower(): f"{path}.{identifier(key)}"
        for key in keys
    }


TRANSACTIONS = Entity(
    copied=(
        "txn_id",
        "txn_status",
        "txn_ref",
        "currency",
        "channel",
        "gateway_response",
        "ip_address",
    ),
    parsed={
        "payer": parse_json("customer_json", string_struct_type(_PAYER_KEYS)),
        "card": parse_json("authorization_json", string_struct_type(_CARD_KEYS)),
        "origin": parse_json("source_json", string_struct_type(_SOURCE_KEYS)),
        "meta": parse_json(
            "metadata_json", string_struct_type(_METADATA_KEYS, order=_ORDER_SCHEMA)
        ),
    },
    derived={
        "amount": from_minor_units("amount"),
        "fees": from_minor_units("fees"),
        "requested_amount": from_minor_units("requested_amount"),
        "paid_at": parse_time("paid_at"),
        "created_at": parse_time("created_at"),
        **_flatten_fields("payer_", "payer", _PAYER_KEYS),
        **_flatten_fields("card_", "card", _CARD_KEYS),
        **_flatten_fields("source_", "origin", _SOURCE_KEYS),
        **_flatten_fields("meta_", "meta", _METADATA_KEYS),
        **_flatten_fields("order_", "meta.`order`", _ORDER_KEYS),
        **_flatten_fields("address_", "meta.`order`.address", _ADDRESS_KEYS),
        **_flatten_fields("schedule_", "meta.`order`.scheduleDetails", _SCHEDULE_KEYS),
        "order_products": "meta.`order`.products",
    },
    checked={
        "customer_json": "payer",
        "authorization_json": "card",
        "source_json": "origin",
        "metadata_json": "meta",
    },
)
