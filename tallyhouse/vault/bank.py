"""The bank's business vault tables."""

from tallyhouse.functions.json_text import parse_json, string_struct_type
from tallyhouse.functions.parsing import BOOLEAN, MONEY, TIME, parse_money, parse_time
from tallyhouse.operators.projection import Field
from tallyhouse.vault.entity import Entity

_TYPED_COLUMNS = {
    "amount": parse_money("amount"),
    "fee": parse_money("fee"),
    "initiated_at": parse_time("initiated_at"),
    "completed_at": parse_time("completed_at"),
}

TRANSACTIONS = Entity(
    copied=("txn_id", "account_id", "txn_type", "txn_status", "narration", "txn_ref"),
    derived=_TYPED_COLUMNS,
    checked=_TYPED_COLUMNS,
)

ACCOUNTS = Entity(
    copied=(
        "account_id",
        "account_name",
        "currency",
        "account_type",
        "account_status",
        "available_balance",
        "current_balance",
        "bank_account",
        "created_at",
    )
)

_RECIPIENT_ACCOUNT_KEYS = {
    "account_name": "accountName",
    "account_number": "accountNumber",
    "bank_code": "bankCode",
    "bank_name": "bankName",
    "account_type": "type",
}

RECIPIENTS = Entity(
    fields=(
        Field("recipient_id", "id", is_id=True),
        Field("recipient_name", "name"),
        Field("currency", "currency"),
        Field("bank_account", "bankAccount"),
    ),
    parsed={
        "account": parse_json(
            "bank_account", string_struct_type(_RECIPIENT_ACCOUNT_KEYS.values())
        )
    },
    derived={
        column: f"account.{key}" for column, key in _RECIPIENT_ACCOUNT_KEYS.items()
    },
)

# Fields that may appear in any secondary feed.
_RECORD_FIELDS = (
    Field("record_id", "id", is_id=True),
    Field("status", "status"),
    Field("amount", "amount", MONEY),
    Field("currency", "currency"),
    Field("narration", "narration"),
)

_PAYMENT_FIELDS = (
    *_RECORD_FIELDS,
    Field("txn_type", "type"),
    Field("txn_ref", "reference"),
)

BILLS = Entity(
    fields=(
        *_PAYMENT_FIELDS,
        Field("category", "category"),
        Field("provider", "provider"),
        Field("phone_number", "phoneNumber"),
        Field("initiated_at", "initiatedAt", TIME),
        Field("completed_at", "completedAt", TIME),
    )
)

POS_TERMINALS = Entity(
    fields=(
        *_RECORD_FIELDS,
        Field("terminal_id", "terminalId"),
        Field("terminal_name", "terminalName"),
        Field("serial_number", "serialNumber"),
        Field("business_name", "businessName"),
        Field("assigned_at", "assignedAt", TIME),
    )
)

POS_TRANSACTIONS = Entity(
    fields=(
        *_PAYMENT_FIELDS,
        Field("terminal_id", "terminalId"),
        Field("retrieval_ref", "rrn"),
        Field("transacted_at", "datetime", TIME),
    )
)

VIRTUAL_ACCOUNTS = Entity(
    fields=(
        *_RECORD_FIELDS,
        Field("account_name", "accountName"),
        Field("account_number", "accountNumber"),
        Field("bank_name", "bankName"),
        Field("bank_code", "bankCode"),
        Field("is_permanent", "isPermanent", BOOLEAN),
        Field("tracking_ref", "trackingReference"),
        Field("created_at", "createdAt", TIME),
        Field("updated_at", "updatedAt", TIME),
    )
)

VIRTUAL_ACCOUNT_TRANSACTIONS = Entity(
    fields=(
        *_PAYMENT_FIELDS,
        Field("account_ref", "accountReference"),
        Field("session_id", "sessionId"),
        Field("settlement_id", "settlementId"),
        Field("transacted_at", "datetime", TIME),
    )
)
