"""Generate small exports in which nearly every row is an edge case.

All names, credentials and malformed strings are synthetic. Keys are drawn from small pools to force
collisions; dates cluster around the boundaries of periods, buckets and lookback windows.
"""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

NAN, INFINITY = float("nan"), float("inf")

DAYS = """2024-06-29 2024-06-30 2024-07-03 2024-07-04 2024-12-31 2025-01-01 2025-03-09 2025-03-24 2025-03-29
    2025-03-30 2025-03-31 2025-04-01 2025-04-30 2025-05-01 2025-05-18 2025-05-19 2025-05-30 2025-05-31
    2025-06-29 2025-06-30 2025-07-01""".split()
# 02:30 falls in the daylight saving time gap on two of the dates above, one in America and one in Europe.
TIMES_OF_DAY = ("00:00:00", "02:30:00", "12:00:00.250000", "23:59:59.999999")
INVALID_TIMESTAMPS = (
    None,
    "",
    "NaT",
    "soon",
    "2025",
    "2025-2-3",
    "2025-02-30",
    " 2025-01-05",
    "2025-01-05\n",
)
INVALID_TIMESTAMPS += (
    "2025-01-05T24:00:00",
    "2025-01-05T10:00",
    "2025-01-05Z",
    "2025-01-05T10:00:00+0100",
)
NUMBERS = (
    "0",
    "7",
    "007",
    "1.005",
    "-1.005",
    "12345678.5",
    "250.10",
    "3.0",
    "999.994999",
)
INVALID_NUMBERS = (
    None,
    "",
    "NaN",
    "n/a",
    "1e3",
    " 5",
    "+5",
    ".5",
    "5.",
    "1,000",
    "99999999999999999999",
    "٣",
)
NAMES = (
    None,
    "",
    "  ",
    "NaN",
    "nan",
    "Ada's",
    " Ada's ",
    "ADA'S",
    'Say "hi", Ọla',
    "two\r\nlines\r",
    "#1 \\",
)
NAMES += ("\ttabbed ", "🍲 Pot", "￮ last", "null")
NARRATIONS = (
    None,
    "",
    "  ",
    "NaN",
    "FUEL for van",
    "éfuel",
    "fuelé/x",
    "diesel and salary",
    "stamp",
)
NARRATIONS += (
    "stamp then duty",
    "stamp\nthen duty",
    "inward\ntransfer/abc/def",
    "inward transfer/abc/def",
)
NARRATIONS += (
    "ab/\tcd \n/efg",
    "abc/def",
    "a//b",
    "x/ Odd Job /y/z",
    " long" * 40,
    "Drucard ULA inward",
)
NARRATIONS += (
    "formula",
    "Sefwallet sweep",
    "MOB:x",
    "fee cashback",
    "salary loan",
    "loan on salary",
    "🍲🍲/🍲🍲🍲",
)
STATUSES = ("delivered",) * 5 + (
    "DELIVERED",
    "Delivered",
    " delivered",
    "cancelled",
    "CANCELLED",
    None,
)
PAYMENT_METHODS = (
    None,
    "credit",
    "Credit",
    "CREDIT",
    " credit",
    "Mealjor",
    "zimbite",
    "card",
    "bank transfer",
    "wallet",
)
EVENT_TITLES = (
    "accepted",
    "preparing",
    "ready",
    "shipped",
    "delivered",
    "delivered",
    "cancelled",
    "Delivered",
    None,
)
UNITS = (
    None,
    "",
    "kg",
    "{}",
    "[1]",
    "{'kg': 2.50}",
    "{'z': 1, 'a': 2}",
    "{'kg': 3, 'kg': 4}",
    "{'kg': null}",
)
UNITS += (
    '{"box": "05"}',
    "{'baker's tray': 1}",
    "{'kg': 1} x",
    "{'kg': 1",
    "{'kg': true}",
    "{'g': 12345678.5}",
)

RULES = [
    (1, "Bank Charges", 0, r"stamp\s*duty", None, False),
    (2, "Inward Transfer", 1, r"inward.*(?:transfer|remittance)", None, True),
    (3, "Salaries", 10, r"\bsalary\s+loan\b|^salaries$", None, False),
    (4, "Salaries", 10, r"\bsalary\b", r"loan.*salary", False),
    (9, "Fuel & Diesel", 11, r"\bfuel\b", None, False),
    (8, "Transport", 11, r"\bvans?\b", None, False),
    (7, "Fuel & Diesel", 11, r"\bdiesel\b", None, False),
    (10, "Supplies & Procurement", 17, r"\bstamp\b", r"stamp.*duty", False),
    (11, "Owner's Draw", 30, r"\bloan\b", None, False),
    (12, "Owner's Draw", 30, r"\bnever|none$", None, False),
    (13, "Marketing", 40, r"\bunused\d+", None, False),
]

FEEDS = {
    ("bank", "transactions"): "transactions",
    ("bank", "accounts"): "accounts",
    ("bank", "recipients"): "recipients",
    ("bank", "bills"): "bills",
    ("bank", "pos_terminals"): "terminals",
    ("bank", "pos_transactions"): "transactions",
    ("bank", "virtual_accounts"): "virtualAccounts",
    ("bank", "virtual_account_transactions"): "transactions",
    ("bank", "new/feed *"): "new/feed *",
    ("card", "transactions"): "transactions",
    ("wallet", "transactions"): "transactions",
}


class EdgeCaseGenerator:
    """Generates reproducible random rows for every export from a seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.late = True

    def exports(self) -> dict[str, list[dict]]:
        rule_columns = (
            "rule_no",
            "category",
            "priority",
            "match_regex",
            "veto_regex",
            "credit_only",
        )
        return {
            "market_customers": [self.restaurant(n) for n in range(12)],
            "procure_customers": [self.buyer(n) for n in range(12)],
            "procure_products": [self.product(n) for n in range(60)],
            "procure_timelines": [self.event(n) for n in range(400)],
            "bank_accounts": [
                {"account_id": f"a{n}", "current_balance": self.money()} for n in (2, 1)
            ],
            "narration_rules": [dict(zip(rule_columns, rule)) for rule in RULES],
            "market_orders": self.log(self.market_order, 300),
            "procure_orders": self.log(self.procure_order, 300),
            "store_documents": self.log(self.document, 500),
            "bank_transactions": self.log(self.bank_transaction, 500),
            "card_transactions": self.log(self.card_transaction, 200),
            "api_pages": self.log(self.page, 300),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def some(self, factory):
        return [factory() for _ in range(self.pick(0, 1, 2, 3, 6))]

    def key(self, prefix, cardinality=15):
        return f"{prefix}{self.random.randrange(cardinality)}"

    def link(self, prefix, cardinality=15):
        return self.pick(None, f"{prefix}0", *[self.key(prefix, cardinality)] * 4)

    def flag(self):
        return self.pick(True, False, None)

    def money(self):
        return self.pick(
            None, Decimal(0), *[Decimal(self.random.randint(-2000, 90000)) / 100] * 6
        )

    def moment(self):
        day = self.pick(*(day for day in DAYS if self.late or day < "2025-04"))
        return datetime.fromisoformat(f"{day} {self.pick(*TIMES_OF_DAY)}")

    def time(self):
        return self.pick(None, *[self.moment()] * 8)

    def time_text(self):
        timestamp = self.moment()
        formatted = timestamp.isoformat(self.pick("T", " ")) + self.pick(
            "", "Z", "+01:00", "-23:30"
        )
        nanos = timestamp.isoformat(timespec="microseconds") + "999Z"
        return self.pick(
            self.pick(*INVALID_TIMESTAMPS),
            str(timestamp.date()),
            nanos,
            formatted,
            formatted,
            formatted,
        )

    def number_text(self):
        return self.pick(
            self.pick(*INVALID_NUMBERS), self.pick(*NUMBERS), self.pick(*NUMBERS)
        )

    def number(self):
        return self.pick(self.number_text(), 2, -3, 0.05, 2.675, 12345678.125)

    def sparse(self, **fields):
        return {
            key: value for key, value in fields.items() if self.random.random() > 0.06
        }

    def json_text(self, value):
        text = json.dumps(value, ensure_ascii=self.pick(True, False))
        invalid_payloads = (
            None,
            "",
            "null",
            "7",
            text[:-1],
            text[: len(text) // 2],
            text + " x",
            text + text,
        )
        return self.pick(
            self.pick(*invalid_payloads, text + "]", text + "}"), *[text] * 6
        )

    def log(self, row_factory, num_records):
        rows = []
        for load_seq in range(num_records):
            fetched_at = datetime(2025, 4, 1) + timedelta(
                days=20 * (10 * load_seq // num_records - 6)
            )
            self.late = fetched_at >= datetime(2025, 4, 1)
            rows += [
                {**row_factory(), "load_seq": load_seq, "fetched_at": fetched_at}
            ] * self.pick(1, 1, 1, 3)
        self.random.shuffle(rows)
        return rows

    def times(self):
        return {"created_at": self.time(), "updated_at": self.time()}

    def restaurant(self, index):
        names = {
            column: self.pick(*NAMES)
            for column in ("business_name", "first_name", "last_name", "email")
        }
        credentials = {"password_hash": "made-up-secret"}
        return {
            "customer_id": f"c{index}",
            "is_active": self.flag(),
            **names,
            **credentials,
            **self.times(),
        }

    def buyer(self, index):
        return {
            "customer_id": f"c{index}",
            "business_name": self.pick(*NAMES),
            "is_verified": self.flag(),
            "credit_account": self.pick(
                None, NAN, INFINITY, -0.125, 1.005, 1e17, 12345678.905
            ),
            **self.times(),
        }

    def price(self):
        return self.pick(None, NAN, INFINITY, 0.125, 2.675, 19.99, 40.0)

    def product(self, index):
        special_prices = self.some(
            lambda: self.pick(
                None, {"customer_id": self.link("c"), "price": self.price()}
            )
        )
        images = self.some(
            lambda: {"image_id": self.link("i"), "url": self.pick(*NAMES)}
        )
        return {
            "product_id": f"p{index}",
            "title": self.pick(
                None,
                "",
                "(x)",
                "Rice ()",
                "\tRice (5 kg) (b)",
                "Oil (a\n(b) c)",
                "Salt (loose",
            ),
            "brand": self.pick(None, "Generic", "generic", "Market", "", "Acme"),
            "category_id": self.link("d"),
            "unit": UNITS[index % len(UNITS)],
            "special_prices": self.pick(None, special_prices, special_prices),
            "images": self.pick(None, images, images),
            **self.times(),
        }

    def event(self, index):
        details = {"title": self.pick(*EVENT_TITLES), "description": self.pick(*NAMES)}
        return {
            "event_id": f"e{index}",
            "order_id": self.link("o", 130),
            **details,
            **self.times(),
        }

    def order(self):
        amount_columns = (
            "subtotal",
            "delivery_fee",
            "service_charge",
            "discount",
            "total_price",
        )
        return {
            "order_id": self.key("o", 120),
            "order_ref": self.link("r", 40),
            "customer_id": self.link("c"),
            "order_status": self.pick(*STATUSES),
            "payment_method": self.pick(*PAYMENT_METHODS),
            "payment_status": self.pick("paid", "PAID", "paid ", "unpaid", None),
            **{column: self.money() for column in amount_columns},
            **self.times(),
        }

    def dish(self):
        details = self.sparse(
            name=self.pick("Stew", "NaN", None),
            category=self.link("d", 3),
            unit=self.pick("cup", None),
            discounts=self.pick(None, [], [{"value": 5, "kind": "é"}]),
        )
        line = self.sparse(
            product=self.link("p", 3),
            quantity=self.pick(1, 2, "3", "2.5", "x", None, 3_000_000_000),
            price=self.number(),
            unit=self.pick(None, None, "plate"),
            productDetails=self.pick(details, details, details, None, "lost"),
            Price=1,
        )
        return self.pick(*[line] * 8, None, 5)

    def step(self):
        event = self.sparse(
            title=self.pick(*EVENT_TITLES),
            createdAt=self.time_text(),
            updatedAt=self.time_text(),
        )
        return self.pick(*[event] * 8, None)

    def market_order(self):
        address = self.sparse(
            streetAddress='1 "NaN" St, NaN\\',
            lga=self.pick(NAN, "NaN", "East"),
            state=self.pick(NAN, "Coast", 7),
        )
        return {
            **self.order(),
            "gateway_ref": self.link("g", 60),
            "branch_id": self.link("d"),
            "user_id": self.link("d"),
            "products": self.json_text(
                self.pick(*[self.some(self.dish)] * 8, {"product": "p1"})
            ),
            "timeline": self.json_text(self.some(self.step) + self.some(self.step)),
            "address": self.pick("NaN", *[self.json_text(address)] * 5),
            "customer_note": self.pick(*NAMES),
        }

    def order_line(self):
        product = {
            "product_id": self.link("p", 2),
            "actual_price": self.price(),
            "title": self.pick(*NAMES),
        }
        line = {
            "cart_product_id": self.link("l", 2),
            "product_id": self.link("p"),
            "quantity": self.pick(None, 0, 1, 7),
            "product": self.pick(None, product, product, product),
        }
        return self.pick(None, *[line] * 8)

    def procure_order(self):
        return {
            **self.order(),
            "business_id": self.link("c"),
            "business_name": self.pick(*NAMES),
            "coupon": self.pick(*NAMES),
            "products": self.pick(None, *[self.some(self.order_line)] * 8),
            "phone_numbers": self.pick(None, [], [None, "0"]),
            "delivered_at": self.time(),
        }

    def document(self):
        fields = self.sparse(
            _id=self.pick(None, 7, *[self.key("d", 12)] * 12),
            createdAt=self.time_text(),
            updatedAt=self.time_text(),
            startDate=self.time_text(),
            endDate=self.time_text(),
            customer=self.link("c", 3),
            branch=self.link("d", 3),
            reference=self.link("r", 40),
            active=self.pick(True, False, None, "NaN", "yes" if self.late else None),
            isActive=self.flag(),
            usageLimit=self.pick(5, "NaN", "unlimited" if self.late else 0),
            usageCount=self.pick(2, 40, 2.5 if self.late else 1),
            lat=self.pick(6.5, 100.0, -0.05, 1e-05 if self.late else 3),
            lng=self.pick(3.25, "east" if self.late else 0.0),
            plan=self.pick({"tier": [1, None]}, None),
            password="made-up-secret",
            **{key: self.pick(*NAMES) for key in ("name", "firstName", "lastName")},
            **{
                key: self.number()
                for key in ("amount", "value", "unitPrice", "balance")
            },
            **{"a.b `c`'": 1, "": "x", "load_seq": "mine", "void": None},
            **({"NAME": 1, "added": True} if self.late else {}),
        )
        collections = "branches menucategories products users subscriptions discounts wallets categories".split()
        extra_collections = (
            ["revenueledgers"] * 3 + ["orders"] + (["new one"] if self.late else [])
        )
        return {
            "collection_name": self.pick(*collections, *extra_collections),
            "doc": self.json_text(fields),
        }

    def bank_transaction(self):
        return {
            "txn_id": self.key("", 300),
            "account_id": self.link("a", 3),
            "txn_type": self.pick(
                "credit", "credit", "debit", "debit", "debit", "Debit", None
            ),
            "txn_status": self.pick(
                *["successful"] * 6, "Successful", "reversed", None
            ),
            "amount": self.number_text(),
            "fee": self.number_text(),
            "narration": self.pick(*NARRATIONS),
            "initiated_at": self.time_text(),
            "completed_at": self.time_text(),
        }

    def card_transaction(self):
        # Limit exported payments to earlier dates so that the API pages have newer records to load.
        self.late = False
        payer = self.sparse(
            id=self.pick(1, "01"),
            customer_code=self.pick("", None, *[self.key("P", 90)] * 8),
            email=self.pick("", " ", None, self.key(" X", 60), self.key("x", 60)),
            phone=self.pick("", None, self.key("x", 60)),
        )
        order = self.sparse(
            branch="",
            products=[{"quantity": 1}],
            address=self.pick(None, "x", {"lga": "NaN"}),
        )
        return {
            "txn_id": self.random.randrange(150),
            "txn_status": self.pick("success", "success", "Success", "nan", None),
            "txn_ref": self.link("g", 60),
            "amount": self.pick(None, 0, -5, 12345),
            "fees": self.pick(None, 99),
            "customer_json": self.json_text(payer),
            "authorization_json": self.json_text(
                {"authorization_code": self.key("x", 200), "reusable": True}
            ),
            "metadata_json": self.json_text(
                {"userid": 1, "order": self.pick(order, order, [], None)}
            ),
            "paid_at": self.time_text(),
            "created_at": self.time_text(),
        }

    def record(self):
        record_id = self.pick(
            None, "abc", self.key("", 400), *[self.random.randrange(25)] * 4
        )
        nested_value = self.pick(
            None, "", "NaN", {"bankCode": "007", "accountName": "NaN", "id": 5}, {}
        )
        timestamp_keys = (
            "initiatedAt",
            "created_at",
            "transactionDate",
            "datetime",
            "assignedAt",
            "createdAt",
        )
        record = self.sparse(
            id=record_id,
            transactionId=record_id,
            status=self.pick("successful", "NaN", None, ""),
            type=self.pick("credit", "debit"),
            amount=self.number(),
            narration=self.pick(*(text for text in NARRATIONS if text != "NaN")),
            name=self.pick(*NAMES),
            provider=self.pick(*NAMES),
            Status="shadow",
            **{key: self.time_text() for key in timestamp_keys},
            **dict.fromkeys(
                ("customer", "metadata", "bankAccount", *(["sender"] * self.late)),
                nested_value,
            ),
        )
        return self.pick(*[record] * 10, None, 5, json.dumps(record))

    def page(self):
        transaction_feeds = [feed for feed in FEEDS if feed[1] == "transactions"]
        provider, feed = self.pick(*FEEDS, *transaction_feeds, *transaction_feeds)
        records = self.some(self.record)
        envelope = {
            FEEDS[provider, feed]: records,
            "meta": {"page": 1},
            "others": [{"id": "stray"}],
        }
        data = self.pick(
            records,
            records,
            envelope,
            envelope,
            envelope,
            None,
            {FEEDS[provider, feed]: {"id": 1}},
        )
        return {
            "provider": provider,
            "feed": feed,
            "page_no": self.pick(1, 2, 3),
            "http_status": self.pick(*[200] * 10, 429, None),
            "payload": self.json_text({"data": data}),
        }
