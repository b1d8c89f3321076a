"""Generate random edge-case tables that satisfy only the ERP's key constraints.

Values are drawn from small pools, so collisions, ties and boundary values are far more common than
in real data. Any non-key field may be null.
"""

import random
from datetime import datetime, timedelta
from itertools import count

from pyspark.sql.types import ArrayType, BooleanType, StructType

from depotkit.sources.schemas import CNT, ID, QTY, SCHEMAS, TIME

ITEMS = list(range(-1, 70))
LOCATIONS = [10, 10, 20, 20, 89, 90]
PERIODS = [202312, 202401, 202406, 202407]
ADDRESSES = [*range(1, 45), 89]
ORDERS = list(range(1, 600))
DOCUMENTS = list(range(1, 120))
LINES = list(range(4))
INVOICES = [f"{number:0{width}d}" for number in range(1, 40) for width in (2, 3)]

MOSTLY_NO = ["N"] * 12 + [" n", "n ", "Y", " y ", ""]
MIXED_FLAGS = ["N", " n", "Y", "Y", " y "]
PLAIN_TEXTS = ["", " ", "a", "A", "Bé"]
TEXTS = [
    *PLAIN_TEXTS,
    " a,b ",
    'say "x"',
    "two\nlines",
    "cr\r\nlf",
    "<b>&",
    "\\",
    "𝔸",
    "ｚ",
]
NAMES = [
    "Acme Air",
    "ACME-AIR",
    "Acme Airs",
    "Akme Aír",
    "Acme Air Co.",
    "Acme Heat",
    "ab",
    "?!",
]
GROUPS = ["A1", "A2", "a1", "B1", "", "é"]

# Non-null keys that are unique within their array, with their value pools.
LIST_KEYS = {
    "substitutes": ("sub_inv_mast_uid", ITEMS),
    "ledger": ("sub_inv_mast_uid", ITEMS),
    "accessories": ("accessory_uid", ITEMS),
    "suppliers": ("supplier_id", [1, 2, 3, 99]),
    "reviews": ("other_id", ADDRESSES),
    "order_lines": ("line_no", [*LINES, 4, 5]),
    "ticket_lines": ("line_number", LINES),
    "requested_lines": ("line_no", LINES),
    "shipment_lines": ("ts_line_no", LINES),
}
# Non-null keys that are unique across the whole table.
SERIAL_KEYS = {
    "contact_id": "contacts",
    "rule_id": "price_rules",
    "stop_uid": "stops",
    "transfer_shipment_no": "shipments",
}
MAX_LIST_LENGTHS = {
    "substitutes": 2,
    "accessories": 2,
    "reviews": 2,
    "price_rules": 12,
    "ledger": 60,
}
OFTEN_NULL_FIELDS = {
    "shipment_recpt_date",
    "valid_from",
    "valid_to",
    "audit_row",
    "qty_cancelled",
}

VALUE_POOLS = {
    **dict.fromkeys(
        ["is_quote", "cancel_flag", "delete_flag", "complete_flag"], MOSTLY_NO
    ),
    **dict.fromkeys(["completed", "void_flag"], MOSTLY_NO),
    **dict.fromkeys(
        ["discontinued", "stockable", "sellable", "drp_item_flag"], MIXED_FLAGS
    ),
    **dict.fromkeys(["mandatory", "edited"], MIXED_FLAGS),
    **dict.fromkeys(["location_id", "from_location_id", "to_location_id"], LOCATIONS),
    **dict.fromkeys(
        ["customer_id", "address_id", "contact_id", "driver_id"], ADDRESSES
    ),
    **dict.fromkeys(
        ["printed_by", "changed_by"], ["ar_batch", "ar_batch", "AR_BATCH", "kim"]
    ),
    "inv_mast_uid": ITEMS,
    "order_no": ORDERS,
    "invoice_no": INVOICES,
    "supplier_id": [1, 2, 3],
    "check_no": list(range(-2, 25)),
    "pallet_hdr_uid": [9, 10, 11, 100],
    "auto_discontinue": ["A", "A", "S", "S", "C", "N", "N", " a", "s ", "X", ""],
    "product_group_id": GROUPS,
    "address_type": ["C"] * 10 + ["V", "c"],
    "address_name": NAMES + TEXTS[5:9],
    "phys_postal_code": ["01234", " 01234 ", "01234-5", " "],
    "central_phone_number": [
        "555-0100",
        "(555) 0100",
        "555-0101",
        "555010",
        "999-9999",
        "n/a",
    ],
    "email": ["a@example.com", " B@example.com ", "", " "],
    "rule_scope": ["item", "group", "supplier", "default", "Item"],
    "scope_key": ["1", "2", "3", "03", *GROUPS[:2], ""],
    "price_method": ["fixed", "list", "cost", "List"],
    "disposition": ["B", "W", "w"],
    "document_type": ["OR", "OR", "RM", "or"],
    "serial_number": [f"{prefix}{n}" for prefix in ("S", " s") for n in range(30)]
    + ["", " "],
    "connection_type": ["T", "T", "T", "P", "t"],
    "payment_type": ["R", "R", "C", "C", "r"],
}
QUANTITIES = [
    0,
    0,
    1,
    1,
    -1,
    2,
    5,
    -5,
    12,
    "0.5",
    "1.000000001",
    "7.123456789",
    "-0.005",
]
# Boundary values used by the jobs, plus one nonexistent and one ambiguous DST transition hour.
TIMESTAMPS = [
    datetime(2024, 7, 1),
    datetime(2024, 6, 28, 16),
    datetime(2024, 6, 28, 16, 30),
    datetime(2024, 6, 1),
    datetime(2024, 4, 3),
    datetime(2024, 1, 1),
    datetime(2023, 7, 1),
    datetime(2024, 3, 10, 2),
    datetime(2023, 11, 5, 1),
]
OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, -1e-6, 300, 300.000001, 3600, 3601)
]


class _RowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.serials = {name: count(1) for name in SERIAL_KEYS}

    def row(self, table, **overrides):
        return {**self.record(SCHEMAS[table]), **overrides}

    def record(self, schema):
        return {field.name: self.value(field.name, field.dataType) for field in schema}

    def value(self, name, data_type):
        choice = self.random.choice
        if self.random.random() < (0.4 if name in OFTEN_NULL_FIELDS else 0.08):
            return None
        if isinstance(data_type, ArrayType):
            return self.entries(name, data_type.elementType)
        if isinstance(data_type, StructType):
            return self.record(data_type)
        if data_type == TIME:
            return choice(TIMESTAMPS) + choice(OFFSETS)
        if data_type == ID and name == "po_no":
            return choice(DOCUMENTS)
        type_pools = {
            QTY: QUANTITIES,
            CNT: [0, 1, 2, -1],
            ID: LINES,
            BooleanType(): [True, False],
        }
        return choice(VALUE_POOLS.get(name) or type_pools.get(data_type, TEXTS))

    def entries(self, name, element_type):
        size = self.random.randint(0, MAX_LIST_LENGTHS.get(name, 4))
        if element_type == ID:
            return self.random.sample(DOCUMENTS, size)
        entries = [self.record(element_type) for _ in range(size)]
        if name in LIST_KEYS:
            key, pool = LIST_KEYS[name]
            for entry, value in zip(entries, self.random.sample(pool, size)):
                entry[key] = value
        for entry in entries:
            entry.update(
                {k: next(self.serials[k]) for k in entry if SERIAL_KEYS.get(k) == name}
            )
            if "pallet_status" in entry:
                entry["pallet_status"] = (
                    entry["pallet_hdr_uid"] and f"s{entry['pallet_hdr_uid']}"
                )
        return entries

    def most_of(self, pool, fraction=0.9):
        return [
            value for value in dict.fromkeys(pool) if self.random.random() < fraction
        ]

    def stock_row(self, item, location):
        row = self.row("inv_loc", inv_mast_uid=item, location_id=location)
        if item % 3:
            row.update(
                {name: row[name] and 0 for name in row if name.startswith("qty_")}
            )
        return row

    def scan(self):
        choice = self.random.choice
        document_type = choice(["PT"] * 10 + ["MV"] * 20 + ["AJ"] * 4 + ["mv", None])
        row = self.row("document_line_bin", document_type=document_type)
        if row["document_type"] == "PT":
            return {**row, "document_no": row["document_no"] and choice(DOCUMENTS)}
        # Limit moves to a few items, bins and hours so that their legs match and form routes.
        hours = choice([0, 1, 2]) if document_type == "MV" else choice([0, 3, 3])
        overrides = {
            "inv_mast_uid": choice(ITEMS[:10]),
            "document_no": choice(DOCUMENTS[:15]),
            "line_no": choice([1, 2]),
            "bin_id": choice(TEXTS[:6]),
            "date_created": TIMESTAMPS[-2] + timedelta(hours=hours) + choice(OFFSETS),
        }
        return {
            **row,
            **{key: value for key, value in overrides.items() if row[key] is not None},
        }

    def change(self, change_id):
        changed_at = self.random.choice(TIMESTAMPS) + self.random.choice(OFFSETS)
        invoice_no = self.random.choice(INVOICES)
        row = self.row(
            "invoice_changes",
            change_id=change_id,
            invoice_no=invoice_no,
            changed_at=changed_at,
        )
        return (
            {**row, "printed_date": changed_at} if self.random.random() < 0.5 else row
        )

    def with_repeats(self, rows):
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed):
    """Generate rows for all twelve tables, keyed by table name."""
    gen = _RowGenerator(seed)
    key_pools = {
        "inv_mast": ITEMS,
        "address": ADDRESSES,
        "oe_hdr": ORDERS,
        "oe_pick_ticket": DOCUMENTS,
        "delivery": range(12),
        "transfer_hdr": DOCUMENTS,
        "invoice_hdr": INVOICES,
        "payments": range(100),
    }
    tables = {
        table: [
            gen.row(table, **{SCHEMAS[table].names[0]: key})
            for key in gen.most_of(keys)
        ]
        for table, keys in key_pools.items()
    }
    stock_keys = [(item, location) for item in ITEMS for location in LOCATIONS]
    usage_keys = gen.most_of(
        [(*key, period) for key in stock_keys for period in PERIODS], 0.5
    )
    tables["inv_loc"] = [gen.stock_row(*key) for key in gen.most_of(stock_keys, 0.8)]
    tables["inv_period_usage"] = [
        gen.row(
            "inv_period_usage",
            inv_period_usage_uid=uid,
            inv_mast_uid=item,
            location_id=location,
            demand_period=period,
        )
        for uid, (item, location, period) in enumerate(usage_keys)
    ]
    tables["document_line_bin"] = gen.with_repeats([gen.scan() for _ in range(2500)])
    tables["invoice_changes"] = gen.with_repeats(
        [gen.change(uid) for uid in range(200)]
    )
    return tables
