"""Generate synthetic source tables from small pools of edge-case values.

The pools are small to produce duplicate keys, ties, and lookups with zero, one or many matches.
"""

import random
from datetime import date, datetime
from decimal import Decimal

from martwright.sources.schemas import SNAPSHOT_COLUMNS, TABLE_COLUMNS

_PROPOSALS = [f"P{number}" for number in range(24)] + [
    "p1",
    "P1 ",
    "",
    "L" * 80,
    "L" * 85,
]
_CODES = ["A", "B", "C", "a", "7", "07", "8", "P1"]
_LOCATION_CODES = ["A", "B", "C"]
_RESULTS = ["POSITIVE", "NEGATIVE", "REFER", "negative"]
_SEVERITIES = [
    "1",
    " 03 ",
    "+2",
    "-2147483648",
    "2147483648",
    "2.5",
    "",
    "  ",
    "4\n",
    "٣",
    "1e1",
]
_MASTERS = [
    "reason",
    "condition",
    "deviation",
    "user",
    "employee",
    "city",
    "taluk",
    "town",
    "town",
]
_YES_NO = ["Y", "N", "y"]
_TEXTS = ["", " ", "x", "NULL", 'a,"b"\\', "two\nlines", "é", "～", "𠮷" * 81]

_VALUES_BY_TYPE = {
    "string": _TEXTS,
    "int": [1, 2, 3],
    "bigint": [1, 2, 3],
    "double": [6.5, 7.0, 7.4, 7.5, -0.2, 1e12, float("nan"), float("inf")],
    "date": [date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29), date(2024, 6, 1)],
    "timestamp_ntz": [
        datetime(2024, 1, 20),
        datetime(2024, 3, 1),
        datetime(2024, 5, 31, 23, 59, 59, 999999),
        datetime(2024, 6, 1),
        datetime(2024, 6, 30, 23, 59, 59, 999999),
        datetime(2024, 7, 1),
    ],
    "decimal(18,2)": [
        Decimal("0.00"),
        Decimal("-0.01"),
        Decimal("9999999999999999.99"),
    ],
    "decimal(38,6)": [Decimal(1), Decimal("2.5")],
}

_VALUES_BY_COLUMN = {
    **dict.fromkeys(["propno", "sz_application_no", "szloanapplnno"], _PROPOSALS),
    **dict.fromkeys(
        ["code", "szreasoncode", "sz_reason_code", "sz_user_deviation_code"], _CODES
    ),
    **dict.fromkeys(["sz_approval_userid", "sz_userid"], _CODES),
    **dict.fromkeys(
        ["state_code", "taluk_code", "sz_state", "sz_city"], _LOCATION_CODES
    ),
    **dict.fromkeys(["sz_talukcode", "sz_towncode", "sz_doc_code"], _LOCATION_CODES),
    **dict.fromkeys(["sz_verfiy_results", "sz_pst_verfiy_results"], _RESULTS),
    **dict.fromkeys(["creleasedyn", "c_user_specified_yn"], _YES_NO),
    "id": range(60),
    "user_id": range(14),
    "order_id": range(45),
    "status": [
        "placed",
        "completed",
        "returned",
        "return_pending",
        "Completed",
        "shipped ",
        "",
    ],
    "payment_method": [
        "credit_card",
        "coupon",
        "bank_transfer",
        "gift_card",
        "coupon ",
        "",
    ],
    "amount": [0, 5, -5, 150, -199, 1000, 2**31 - 1, -(2**31)],
    "feed": [
        "list",
        "enquiry",
        "enquiry",
        "details",
        "bureau_enquiry",
        "bureau_details",
        "other",
    ],
    "source_from": ["DIYA", "diya", "BRANCH", ""],
    "sz_doc_status": [
        "RECEIVED",
        "PENDING",
        "DEFERRED",
        "WAIVED",
        "REJECTED",
        "received",
    ],
    "sz_doc_remarks": [*_TEXTS, "é" * 8001, "é" * 8002],
    "sz_rcudec": ["OK", "NG", "RF", "fr", "OKAY"] * 3 + ["FR"],
    "szdoccode": _CODES + _PROPOSALS[:8],
    "sz_severity": _SEVERITIES,
    "sz_ref_type": ["PERSONAL", "FAMILY", "family"],
    "i_address_sr_no": range(70),
    "i_mobileno": range(-1, 60),
    "master": _MASTERS,
    "type_code": ["HP", "DEV_REJ_REASON", "DEV_APP_REASON", "HOLDPAYMENTDOCUMENT"],
    "system_name": ["001", "002"],
    "snapshot_name": [*SNAPSHOT_COLUMNS, "other"],
}

_ROW_COUNTS = {
    "raw_customers": 12,
    "raw_orders": 40,
    "bureau_references": 60,
    "masters": 400,
}
_NON_NULL_COLUMNS = {"feed", "master", "snapshot_name"}


def generate_edge_case_tables(seed):
    """Generate rows for every source table. Only primary keys and discriminator columns are clean."""
    rng = random.Random(seed)
    tables = {
        table: [_random_row(rng, columns) for _ in range(_ROW_COUNTS.get(table, 120))]
        for table, columns in TABLE_COLUMNS.items()
    }
    for table, rows in tables.items():
        if table in ("raw_customers", "raw_orders"):
            for row_id, row in enumerate(rows):
                row["id"] = row_id
        else:
            rows += rng.choices(rows, k=len(rows) // 5)
    # A DIYA row with a null propno would empty the prospect list; tests of that rule add their own.
    tables["proposal_feeds"] = [
        row
        for row in tables["proposal_feeds"]
        if (row["source_from"], row["propno"]) != ("DIYA", None)
    ]
    return tables


def _random_row(rng, columns):
    return {name: _random_value(rng, name, dtype) for name, dtype in columns.items()}


def _random_value(rng, name, dtype):
    if name not in _NON_NULL_COLUMNS and rng.random() < 0.12:
        return None
    if dtype.startswith("struct"):
        return _random_row(rng, SNAPSHOT_COLUMNS[name])
    return rng.choice(_VALUES_BY_COLUMN.get(name) or _VALUES_BY_TYPE[dtype])
