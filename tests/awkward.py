"""Small synthetic tables in which nearly every row is an edge case.

Rows are sampled from small value pools, so conflicting duplicate ids, tied sums and boundary
prices occur far more often than in real exports.
"""

import random
from datetime import datetime, timedelta

from tillwise.sources.schemas import RAW_COLUMNS

_INVALID_NUMBERS = [
    "",
    "NaN",
    "n/a",
    "1e2",
    " 12",
    "12\n",
    ".5",
    "5.",
    "+3",
    "12,90",
    "١٢",
]
_AMOUNTS = [
    "10",
    "10.0",
    "010.00",
    "10.005",
    "20",
    "30.25",
    "50",
    "50.01",
    "100",
    "0.01",
]
_EDGE_CASE_AMOUNTS = [
    "0",
    "-0.00",
    "-5.50",
    "1000",
    "10000",
    "10000.01",
    *_INVALID_NUMBERS,
]
_TIMESTAMPS = [
    "2023-11-24 09:40:00",
    "2023-12-31 23:59:59",
    "2024-01-01 00:00:00",
    "2024-02-29 12:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
]
_EDGE_CASE_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "2025-01-01 00:00:00",
    "2025-01-01 00:00:01",
    "9999-12-31 23:59:59",
    "2024-02-30 10:15:00",
    "2024-01-01 24:00:00",
    "2024-06-30 23:59:60",
    "2024-1-5 9:40:00",
    "2024-01-05T09:40:00",
    "2024-01-05",
    "",
]
# The last two values sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STRINGS = ["", " ", "\t\r\n", "null", "uncategorized", "～", "\U0001f600"]
_CITIES = ["vila d'ouro", "porto-novo", "SÃO TOMÉ", "são tomé", "3lagos do sul"]
_COMMENTS = [
    "fine",
    'said "no", twice',
    "two\nlines",
    "two\r\nlines",
    "back\\slash\\",
    '"',
]


def _make_id_pools(prefix: str, count: int) -> tuple[list, list]:
    return [f"{prefix}{n}" for n in range(count)], [
        f"{prefix.upper()}1",
        f"{prefix}1 ",
        "",
    ]


# Maps each column name suffix to (typical values, edge-case values).
_VALUE_POOLS = {
    "order_id": _make_id_pools("o", 60),
    "customer_id": _make_id_pools("c", 30),
    "unique_id": _make_id_pools("u", 20),
    "product_id": _make_id_pools("p", 16),
    "seller_id": _make_id_pools("s", 10),
    "review_id": _make_id_pools("r", 50),
    "category_name": (
        ["kites", "maps", "rugs", "bells"],
        ["Kites", *_EDGE_CASE_STRINGS],
    ),
    "status": (
        ["delivered"],
        ["Delivered", "delivered ", "canceled", "created", "approved", ""],
    ),
    "type": (
        ["credit_card", "boleto", "voucher"],
        ["not_defined", "Boleto", "unknown", ""],
    ),
    "score": (
        ["1", "1", "2", "3", "4", "5"],
        ["0", "10", "4.5", "1.0", "-1", "cinco", ""],
    ),
    "prefix": (["01234", "1234", "20000", "69000"], ["99999", ""]),
    "city": (_CITIES, _EDGE_CASE_STRINGS),
    "state": (["SP", "RJ", "AM"], ["sp", "XX", ""]),
    "lat": (["-23.5", "-23.50", "-3.1", "-33.75", "5.27"], ["5.2701", "-46.6", "NaN"]),
    "lng": (["-46.6", "-60.02", "-73.98", "-34.79"], ["-34.7899", "46.6", ""]),
    ("title", "message"): (_COMMENTS, _EDGE_CASE_STRINGS),
    ("price", "value", "_g", "_cm"): (_AMOUNTS, _EDGE_CASE_AMOUNTS),
    ("date", "timestamp", "_at"): (_TIMESTAMPS, _EDGE_CASE_TIMESTAMPS),
    "": (["1", "2", "3"], ["01", "0", "-1", "1.0", "999999999", "1234567890", ""]),
}

_ROW_COUNTS = {
    "customers": 45,
    "geolocation": 60,
    "order_items": 240,
    "order_payments": 100,
    "order_reviews": 90,
    "orders": 100,
    "products": 28,
    "sellers": 24,
}


def _generate_rows(table: str, count: int, rng: random.Random) -> list[dict]:
    def sample_value(column: str) -> str | None:
        typical, edge_cases = next(
            pools for suffix, pools in _VALUE_POOLS.items() if column.endswith(suffix)
        )
        return rng.choice(
            rng.choices([typical, edge_cases, [None]], weights=[78, 14, 8])[0]
        )

    rows = [
        {column: sample_value(column) for column in RAW_COLUMNS[table]}
        for _ in range(count)
    ]
    rows += [*rng.sample(rows, count // 8), dict.fromkeys(RAW_COLUMNS[table])]
    return rng.sample(rows, len(rows))


def to_csv_text(
    table: str, rows: list[dict], line_terminator: str = "\n", quote_all: bool = False
) -> str:
    """Serialize rows as CSV text with a header."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        if quote_all or not value or set(value) & set('",\r\n'):
            return '"' + value.replace('"', '""') + '"'
        return value

    columns = RAW_COLUMNS[table]
    records = [columns, *([row.get(name) for name in columns] for row in rows)]
    return "".join(
        ",".join(map(format_field, record)) + line_terminator for record in records
    )


def _generate_stage_files(
    tables: dict[str, list[dict]], rng: random.Random
) -> list[dict]:
    files = []
    for table, rows in tables.items():
        base_csv = to_csv_text(table, rows[0::3])
        valid_csvs = [
            base_csv,
            base_csv,
            "\N{BYTE ORDER MARK}"
            + to_csv_text(table, rows[1::3], "\r\n", quote_all=True),
            to_csv_text(table, rows[2::3], "\r\n").removesuffix("\r\n"),
            to_csv_text(table, []),
            "",
        ]
        malformed_csvs = [
            base_csv + "\n",
            base_csv + "," * 9,
            base_csv + '"open',
            base_csv + 'mid"dle',
            '"a"b\n',
        ]
        files += [
            {
                "file_name": f"{table}_{index}.csv",
                "target_table": table,
                "arrived_at": datetime(2024, 3, 9, 2, 30)
                + timedelta(hours=rng.randrange(72)),
                "content": content,
            }
            for index, content in enumerate(valid_csvs + malformed_csvs)
        ]
    return files


def _generate_amount_history(column: str, rng: random.Random) -> list[dict]:
    product_ids, edge_case_ids = _VALUE_POOLS["product_id"]
    timestamps = [datetime.fromisoformat(ts) for ts in _TIMESTAMPS]
    return [
        {
            "entry_id": entry_id,
            "product_id": rng.choice([*product_ids[:12], *edge_case_ids, None]),
            "valid_from": rng.choice(timestamps)
            + timedelta(seconds=rng.randint(-1, 1)),
            column: rng.choice([*_AMOUNTS * 3, *_EDGE_CASE_AMOUNTS, None]),
        }
        for entry_id in rng.sample(range(150), 150)
    ]


def generate_edge_case_tables(seed: int, scale: float = 1) -> dict[str, list[dict]]:
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        name: _generate_rows(name, round(count * scale), rng)
        for name, count in _ROW_COUNTS.items()
    }
    tables["category_translation"] = [
        {"product_category_name": name, "product_category_name_english": f"{name}_en"}
        for name in ("kites", "maps", "unsold", "uncategorized", "")
    ]
    updates = [
        {**row, "exported_at": datetime(2024, 3, rng.randint(9, 11), 2, 30)}
        for row in _generate_rows("orders", round(60 * scale), rng)
    ]
    return {
        **tables,
        "order_updates": updates,
        "stage_files": _generate_stage_files(tables, rng),
        "product_costs": _generate_amount_history("unit_cost", rng),
        "list_prices": _generate_amount_history("list_price", rng),
    }
