"""Input tables in which nearly every row is an edge case.

All data, including the malformed values, is synthetic.
"""

import csv
import datetime
import io
import random

import pyarrow.parquet as pq

from tests.rows import (
    make_arrow_table,
    make_correction,
    make_message,
    make_raw_row,
    make_sale,
    make_void_correction,
)
from tillbook.schema import FIELDS
from tillbook.sources.exports import STANDARD_HEADERS
from tillbook.sources.inputs import INPUT_SCHEMAS, input_path

OUTLETS = [
    *[("BR000002", "Vélmorra")] * 8,
    ("BR000002", "Vélmorra"),
    ("br000002", "VELMORRA"),
    ("B3", "Vélmorra "),
    ("B3", 'The "Old", Port'),
    ("B4", "Two\nLines\r\n"),
    ("B5", "\U0001f3ec" * 50),
    ("B5", "Ａ"),
    ("B6" * 11, "Søby"),
    ("B7", "Soby"),
    ("#8", "back\\slash"),
    ("", ""),
    ("B9", None),
    (None, "Nameless"),
    (None, None),
]
CATEGORIES = ["Tea"] * 4 + [
    "tea",
    " Tea",
    "Toys, games and puzzles",
    '32" screens',
    "NA",
    None,
]
PAYMENTS = ["Cash"] * 3 + ["Cash ", "cash", "Gift voucher", None]
TIMES = ["9:5:7", "11:59:59", "12:00:00", "16:59:59", "17:00:00", "23:59:59", "0:0:0"]
INVALID_TIMES = [
    "24:00:00",
    "12:60:00",
    "10:00",
    "10:00:00\n",
    " 9:00:00",
    "closed",
    "",
    None,
]

RAW_EDGE_CASES = {
    "unit_price": [
        "$7$",
        " .5 ",
        "-$2.",
        "7.500",
        "$1,249.00",
        "$3.999",
        "1e2",
        "$",
        "NaN",
        None,
    ],
    "quantity": ["+2", "0", "-1", "0.25", "0.125", "two", " ", "\t1", "", "N/A", None],
    "sale_date": [
        "5/1/23",
        "31/12/68",
        "1/1/69",
        "29/02/24",
        "29/02/23",
        "1/1/2023",
        "NA",
        None,
    ],
    "sale_time": TIMES + INVALID_TIMES,
    "rating": ["10", "5.90", "6.0", "7.25", "1000", "$5", "nan", None],
    "profit_margin": ["-0.5", "0", "0.333", "100", "NULL", None],
}


def build():
    """Generate deterministic rows for each input table."""
    rng = random.Random(7)
    known_headers = {field: field for field in FIELDS} | STANDARD_HEADERS
    return {
        "sales_ledger": _with_duplicates(rng, [_random_sale(rng) for _ in range(1500)])
        + _edge_case_sales(),
        "pos_export": _with_duplicates(rng, [_random_raw_row(rng) for _ in range(900)]),
        "export_lines": [
            line for file_id in range(40) for line in _random_file_lines(rng, file_id)
        ],
        "header_names": [
            {"header_name": header, "field_name": field}
            for header, field in (known_headers | {"Price, each": "unit_price"}).items()
        ],
        "till_feed": _with_duplicates(
            rng, [_random_message(rng, n) for n in range(700)]
        ),
        "ledger_corrections": _with_duplicates(
            rng, [_random_correction(rng, n) for n in range(300)]
        ),
        "stock_counts": _with_duplicates(
            rng, [_random_stock_count(rng, n) for n in range(250)]
        ),
    }


def write(data_dir, tables):
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, table_schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            input_path(data_dir, name),
        )
    return str(data_dir)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 25
    rng.shuffle(rows)
    return rows


def _random_identifiers(rng):
    branch, city = rng.choice(OUTLETS)
    return {
        "invoice_id": rng.choice([None, 7, *(rng.randrange(3000) for _ in range(8))]),
        "branch": branch,
        "city": city,
        "category": rng.choice(CATEGORIES),
        "payment_method": rng.choice(PAYMENTS),
    }


def _random_date(rng, months):
    year, month = rng.choice(months)
    return datetime.date(year, month, rng.randint(1, 28))


def _random_sale(rng):
    months = [
        (2020, 12),
        (2021, 11),
        (2021, 12),
        (2022, 1),
        (2022, 11),
        (2022, 12),
        (2023, 1),
    ]
    return make_sale(
        **_random_identifiers(rng),
        unit_price=rng.choice(["0", "0.01", "1.05", "3.49", "19.99", "-2", "999.95"]),
        quantity=rng.choice([1, 1, 1, 2, 3, "0.5", "0.33", 0, -1, 96]),
        sale_date=_random_date(rng, months) if rng.random() < 0.95 else None,
        sale_time=rng.choice(TIMES * 4 + INVALID_TIMES),
        rating=rng.choice([1, "5.9", 6, "7.9", 8, 10, None]),
        profit_margin=rng.choice(["0.25", "0.33", "-0.1", 0, None]),
    )


def _edge_case_sales():
    tied_sales = [
        make_sale(invoice_id=None, branch=branch, city="Twins")
        for branch in ("T1", "T2")
    ]
    unrated_sale = make_sale(
        invoice_id=-1, branch="Q", category="Free", unit_price=0, rating=None
    )
    null_margin_sale = make_sale(
        invoice_id=-2, branch="F", city="Twins", category="Flat", profit_margin=None
    )
    return tied_sales + [unrated_sale] * 30 + [null_margin_sale] * 30


def _random_raw_row(rng, oddness=0.12):
    edge_case_fields = {
        field: rng.choice(values)
        for field, values in RAW_EDGE_CASES.items()
        if rng.random() < oddness
    }
    valid_fields = {
        "unit_price": f"${rng.choice(['3.49', '19.99', '1200.00'])}",
        "sale_date": f"{_random_date(rng, [(2022, 12), (2023, 1), (2023, 2)]):%d/%m/%y}",
        "rating": rng.choice(["3", "5.5", "9"]),
    }
    return make_raw_row(**_random_identifiers(rng)) | valid_fields | edge_case_fields


def _random_message(rng, message_id):
    half_hours = rng.randrange(120)
    sold_at = datetime.datetime(2026, 2, 2) + datetime.timedelta(
        minutes=30 * half_hours, seconds=rng.choice([0, 0, 1])
    )
    delay = rng.choice(
        [0, 0.25, 40, 40, 40, 7200, 86_400, 86_400.000001, -0.000001, 300_000]
    )
    fields = _random_raw_row(rng, oddness=0.05)
    if rng.random() < 0.9:
        del fields["sale_date"], fields["sale_time"]
    if rng.random() < 0.02:
        fields["category"] = "Never sold"
    return make_message(message_id, sold_at.isoformat(), delay, **fields)


def _random_correction(rng, correction_id):
    invoice_id = rng.choice([7, *range(0, 3300, 25)])
    day = rng.randint(1, 3)
    if rng.random() < 0.25:
        return make_void_correction(correction_id, invoice_id, day)
    fields = {
        field: value
        for field, value in _random_sale(rng).items()
        if field != "invoice_id"
    }
    if rng.random() < 0.1:
        fields[rng.choice(["unit_price", "quantity"])] = None
    return make_correction(correction_id, invoice_id, day, **fields)


def _random_stock_count(rng, count_id):
    return _random_identifiers(rng) | {
        "count_id": count_id,
        "counted_on": _random_date(rng, [(2022, 12), (2023, 1)]),
        "on_hand": rng.choice([None, 0, "-1", "2.5", 40, 500]),
        "on_order": rng.choice([None, 0, 12]),
        "lead_days": rng.choice([None, -1, 7]),
        "case_units": rng.choice([None, 0, -2, 1, 6, 24]),
    }


def _random_file_lines(rng, file_id):
    columns = [(field, field) for field in FIELDS if rng.random() < 0.96]
    columns += rng.sample(
        [("note", "note"), ("Price, each", "quantity"), ("City", "branch")], 2
    )
    rng.shuffle(columns)
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])

    def format_line(values):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ").replace("\r", " ")

    header = format_line(name for name, _ in columns)
    lines = [rng.choice(["", "﻿"]) + header]
    for _ in range(rng.choice([0, 3, 8, 20])):
        row = _random_raw_row(rng, oddness=0.02) | {
            "note": 'say "hi", ' * rng.choice([1, 2000])
        }
        values = [row[field] for _, field in columns]
        malformed_lines = [
            "",
            "",
            format_line(values[:6]),
            format_line(values[:9]),
            format_line([*values, ""]),
            header,
        ]
        lines.append(
            rng.choice(malformed_lines) if rng.random() < 0.08 else format_line(values)
        )
    first_line_no = 2 if file_id == 0 else 1
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, first_line_no)
    ]
