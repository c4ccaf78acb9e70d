"""Generate an adversarial test snapshot. All values are synthetic, and many are deliberately malformed.

The data is skewed: one sale id, product, retailer, location and file each account for over a third of the rows.
Load timestamps are a mix of tied and scattered values, and every field includes parsing edge cases.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from tests.support import HEADER, MONDAY, write_snapshot
from tillhouse.schemas import FIELDS

BLANKS = [None, "", " ", "  ", "\t", "\N{NO-BREAK SPACE}"]
EDGE_CASE_IDS = [
    *BLANKS,
    *"007 +7 -7 -0 7.0 7. S-7 ٧ 1_000 1e3 + 9223372036854775807 9223372036854775808 -9223372036854775808".split(),
    *[" 7 ", "7\n", "\x0b7\x0c", "\x017", "7\x7f", "+ 7", "0" * 60 + "7"],
]
EDGE_CASE_QUANTITIES = [
    *BLANKS,
    *"0 -0 -1 +5 05 5.0 two ５ 2147483647 2147483648 -2147483648 --1".split(),
    " 3",
    "3\n",
]
EDGE_CASE_PRICES = [
    *BLANKS,
    *"0 -5 +5 19.99 19.9USD 19.999 5. .75 . 0.004 0.005 -0.005 1.2e3 1E-2 1e 0e99 1e99 1e-99999 nan inf 10d".split(),
    *"100USD 100usd USD USD100USD 1USD0 1USD0USD USUSDD 9999999999 10000000000 9999999999.995 99999999.995".split(),
    *["100 USD", "USD 100", " 7", "7\n", "100USD\t", "1,250", "0" * 110 + "1"],
]
EDGE_CASE_DATES = [
    *BLANKS,
    *"2024/2/29 2025/02/29 2025-7-1 2025/07/01 2025-07/01 01-07-2025 2025-13-01 2025-00-10 2025 25-07-01".split(),
    *"0000-01-01 0001/1/1 1582-10-10 9999-12-31 2023-12-31 2022-12-31 2026-12-31 2027-01-01 +2025-07-01".split(),
    *["2025-07-01 10:00", " 2025-07-01", "2025-07-01\n", "2025-007-01"],
]
EDGE_CASE_TEXTS = [
    *BLANKS,
    *["NA", "null", "Unknown", 'a "b", c', '"', '12"', "back\\slash"],
    *["É", "e\N{COMBINING ACUTE ACCENT}", "Ａ", "😀" * 51, "x" * 256],
]
LOCATION_VARIANTS = "Berlin berlin Berlim Berli Merlin Merlins Bern Born Köln KÖLN Paris Pariss 😀aris Athens".split()
FILE_NAMES = [
    "big.csv",
    "a b+c%20.csv",
    "_under.csv",
    ".dot",
    "ü=1:[x]*.csv.gz",
    "Z.csv",
    "10",
]
MALFORMED_LINES = [
    "",
    " \t",
    HEADER,
    "TOTAL,3",
    *(prefix + "," * 11 for prefix in ("", ",", '"open', '"a"b', '""""')),
]


def write_adversarial_snapshot(output_dir, seed=7):
    rng = random.Random(seed)
    tables = {
        "inbox_lines": _generate_inbox_lines(rng),
        "feed_rows": _generate_feed_rows(rng),
        "raw_sales": _generate_raw_sales(rng),
        **_generate_warehouse_tables(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return write_snapshot(output_dir, **tables)


def _skewed_choice(rng, values):
    return values[0] if rng.random() < 0.45 else rng.choice(values)


def _fields(rng, edge_case_rate):
    product_id = _skewed_choice(rng, range(1, 80))
    retailer_id = _skewed_choice(rng, range(1, 40))
    field_specs = {
        "saleid": (_skewed_choice(rng, range(5000, 2500, -1)), EDGE_CASE_IDS),
        "productid": (product_id, EDGE_CASE_IDS),
        "productname": (
            f"Item {(product_id + rng.randrange(2)) // 2 if product_id < 40 else product_id}",
            BLANKS,
        ),
        "brand": (rng.choice(["Acme", "Acme", "Lumo"]), EDGE_CASE_TEXTS),
        "category": (f"Shelf {product_id % 4}", EDGE_CASE_TEXTS),
        "retailerid": (
            retailer_id,
            [*BLANKS, "R7", "7.0", f"+{retailer_id}", f" 0{retailer_id}", "99"],
        ),
        "retailername": (
            rng.choice(["Shop", " SHOP"]) + f" {retailer_id // 3}",
            BLANKS[:5],
        ),
        "channel": (rng.choice(["Online", "Offline"]), EDGE_CASE_TEXTS),
        "location": (
            _skewed_choice(rng, LOCATION_VARIANTS),
            [*EDGE_CASE_TEXTS, " Berlin "],
        ),
        "quantity": (rng.randint(1, 9), EDGE_CASE_QUANTITIES),
        "price": (
            rng.choice(["{}", "{}USD"]).format(rng.randint(1, 500)),
            EDGE_CASE_PRICES,
        ),
        "saledate": (
            date(2025, 6, 25) + timedelta(days=rng.randrange(150)),
            EDGE_CASE_DATES,
        ),
    }
    return {
        name: (
            rng.choice(edge_cases)
            if rng.random() < edge_case_rate
            else str(valid_value)
        )
        for name, (valid_value, edge_cases) in field_specs.items()
    }


def _generate_file_rows(rng):
    rows_by_file = {
        name: [_fields(rng, 0.12) for _ in range(150)] for name in FILE_NAMES
    }
    rows_by_file["big.csv"] += [_fields(rng, 0.12) for _ in range(3000)]
    # This file passes validation as is, so it is not cleaned and a single-space id stays distinct from a null id.
    uncleaned_fields = {"location": None, "saledate": "2025/7/1"}
    rows_by_file["valid.csv"] = [
        _fields(rng, 0) | uncleaned_fields | {"saleid": sale_id}
        for sale_id in (" ", None, " ", None, "7")
    ]
    rows_by_file["invalid.csv"] = [_fields(rng, 0) | {"quantity": "0"}]
    return rows_by_file


def _generate_feed_rows(rng):
    return [
        {"source_file": name, "line_no": 2 + 3 * index, **row}
        for name, rows in _generate_file_rows(rng).items()
        for index, row in enumerate(rows)
    ]


def _generate_inbox_lines(rng):
    def format_csv_field(value):
        text = (
            rng.choice(["", "NA", "nan"]) if value is None else value.replace("\n", " ")
        )
        should_quote = "," in text or text.startswith('"') or rng.random() < 0.02
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    lines_by_file = {
        name: [
            HEADER,
            *(
                ",".join(format_csv_field(row[field]) for field in FIELDS)
                for row in rows
            ),
        ]
        for name, rows in _generate_file_rows(rng).items()
    }
    for name in ("big.csv", "valid.csv"):
        lines_by_file[name][3:3] = MALFORMED_LINES
    lines_by_file["no header.csv"] = lines_by_file["Z.csv"][1:20]
    lines_by_file["blank first.csv"] = ["", *lines_by_file["Z.csv"][1:20]]
    lines_by_file["only header.csv"] = [HEADER]
    lines_by_file["odd header.csv"] = [
        "\N{BYTE ORDER MARK}SaleID,Date,,Date,x,x, Price",
        "1,2",
    ]
    return [
        (name, 5 + 2 * index, text)
        for name, lines in lines_by_file.items()
        for index, text in enumerate(lines)
    ]


def _generate_raw_sales(rng):
    start = datetime(2025, 7, 1, tzinfo=UTC)
    batches = [[_fields(rng, 0.1) for _ in range(size)] for size in (2500, *[60] * 20)]
    batches += [
        batches[3][::-1],
        batches[3],
        [*batches[4], batches[4][0]],
        [*batches[4], batches[4][1]],
    ]
    rows = []
    for index, batch in enumerate(batches):
        # Load times fall at midnight, on day and window boundaries, exactly 48 hours apart or off by a microsecond.
        inserted_at = start + timedelta(
            days=2 * (index // 2) + 80 * (index > 10), microseconds=index % 3 == 0
        )
        lineage = {
            "batch_id": None if index == 5 else f"batch {index}",
            "source_file": f"load {index % 9}.csv",
        }
        rows += [row | lineage | {"inserted_at": inserted_at} for row in batch]
    for _ in range(3500):
        manual_insert_metadata = {
            "inserted_at": start
            + timedelta(days=30, seconds=rng.randrange(40 * 86_400))
        }
        rows.append(
            _fields(rng, 0.1)
            | manual_insert_metadata
            | {"source_file": rng.choice([None, "load 1.csv"])}
        )
    positions = rng.sample(range(-100, 10**15), len(rows))
    return [row | {"src_pos": position} for row, position in zip(rows, positions)]


def _generate_warehouse_tables(rng):
    def make_fact_row(sale_id):
        quantity = rng.choice([-1, 0, *range(1, 30)])
        price = (
            Decimal(
                rng.choice(
                    [
                        0,
                        -300,
                        100,
                        300,
                        900,
                        *(rng.randint(1, 90_000) for _ in range(20)),
                    ]
                )
            )
            / 100
        )
        sale_date = date(2023, 11, 20) + timedelta(days=rng.randrange(600))
        product_id = _skewed_choice(rng, range(1, 70))
        retailer_id = _skewed_choice(rng, range(1, 120))
        foreign_keys = (
            product_id,
            retailer_id,
            rng.choice([None, 2, 5, 9]),
            rng.randint(1, 4),
        )
        return (
            sale_id,
            *foreign_keys,
            sale_date,
            quantity,
            price,
            price * quantity,
            MONDAY + timedelta(microseconds=sale_id % 10**9),
        )

    def make_dimension_rows(*rows):
        return [(*row, MONDAY, MONDAY) for row in rows]

    products = [
        (
            n,
            f"Item {n}",
            rng.choice([None, "Acme"]),
            f"Shelf {n % 4}" if n % 7 else None,
        )
        for n in range(-5, 60)
    ]
    return {
        "wh_fact": [
            make_fact_row(sale_id)
            for sale_id in (-(2**63), *range(-2000, 3000), 2**63 - 1)
        ],
        "wh_product": make_dimension_rows(*products),
        "wh_retailer": make_dimension_rows(
            *((n, f"shop {n // 2 if n < 12 else n + 100}") for n in range(1, 30)),
            (50, " "),
        ),
        "wh_location": make_dimension_rows(
            (2, "Berlin"), (5, "Unknown"), (40, "Paris")
        ),
        "wh_channel": make_dimension_rows((1, "Online"), (3, "Offline")),
    }
