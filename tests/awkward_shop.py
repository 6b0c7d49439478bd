"""A small retail dataset with edge cases in every table. All data, including the corrupted text, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa

from tests.support import FEED_FIELDS, LINE_FIELDS, make_line, write_parquet
from tillroll.models.scaling import MODEL_FEATURES
from tillroll.sources.schemas import EXPORT_HEADER

OPENING = datetime(2023, 10, 1)
FEED_OPENING = datetime(2024, 11, 20)
CLOSING = datetime(2025, 1, 10)
RESELLER_ID = "7"

CUSTOMERS = [
    *map(str, range(8, 90)),
    "7.0",
    " 7",
    "7 ",
    "\t",
    'a,"b"',
    "#1",
    "",
    "  ",
    None,
]
STOCK_CODES = [
    *(f"41{number:02}" for number in range(30)),
    "4100a",
    "4100A",
    "SHIP",
    "",
    None,
]
DESCRIPTIONS = [
    *("MUG", "mug", "MUG ", " MUG", "", None),
    *(
        '7" TIN, RED',
        "BOX S\\M\\",
        "CAFÉ",
        "CAFE\u0301",
        "\U0001f381 BAG",
        "\uff21 BAG",
        "LONG " * 900,
    ),
]
COUNTRIES = [*["Home"] * 14, "HOME", "Home ", "Tessaly, Republic of", "Côte", "", None]
QUANTITIES = [
    *["1", "2", "3", "6", "12"] * 9,
    "0.5",
    "6.0",
    " 6 ",
    "+6",
    "60E-1",
    "999",
    "1000",
    "0",
    "-2",
]
PRICES = [
    *["0.5", "1.005", "2.55", "10", "24.75"] * 9,
    "2.550",
    " 2.55",
    "0.001",
    ".5",
    "5.",
    "0",
    "-1",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "1,200",
    "£2",
    "6d",
    "0x1p3",
    "1.2.3",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2/30/2024 9:00",
    "27.03.2024 10:15",
    "45377.4271",
    " 5/1/2024 9:03",
    "yesterday",
]


def _format_timestamp_randomly(ts: datetime, rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(INVALID_TIMESTAMPS)
    month_first = f"{ts.month}/{ts.day}/{ts.year} {ts.hour}:{ts.minute:02}"
    return rng.choice(
        [month_first, month_first, str(ts), f" {ts:%Y-%m-%dT%H:%M} ", f"{ts:%Y-%m-%d}"]
    )


def _sales(
    rng: random.Random, start: datetime, end: datetime, n_invoices: int
) -> list[tuple[datetime, tuple]]:
    """Generate invoice lines paired with their true event times.

    About a third belong to the reseller, February has no sales, and invoice numbers are not unique.
    """
    sales = []
    for _ in range(n_invoices):
        ts = start + timedelta(hours=rng.randrange((end - start).days * 24))
        if ts.month == 2:
            continue
        customer = RESELLER_ID if rng.random() < 1 / 3 else rng.choice(CUSTOMERS)
        prefix = rng.choice([*[""] * 14, "C", "C", "c"])
        invoice = rng.choice([*[f"{prefix}{rng.randrange(900)}"] * 60, "", None])
        country = rng.choice(COUNTRIES)
        for _ in range(rng.randint(1, 7)):
            quantity, price = (
                rng.choice(INVALID_NUMBERS if rng.random() < 0.04 else v)
                for v in (QUANTITIES, PRICES)
            )
            if prefix == "C" and quantity:
                quantity = f"-{quantity}"
            code = rng.choice(STOCK_CODES)
            description = rng.choice(DESCRIPTIONS)
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                line = make_line(
                    customer,
                    invoice,
                    _format_timestamp_randomly(ts, rng),
                    quantity,
                    price,
                    code,
                    description,
                    country,
                )
                sales.append((ts, line))
    return sales


def _history(rng: random.Random) -> list[tuple]:
    return [
        *(line for _, line in _sales(rng, OPENING, FEED_OPENING, 520)),
        *(
            make_line("frequent", f"f{day}", f"2024-11-{day:02}", price="3")
            for day in range(1, 11)
        ),
        make_line("never dated", at=None, price="9000", country="Far"),
        make_line("dated later", at="unknown", price="700"),
        make_line("less than a penny", price="0.004", country="Tiny"),
        make_line(
            "no products",
            at="2023-12-24",
            price="800",
            code=None,
            description="TWO\nLINES",
        ),
        make_line("clocks forward", at="3/31/2024 1:30"),
    ]


def _generate_feed(rng: random.Random, history: list[tuple]) -> list[tuple]:
    delays = [
        timedelta(seconds=value)
        for value in (-0.5, 0, 61.25, 61.25, 3600, 86400, 86400.001, 900000)
    ]
    events = [
        (ts + rng.choice(delays), line)
        for ts, line in _sales(rng, FEED_OPENING, CLOSING, 160)
    ]
    backdated_lines = [
        line for _, line in _sales(rng, datetime(2024, 8, 1), FEED_OPENING, 10)
    ]
    out_of_order_lines = [
        *backdated_lines,
        *rng.sample(history, 40),
        *(line for _, line in rng.sample(events, 30)),
        make_line("dated later", "101", "2024-12-30"),
        make_line("newcomer", "102", "2025-01-02"),
    ]
    events += [
        (FEED_OPENING + timedelta(minutes=rng.randrange(80_000)), line)
        for line in out_of_order_lines
    ]
    rng.shuffle(events)
    return [(3 * i, received_at, *line) for i, (received_at, line) in enumerate(events)]


def _format_csv_record(values: tuple, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_export(rng: random.Random) -> list[tuple]:
    lines = [line for _, line in _sales(rng, OPENING, FEED_OPENING, 200)]
    records = [_format_csv_record(line, csv.QUOTE_MINIMAL) for line in lines]
    unquoted_comma_record = "6,A,MUG, RED,1,2024-01-05,2,9,Home"
    malformed = [
        "",
        "   ",
        EXPORT_HEADER,
        "5,A,CUT SHORT,2",
        ",",
        f"{records[0]},ninth",
        unquoted_comma_record,
    ]
    files = {
        1: [EXPORT_HEADER],
        2: [EXPORT_HEADER, "", "1,A,£5 CAFÉ,1,2024-01-05,2,9,Home", " 2 ,,,,"],
        10: [
            "Invoice,Code,Text,Qty,Date,Price,Customer,Country",
            *records[:300],
            *malformed,
            *records[300:500],
        ],
        11: [
            EXPORT_HEADER,
            *(_format_csv_record(line, csv.QUOTE_ALL) for line in lines[490:]),
        ],
    }
    rows = [
        (file_id, line_no, text.encode("latin-1", "replace"))
        for file_id, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return rng.sample(rows, len(rows))


RULE_FIELDS = [
    ("rule_set_id", pa.int64()),
    ("rule_name", pa.string()),
    ("champion_recency", pa.int32()),
    ("champion_monetary", pa.float64()),
    ("loyal_recency", pa.int32()),
    ("loyal_frequency", pa.int32()),
    ("risk_recency", pa.int32()),
    ("risk_monetary", pa.float64()),
    ("new_frequency", pa.int32()),
]
RULE_SETS = [
    (9, "in force", 30, 500.0, 60, 8, 120, 200.0, 2),
    (2, "generous", 90, 100.5, 200, 3, 60, 50.0, 1),
    (5, "nobody is special", 0, float("inf"), 0, 0, 9999, 0.0, 0),
]
CENTRE_FIELDS = [
    ("centre_id", pa.int64()),
    ("centre_name", pa.string()),
    *((name, pa.float64()) for name in MODEL_FEATURES),
]
CENTRES = [
    (8, "twin of steady", 30.0, 5.0, 700.0, 150.0, 8.0, 12.0, 300.0),
    (3, "steady", 30.0, 5.0, 700.0, 150.0, 8.0, 12.0, 300.0),
    (5, "lapsed", 300.0, 1.0, 100.0, 100.0, 8.0, 3.0, 0.0),
    (1, "unfinished", 100.0, float("nan"), 100.0, 100.0, 8.0, 3.0, float("inf")),
    (6, "nobody", 90000.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 3) -> str:
    rng = random.Random(seed)
    history = _history(rng)
    export_fields = [
        ("file_id", pa.int64()),
        ("line_no", pa.int64()),
        ("raw_bytes", pa.binary()),
    ]
    write_parquet(output_dir / "invoice_lines.parquet", history, LINE_FIELDS)
    write_parquet(
        output_dir / "line_feed.parquet" / "all.parquet",
        _generate_feed(rng, history),
        FEED_FIELDS,
    )
    write_parquet(
        output_dir / "export_lines.parquet", _generate_export(rng), export_fields
    )
    write_parquet(output_dir / "segment_rules.parquet", RULE_SETS, RULE_FIELDS)
    write_parquet(output_dir / "start_centres.parquet", CENTRES, CENTRE_FIELDS)
    return str(output_dir)
