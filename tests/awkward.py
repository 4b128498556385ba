"""A small dataset where nearly every row is an edge case and one hot key has a third of the rows.

All data is synthetic, including the email addresses and the deliberately malformed CSV and JSON
strings.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import date, timedelta

from tallylake.schemas import ACHAT_COLUMNS, CLIENT_COLUMNS, INPUT_SCHEMAS
from tests.support import at

MAX_ID = 2**63 - 1

ID_TEXTS = [
    "12.0",
    "0012",
    "+12",
    "1.2e1",
    " 7\u00a0",
    "-3",
    "12.5",
    "TMP-12",
    "",
    "NA",
    None,
]
ID_TEXTS += [str(MAX_ID), f"{MAX_ID - 1}.0", str(MAX_ID + 1), "١٢", "inf", "1_0"]
TIME_TEXTS = [
    "2025-03-09 02:30:00",
    "2025-03-09T02:30",
    "2025-01-31",
    " 2025-02-01 10:00:00.25\t",
]
BAD_TIME_TEXTS = [
    "2025-02-30",
    "31/01/2025",
    "01/02/2025 10:11:12",
    "30/02/2025",
    "2025",
    None,
]
BAD_TIME_TEXTS += [
    "2025-01-01 24:00",
    "2025-01-01T10:00:00Z",
    "0000-01-01",
    "nan",
    "2025-1-2",
]
AMOUNT_TEXTS = [
    "0",
    "-0.0",
    "-5",
    "1.5e+02",
    ".5",
    "7.",
    "inf",
    "-Infinity",
    "NAN",
    "99999",
    None,
]
AMOUNT_TEXTS += [
    "12,50",
    "12.50 €",
    "-3,5 EUR",
    "12.50d",
    "1,234.5",
    "0x10",
    "null",
    "\u200340",
]
PRODUCTS = [
    "Mouse",
    "mouse",
    "Mouse ",
    "Écran",
    "～",
    "😀",
    "",
    " ",
    "NA",
    None,
    'a,"b"\\\n',
]
NAMES = [
    "Ana Roy",
    "ana roy ",
    "Ana Ro",
    "Anna Roy",
    "Ana Röy",
    "Ana 😀oy",
    "a",
    "b",
    "",
    None,
]
NAMES += [
    " NA ",
    'Roy, "Ana"\n\\',
    "x" * 99,
    "x" * 50 + "y" + "x" * 49,
    "y" + "x" * 97 + "y",
]
EMAILS = [
    "NONE",
    "NA",
    "aucun",
    "",
    None,
    " Shared@Example.test\x1c",
    "shared@example.test",
]
COUNTRIES = [
    "France",
    "France",
    " France",
    "UK",
    "uk",
    " Netherland ",
    "Élorie",
    "",
    "N/A",
    None,
]
TIMES = [
    "2022-02-03",
    "2024-03-10 02:30",
    "2024-11-03 01:30:00.000001",
    "2024-12-30 23:59:59",
]
TIMES += [
    "2025-01-01",
    "2024-09-30 23:45",
    "2024-10-01",
    "2024-06-30 12:00",
    "2024-07-15",
]
DELAYS = [
    timedelta(seconds=s) for s in (-5, 0.5, 3600, 86400, 86400.000001, 200 * 86400)
]
TIMESTAMPS = [
    None,
    at("2024-03-10 02:30:00.25"),
    at("2024-06-01"),
    at("2027-01-01 00:00:00.999999"),
]

PAYLOADS = [
    None,
    "",
    "null",
    "12",
    '"text"',
    "<html></html>",
    "[]",
    "{}",
    ' \n[ {"id_achat": "12.0", "montant": "1e2", "pays": " x "}, 3, null, [{"id_achat": 1}] ]\t',
    '[{"id_achat": 9007199254740993.0, "id_client": 1.5, "produit": "\\u00e9 \\"id_achat\\": 1"}]',
    '[{"id_achat": 1}, {"id_achat": 2',
    '[{"id_achat": 1}] and more',
    '[{"id_achat": 1}], [2]',
    "[{'id_achat': 1}]",
    '{"data": [{"id_achat": 1}], "api_time": "2024-06-01"',
    '{"data": [{"id_achat": 1}]}}',
    '{"data": [{"id_achat": 1} {"id_achat": 2}], "api_time": "2024-06-01"}',
    '{"data": {"id_achat": 1}, "latest_written_at": "2024-05-30", "api_time": "2024-06-01"}',
    '{"data": "[1]", "latest_written_at": 5, "api_time": null}',
    '{"id_achat": 1}',
    '{"api_time": "2024-03-11T02:30:00.5", "latest_written_at": " 2024-03-10 02:30", "data":'
    ' [{"id_achat": 5, "date_achat": "hier", "extra": {"pays": "x"}}, {"id_achat": 5}]}',
]

DOCUMENTS = {
    "fact_purchases": [
        '{"id_achat": 1, "id_client": 2.0, "date_achat": "2021-01-01T10:00:00", "montant": 1.5}',
        '{"montant": "2,5", "id_achat": "1.0", "produit": " \\u00c9 ", "canal": "web"}',
        '{\n "id_achat": 9007199254740993.0,\r\n "pays": null\n}',
        '{"id_achat": 9007199254740992}',
        '{"id_achat": null}',
        '[{"id_achat": 1}]',
        '{"id_achat": 1',
        '{"id_achat": 1} x',
    ],
    "kpis": [
        '{"total_revenue": "1234.5", "total_transactions": 7.9, "avg_order_value": "inf"}'
    ],
    "agg_monthly": [
        json.dumps({"year_month": month, "revenue": revenue})
        for month in (
            "2021-01",
            "2021-12",
            "2021-13",
            "2021-1",
            " 2021-02",
            "2021-03-01",
            None,
        )
        for revenue in (1.5, "oops")
    ],
    "unknown": ["{}"],
}


def generate_edge_case_tables(seed=0):
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "raw_achats": _generate_deliveries(
            rng, [_generate_raw_achat(rng) for _ in range(500)]
        ),
        "raw_clients": _generate_deliveries(
            rng, [_generate_raw_client(rng) for _ in range(200)]
        ),
        "lake_achats": _generate_lake_achats(rng),
        "lake_clients": _generate_lake_clients(rng),
        "source_files": _generate_uploads(rng),
        "served_clients": [
            (
                key,
                *_generate_client_values(rng),
                rng.choice([None, " kept "]),
                rng.choice(TIMESTAMPS),
            )
            for key in range(20, 60)
        ],
        "served_docs": _assign_random_ids(
            rng,
            [
                (name, text, rng.choice(TIMESTAMPS))
                for name, texts in DOCUMENTS.items()
                for text in texts * 3
            ],
        ),
        "api_responses": _assign_random_ids(
            rng,
            [
                (endpoint, status, at(rng.choice(TIMES)), payload)
                for payload in PAYLOADS
                for endpoint in ("fact_purchase", "kpis")
                for status in (200, 500, None)
            ],
        ),
        "dashboard_filters": _generate_selections(rng),
    }


def generate_null_tables():
    """Generate the edge-case tables with every nullable column set to null."""
    required = {
        "seq",
        "delivered_on",
        "loaded_at",
        "_id",
        "filter_id",
        "endpoint",
        "received_at",
    }
    required |= {"file_id", "object_name", "uploaded_at", "csv_text", "response_id"}
    required |= {"doc_id", "collection_name", "doc_json"}
    null_tables = {}
    for name, rows in generate_edge_case_tables().items():
        required_mask = [
            column.split()[0] in required for column in INPUT_SCHEMAS[name].split(", ")
        ]
        null_tables[name] = [
            [v if is_required else None for v, is_required in zip(row, required_mask)]
            for row in rows
        ]
    return null_tables


def _maybe_edge_case(rng, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.2 else default


def _generate_skewed_id(rng, max_id):
    return 1 if rng.random() < 1 / 3 else rng.randint(2, max_id)


def _assign_random_ids(rng, rows):
    return [
        (key, *row) for key, row in zip(rng.sample(range(-50, 5000), len(rows)), rows)
    ]


def _generate_raw_achat(rng):
    return (
        _maybe_edge_case(rng, str(_generate_skewed_id(rng, 150)), ID_TEXTS),
        _maybe_edge_case(rng, str(_generate_skewed_id(rng, 50)), ID_TEXTS),
        _maybe_edge_case(rng, rng.choice(TIME_TEXTS), BAD_TIME_TEXTS),
        _maybe_edge_case(rng, f"{rng.uniform(10, 60):.2f}", AMOUNT_TEXTS),
        rng.choice(PRODUCTS),
    )


def _generate_raw_client(rng):
    return (
        _maybe_edge_case(rng, str(_generate_skewed_id(rng, 45)), ID_TEXTS),
        rng.choice(NAMES),
        rng.choice(EMAILS),
        _maybe_edge_case(rng, rng.choice(TIME_TEXTS), [*BAD_TIME_TEXTS, "0001-01-01"]),
        rng.choice(COUNTRIES),
    )


def _generate_deliveries(rng, records):
    records = [*records, *records[:20], (None,) * 5, (None,) * 5]
    return _assign_random_ids(
        rng, [(*record, date(2025, 1, rng.randint(1, 4))) for record in records]
    )


def _generate_lake_achats(rng):
    rows = []
    for _ in range(600):
        purchased_at = at(rng.choice(TIMES)) + timedelta(
            minutes=rng.choice([0, 0, 30, 60, 91, 1500])
        )
        edge_case_amounts = [
            None,
            math.nan,
            math.inf,
            -math.inf,
            0.0,
            -12.5,
            1e7,
            0.125,
        ]
        rows.append(
            (
                _maybe_edge_case(rng, _generate_skewed_id(rng, 400), [None, MAX_ID]),
                _maybe_edge_case(rng, _generate_skewed_id(rng, 50), [None, -3]),
                _maybe_edge_case(rng, purchased_at, [None, purchased_at]),
                _maybe_edge_case(rng, rng.randint(40, 240) / 4, edge_case_amounts),
                rng.choice(PRODUCTS),
                purchased_at + rng.choice(DELAYS),
            )
        )
    return [*rows, *rows[:40], *[rows[41]] * 60]


def _generate_client_values(rng):
    email = _maybe_edge_case(rng, f"box{rng.randint(1, 400)}@example.test", EMAILS)
    signed_up_at = _maybe_edge_case(rng, at(rng.choice(TIMES)), [None])
    return (
        rng.choice(NAMES),
        email,
        rng.choice(COUNTRIES[:3] * 3 + COUNTRIES),
        signed_up_at,
    )


def _generate_lake_clients(rng):
    rows = []
    for _ in range(120):
        key = _maybe_edge_case(rng, _generate_skewed_id(rng, 45), [None, -3, 46, 47])
        name, email, country, signed_up_at = _generate_client_values(rng)
        for _ in range(rng.randint(1, 2)):
            loaded_at = at(rng.choice(TIMES)) - timedelta(hours=rng.randint(0, 3))
            rows.append((key, name, email, signed_up_at, country, loaded_at))
    return _assign_random_ids(rng, rows)


def _generate_selections(rng):
    dates = [
        None,
        None,
        date(2024, 3, 10),
        date(2024, 12, 30),
        date(1, 1, 1),
        date(9999, 12, 31),
    ]

    def sample_values(values):
        return rng.choice(
            [None, [], [None], ["unknown"], *[rng.choices(values, k=5)] * 3]
        )

    keys = [*rng.sample(range(-70, 140), 80), MAX_ID, -MAX_ID - 1]
    return [
        (
            key,
            rng.choice(dates),
            rng.choice(dates),
            sample_values(COUNTRIES),
            sample_values(PRODUCTS),
        )
        for key in keys
    ]


def _generate_csv_text(rng, columns, records):
    header = rng.sample(columns, len(columns) - (rng.random() < 0.25))
    header += rng.choice([[], [], ["canal"], ['a, "b"\nc', "updated_by"]])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerow(header)
    for record in records + records[:2]:
        fields = [
            dict(zip(columns, record)).get(name, rng.choice(PRODUCTS))
            for name in header
        ]
        corrupt_variants = [[], fields[:2], [*fields, ""], [None] * len(header)]
        writer.writerow(_maybe_edge_case(rng, fields, corrupt_variants))
    text = rng.choice(["", "\ufeff", "\n\r\n"]) + buffer.getvalue()
    return rng.choice([text, text.rstrip("\r\n")])


def _generate_uploads(rng):
    files = [
        ("achats.csv", ""),
        ("clients/empty.csv", "\ufeff\n"),
        ("nothing.csv", "\r\n"),
        ("header/achats.csv", ",".join(ACHAT_COLUMNS)),
        ("one.csv", 'only\n \n""\nNA\nx\nx\na,b\n"a\r\nb"'),
        (
            "types.csv",
            "i,gap,f,yes,text,void\n1,2,1.0,TRUE, true,\n -2 ,NA,inf,false,x,\n",
        ),
        ("big.csv", f"n,flag\n{MAX_ID + 1},\n1,False\n"),
        (
            "keys.csv",
            "prepaid,Update,AMOUNT,note\nyes,2025-01-01,1e999, a \n4.0,me,-,NA\n",
        ),
        ("two_keys.csv", "_id,id_a,count\n1,x,2\nx,1,3\n"),
        ("all_malformed.csv", "a,b\n1,2,3\n"),
    ]
    for i in range(14):
        num_records = 200 if i == 0 else rng.randint(0, 25)
        achats = _generate_csv_text(
            rng, ACHAT_COLUMNS, [_generate_raw_achat(rng) for _ in range(num_records)]
        )
        clients = _generate_csv_text(
            rng, CLIENT_COLUMNS, [_generate_raw_client(rng) for _ in range(num_records)]
        )
        files.append(
            (f"lot{i % 11}/{rng.choice(['achats.csv', 'ACHATS.csv'])}", achats)
        )
        files.append((f"lot{i % 11}/Achats_Clients.csv", clients))
    return _assign_random_ids(
        rng, [(name, rng.choice(TIMESTAMPS[1:]), text) for name, text in files]
    )
