"""Row-by-row Python reference for the parsing and cleaning rules, used to verify the Spark code."""

from __future__ import annotations

import csv
import io
import math
import re
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from tallylake.functions.text import MISSING_TOKENS
from tests.support import read_input_rows


def present(text):
    return None if text in MISSING_TOKENS else text


def number(text):
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)"
    is_numeric = text and re.fullmatch(pattern, text.strip(), re.ASCII | re.IGNORECASE)
    return float(text.strip()) if is_numeric else None


def identifier(text):
    if number(text) is None or abs(number(text)) > 1e19:
        return None
    value = Decimal(text.strip())
    return int(value) if value == int(value) and -(2**63) <= value < 2**63 else None


def time(text):
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)?"
    if not (text and re.fullmatch(pattern, text.strip(), re.ASCII)):
        return None
    try:
        return datetime.fromisoformat(text.strip())
    except ValueError:
        return None


def quantile(values, fraction):
    sorted_values = sorted(values)
    rank = fraction * (len(values) - 1)
    low = sorted_values[math.floor(rank)]
    high = sorted_values[math.ceil(rank)]
    return low if low == high else low * (math.ceil(rank) - rank) + high * (rank % 1)


def compute_outlier_fences(amounts):
    q1 = quantile(amounts, 0.25)
    q3 = quantile(amounts, 0.75)
    if q3 == math.inf:
        return -math.inf, math.inf
    return round(q1 - 3 * (q3 - q1), 6), round(q3 + 3 * (q3 - q1), 6)


def country_by_client(records):
    """Map each customer ID to its normalized country. Records must be in arrival order."""

    def signup_nulls_last_key(record):
        signup_time = time(record["date_inscription"])
        return signup_time is None, signup_time or datetime.min

    countries = {}
    for record in sorted(records, key=signup_nulls_last_key):
        country = present((record["pays"] or "").strip())
        country = {"UK": "United Kingdom", "Netherland": "Netherlands"}.get(
            country, country
        )
        countries[identifier(record["id_client"])] = country
    countries.pop(None, None)
    return countries


def cleaned_purchases(records):
    """Return `(id_achat, id_client, date_achat, montant)` for each valid, deduplicated purchase.

    Records must be in arrival order.
    """
    parsed_rows = [
        (
            identifier(r["id_achat"]),
            identifier(r["id_client"]),
            time(r["date_achat"]),
            number(r["montant"]),
        )
        for r in records
    ]
    valid_rows = [row for row in parsed_rows if None not in row and row[3] >= 0]
    low, high = (
        compute_outlier_fences([row[3] for row in valid_rows]) if valid_rows else (0, 0)
    )
    inliers = [
        row for row in valid_rows if low <= row[3] <= high and math.isfinite(row[3])
    ]
    return list(
        {row[0]: row for row in sorted(inliers, key=lambda row: row[2])}.values()
    )


def get_retained_record_files(table_name, records):
    """Return the source file of each record retained after cleaning.

    `records` holds `(file, record)` pairs in arrival order.
    """
    if table_name == "achats":
        retained = set(cleaned_purchases([record for _, record in records]))
        cleaned_per_record = [
            (cleaned_purchases([record]), file) for file, record in records
        ]
        return {
            rows[0]: file
            for rows, file in cleaned_per_record
            if retained.intersection(rows)
        }.values()
    if table_name == "clients":
        sorted_records = sorted(
            records, key=lambda r: time(r[1]["date_inscription"]) or datetime.max
        )
        file_by_key = {
            identifier(record["id_client"]): file for file, record in sorted_records
        }
    else:
        non_null_cells = [
            ({cell for cell in r.items() if present(cell[1])}, file)
            for file, r in records
        ]
        file_by_key = {
            frozenset(cells) or None: file for cells, file in reversed(non_null_cells)
        }
    return [file for key, file in file_by_key.items() if key is not None]


@dataclass
class Upload:
    """An uploaded file parsed with Python's `csv` module."""

    file_id: int
    name: str
    uploaded_at: datetime
    text: str

    def __post_init__(self):
        lines = io.StringIO(self.text.removeprefix("\ufeff"), newline="")
        self.header, *rows = [row for row in csv.reader(lines) if row] or [[]]
        num_columns = len(self.header)
        self.malformed = [
            row_number
            for row_number, row in enumerate(rows, 1)
            if len(row) > num_columns
        ]
        self.records = {
            row_number: dict(
                zip(
                    self.header, [field or None for field in row] + [None] * num_columns
                )
            )
            for row_number, row in enumerate(rows, 1)
            if len(row) <= num_columns
        }
        name = self.name.lower()
        self.feed = (
            "clients" if "client" in name else "achats" if "achat" in name else "other"
        )

    def has(self, columns):
        return set(columns) <= set(self.header)

    def column(self, name):
        return [present(record[name]) for record in self.records.values()]

    def distinct_records(self):
        """Map each distinct, non-empty record to the row number of its first occurrence."""
        first_row_numbers = {}
        for row_number, record in self.records.items():
            first_row_numbers.setdefault(
                tuple(map(present, record.values())), row_number
            )
        return {
            fields: row_number
            for fields, row_number in first_row_numbers.items()
            if any(fields)
        }


def uploads(data_dir):
    return [Upload(*row) for row in sorted(read_input_rows(data_dir, "source_files"))]


def get_latest_uploads(data_dir):
    latest_by_name = {
        u.name: u for u in sorted(uploads(data_dir), key=lambda u: u.uploaded_at)
    }
    return sorted(latest_by_name.values(), key=lambda u: u.file_id)
