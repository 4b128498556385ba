"""Synthetic customers and purchases for demos and load tests of any size.

Every value is derived from a hash of the seed and the row ID, so the output is deterministic across
clusters and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import day_literal, time_literal
from tallylake.operators.ordered import with_window_columns, running_sum
from tallylake.schemas import ACHATS, CLIENTS
from tallylake.sources.formats import CSV

# Countries (spelled as in the source feeds) and products to sample from.
COUNTRIES = (
    "France",
    "Germany",
    "Spain",
    "Italy",
    "Belgium",
    "Netherland",
    "Switzerland",
    "UK",
    "Canada",
)
PRODUCTS = (
    "Laptop",
    "Phone",
    "Tablet",
    "Headphones",
    "Monitor",
    "Keyboard",
    "Mouse",
    "Webcam",
    "Speaker",
    "Charger",
)

# Syllables concatenated to build synthetic names.
_SYLLABLES = (
    "ba",
    "cel",
    "do",
    "fen",
    "gi",
    "lor",
    "ma",
    "nel",
    "ri",
    "sol",
    "ta",
    "vin",
)

SIGN_UP_DAYS = 3 * 365
PURCHASE_DAYS = 365
LOWEST_CENTS, HIGHEST_CENTS = 10_00, 500_00


def generate_clients(
    spark: SparkSession, num_clients: int, as_of: datetime, seed: int = 42
) -> DataFrame:
    """Generate customers 1 to `num_clients`, with sign-ups in the three years before `as_of`."""
    sampler = _UniformSampler(seed, "id_client")

    def generate_word(field: str, num_syllables: int) -> Column:
        return F.concat(
            *[sampler.one_of(f"{field} {i}", _SYLLABLES) for i in range(num_syllables)]
        )

    first_name = generate_word("first name", 2)
    last_name = generate_word("last name", 3)
    signup_date = F.date_sub(
        day_literal(as_of.date()), 1 + sampler.below("sign-up", SIGN_UP_DAYS)
    )
    return (
        spark.range(1, num_clients + 1)
        .toDF("id_client")
        .withColumns(
            {
                "nom": F.initcap(F.concat_ws(" ", first_name, last_name)),
                "email": F.concat(
                    F.concat_ws(".", first_name, last_name), F.lit("@example.com")
                ),
                "date_inscription": signup_date,
                "pays": sampler.one_of("country", COUNTRIES),
            }
        )
    )


def generate_achats(
    clients: DataFrame, avg_purchases: int, as_of: datetime, seed: int = 42
) -> DataFrame:
    """Generate 1 to `2 * avg_purchases` purchases per customer in the year before `as_of`.

    Purchase IDs are consecutive from 1, ordered by customer ID. Customer IDs must be unique.
    """
    purchase_count = (
        _UniformSampler(seed, "id_client").below("purchases", 2 * avg_purchases) + 1
    )
    cumulative_counts = with_window_columns(
        clients.select("id_client"), [], ["id_client"], last=running_sum(purchase_count)
    )
    purchase_ids = F.sequence(F.col("last") - purchase_count + 1, F.col("last"))
    sampler = _UniformSampler(seed, "id_achat")
    age = F.make_dt_interval(secs=sampler.below("time", PURCHASE_DAYS * 24 * 60 * 60))
    cents = LOWEST_CENTS + sampler.below("amount", HIGHEST_CENTS - LOWEST_CENTS + 1)
    return cumulative_counts.select(
        F.explode(purchase_ids).alias("id_achat"), "id_client"
    ).withColumns(
        {
            "date_achat": time_literal(as_of.replace(microsecond=0)) - age,
            "montant": cents / 100,
            "produit": sampler.one_of("product", PRODUCTS),
        }
    )


def generate_sources(
    spark: SparkSession,
    source_dir: str,
    num_clients: int,
    avg_purchases: int,
    as_of: datetime,
    seed: int = 42,
) -> None:
    """Write both feeds as new CSV directories under `source_dir`, ready for `run_bronze`."""
    clients = generate_clients(spark, num_clients, as_of, seed)
    feeds = {
        CLIENTS: clients,
        ACHATS: generate_achats(clients, avg_purchases, as_of, seed),
    }
    for name, df in feeds.items():
        df.write.options(**CSV.options).csv(f"{source_dir}/{name}")


class _UniformSampler:
    """Deterministic uniform sampler that yields an independent value per row ID and field."""

    def __init__(self, seed: int, id_column: str) -> None:
        self._row = (F.lit(seed), F.col(id_column))

    def below(self, field: str, upper_bound: int) -> Column:
        return F.pmod(F.xxhash64(*self._row, F.lit(field)), F.lit(upper_bound)).cast(
            "int"
        )

    def one_of(self, field: str, choices: Sequence[str]) -> Column:
        return F.get(F.lit(list(choices)), self.below(field, len(choices)))
