"""End-to-end pipeline refresh. Each layer reads the persisted output of the previous layer."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tallylake.plans.bronze import load_uploads, run_bronze
from tallylake.plans.gold import run_gold_steps
from tallylake.plans.publish import REPLACE, publish
from tallylake.plans.silver import run_silver
from tallylake.sources.lake import BRONZE, Lake, write_tables
from tallylake.sources.uploads import OTHER_FEED, get_latest_uploads, infer_feed

log = logging.getLogger(__name__)

Feeds = str | Mapping[str, DataFrame]


def refresh(
    feeds: Feeds,
    lake: Lake,
    written_at: datetime | None = None,
    run_id: str | None = None,
    keyless: str = REPLACE,
    fact_by_day: bool = False,
) -> None:
    """Process both feeds through the bronze, silver, gold and serving layers.

    `feeds` is a directory of CSV sources or a mapping of the raw `clients` and `achats` tables.
    Calling again with the same `run_id` resumes that run: completed tables are reused, incomplete
    ones are rebuilt, and no collection is published twice. With `fact_by_day`, purchases are
    partitioned by day in the gold and serving layers.
    """
    run_id = run_id or uuid.uuid4().hex
    log.info("Starting run %s in %s", run_id, lake.root)
    for step in run_refresh_steps(
        feeds, lake, run_id, written_at, keyless, fact_by_day
    ):
        log.info("Run %s has finished %s", run_id, step)


def run_refresh_steps(
    feeds: Feeds,
    lake: Lake,
    run_id: str,
    written_at: datetime | None = None,
    keyless: str = REPLACE,
    fact_by_day: bool = False,
) -> Iterator[str]:
    """Run each `refresh` step and yield its name, so callers can stop between steps."""
    lake = lake.once("refresh", run_id)
    if isinstance(feeds, str):
        tables = run_bronze(feeds, lake)
    else:
        tables = list(write_tables(feeds, lake, BRONZE))
    yield "bronze"
    run_silver(lake, tables)
    yield "silver"
    yield from run_gold_steps(lake, fact_by_day=fact_by_day)
    publish(lake, now=written_at, keyless=keyless)
    yield "serving"


def rebuild_from_uploads(uploads: DataFrame, lake: Lake) -> None:
    """Rebuild bronze, silver and gold from the latest upload of each customer or purchase file.

    Other files are skipped with a warning; use `tallylake.plans.folders.ingest_folder` to load
    them into silver.
    """
    if skipped_count := uploads.filter(infer_feed() == OTHER_FEED).count():
        log.warning(
            "%d uploads hold neither customers nor purchases, and are left out",
            skipped_count,
        )
    load_uploads(get_latest_uploads(uploads), lake)
    run_silver(lake)
    for step in run_gold_steps(lake):
        log.info("Finished %s in %s", step, lake.root)
