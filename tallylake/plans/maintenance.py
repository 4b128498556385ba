"""Table maintenance: file compaction and cleanup of unreferenced data."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from tallylake.sources.lake import Lake

log = logging.getLogger(__name__)


def maintain(lake: Lake, table_names: Iterable[str]) -> list[str]:
    """Compact the tables, each given as `<layer>/<name>`, and delete files superseded by this run.

    Returns the unreferenced paths left by earlier runs. These may still have active readers, so
    deleting them is left to a retention job.
    """
    unreferenced_paths = []
    for name in table_names:
        table = lake.table(*name.split("/", 1))
        table.compact()
        table.free_replaced()
        unreferenced_paths += table.unused_paths()
        log.info("Compacted %s", table.location)
    return unreferenced_paths
