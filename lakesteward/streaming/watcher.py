"""Poll a lake's incoming zone to record uploads between the daily runs.

Spark's file stream source can't do this: it skips empty files, names that start with `_` or `.` and files
overwritten under the same name. The watcher diffs each listing against the previously stored one instead.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime
from threading import Event

from lakesteward import schemas
from lakesteward.config import DEFAULTS, Settings
from lakesteward.operators.ingestion import filter_reports
from lakesteward.plans.ingestion import register_files
from lakesteward.sources.lake import Lake
from lakesteward.sources.scratch import materialize, scratch_scope
from lakesteward.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SEEN_TABLE = "watched_files"

_FILE_VERSION_COLUMNS = ["name", "size_bytes", "mtime"]


@scratch_scope()
def record_uploads(
    lake: Lake, warehouse: Warehouse, as_of: datetime, settings: Settings = DEFAULTS
) -> None:
    """Hash the incoming reports that are new or changed since the last poll, and register those with new content.

    Files are marked as seen only after the ledger write, so an interruption loses nothing and unreadable files are retried.
    """
    zone = settings.incoming_zone
    seen_table = warehouse.table(SEEN_TABLE)
    listing = filter_reports(
        lake.list_objects(zone), zone, settings.report_suffix
    ).select(_FILE_VERSION_COLUMNS)
    seen = seen_table.read(if_missing=listing.schema)
    changed = materialize(listing.join(seen, _FILE_VERSION_COLUMNS, "left_anti"))
    if changed.isEmpty():
        return
    hashed_files = lake.fingerprint(changed)
    log.info("%d new or changed reports in %s/", hashed_files.count(), zone)
    register_files(
        warehouse.table(schemas.LEDGER_TABLE), hashed_files, settings.collection, as_of
    )
    seen_table.replace(
        listing.join(seen, _FILE_VERSION_COLUMNS, "left_semi").unionByName(
            changed.join(hashed_files, "name", "left_semi")
        )
    )


def watch_uploads(
    lake: Lake,
    warehouse: Warehouse,
    stop_event: Event,
    poll_interval_seconds: float = 300,
    settings: Settings = DEFAULTS,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
) -> None:
    """Poll for uploads until `stop_event` is set. Always polls at least once."""
    while True:
        record_uploads(lake, warehouse, clock(), settings)
        if stop_event.wait(poll_interval_seconds):
            return
