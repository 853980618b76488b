"""Publish complete folders to stable paths for downstream consumers.

New folders are staged under `_publishing` and renamed into place once all are complete. Replaced folders are archived
permanently under `_superseded`, so a correction can be audited or rolled back. Readers never see partial or mixed
output. A folder is missing between its two renames; if the job is killed in that window, the next run publishes it.
"""

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession

from ledgerloom.sources.files import Folder, TemporaryFolder

STAGING_DIR = "_publishing"
SUPERSEDED_DIR = "_superseded"

_MANIFEST_FILE = "_complete.json"


class Publication:
    """Stages and publishes one run's folders. On creation, finishes any interrupted runs that were fully staged."""

    def __init__(self, spark: SparkSession, destination: Folder):
        self._spark = spark
        self._destination = destination
        for staged_run in (
            destination.entries(STAGING_DIR) if destination.exists(STAGING_DIR) else ()
        ):
            if destination.exists(f"{STAGING_DIR}/{staged_run.name}/{_MANIFEST_FILE}"):
                self._put_in_place(staged_run.name)

    @cached_property
    def draft(self) -> TemporaryFolder:
        """This run's staging folder. Write new folders here under their destination names."""
        return TemporaryFolder(
            self._spark,
            self._destination.uri_of(STAGING_DIR),
            f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
        )

    def finish(self, names: Iterable[str]) -> None:
        self.draft.keep()
        self.draft.publish_text(_MANIFEST_FILE, json.dumps(list(names)))
        self._put_in_place(self.draft.name)
        self.draft.remove()

    def _put_in_place(self, run_id: str) -> None:
        destination = self._destination
        for name in json.loads(
            destination.read_text(f"{STAGING_DIR}/{run_id}/{_MANIFEST_FILE}")
        ):
            staged_path = f"{STAGING_DIR}/{run_id}/{name}"
            archive_path = f"{SUPERSEDED_DIR}/{run_id}/{name}"
            if not destination.exists(staged_path):
                continue
            try:
                if destination.exists(name):
                    destination.rename(name, archive_path)
                destination.rename(staged_path, name)
            finally:
                if destination.exists(archive_path) and not destination.exists(name):
                    destination.rename(archive_path, name)
