"""Landing storage interface. The supplier delivers one JSON file per match into ranked batch folders.

A file's ``path`` is relative to the storage root and starts with its batch, so the storage can be moved without
reloading every match. If the batch folders have no common root, full URIs are used instead.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace

MATCH_FILE_SUFFIX = ".json"

Batches = Sequence[str] | Mapping[str, int]


def batch_ranks(batches: Batches) -> dict[str, int]:
    """Return the rank of each batch. Sequences are ranked from 1, and a duplicate batch takes its last position."""
    return (
        dict(batches)
        if isinstance(batches, Mapping)
        else {name: rank for rank, name in enumerate(batches, 1)}
    )


class LandingSource(Protocol):
    """Interface through which a load reads landing storage."""

    def claims(self, manifest: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return ``path``, ``batch_rank``, ``sha256`` and ``claim`` for every match file in the batches.

        The result is stable across repeated reads. Content already recorded in the manifest needs no parsing.
        """

    def locate(self, files: DataFrame) -> DataFrame:
        """Return the rows whose ``path`` may still have content matching their ``sha256``, without scanning any batch."""

    def fetch(self, files: DataFrame, file_count: int) -> DataFrame:
        """Add ``content`` to rows from ``claims`` or ``locate``. The rows must still have all their original columns.

        The result is range-partitioned by ``claim``, so the files written from it support data skipping by match id.
        """

    def missing(self, files: DataFrame) -> DataFrame:
        """Return the rows whose ``path`` does not exist in the storage, whether or not its batch is scanned."""
