"""A raw layer that archives every source file unmodified, so that any week's input can be restored.

File contents are immutable and deduplicated by hash. A second table tracks each path's version history (SCD Type 2).
"""

from functools import partial

from pyspark.sql import DataFrame

from pitchledger.distributed.scratch import ScratchSpace, run_concurrently
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import (
    literal_columns,
    named_columns,
    union_by_name,
    with_columns,
)
from pitchledger.schemas import BINARY, INT, LONG, STRING, struct
from pitchledger.sources.folders import FolderLanding, write_files
from pitchledger.sources.store import TableSpec, TableStore

FILE_CONTENTS = TableSpec(
    "contents",
    struct(sha256=STRING, size_bytes=LONG, archived_in=INT, content=BINARY),
    bulky=True,
)
FILE_VERSIONS = TableSpec(
    "spells",
    struct(path=STRING, from_delivery=INT, until_delivery=INT, sha256=STRING),
    ("path", "from_delivery"),
)

_LAST_DELIVERY_KEY = "archived_delivery"


class OldDeliveryError(ValueError):
    """Raised when a delivery is not newer than the last archived one, since archive history is immutable."""


def archive_files(landing: FolderLanding, archive: TableStore, delivery: int) -> None:
    """Snapshot the landing storage as of ``delivery``, copying only contents that are not yet archived.

    Delivery numbers must strictly increase. A run commits atomically, and fails if a file changes or cannot be read.
    """
    with ScratchSpace(archive.spark, "archive") as scratch, archive.transaction():
        if delivery <= archive.properties.get(_LAST_DELIVERY_KEY, delivery - 1):
            raise OldDeliveryError(
                f"the archive already has delivery {archive.properties[_LAST_DELIVERY_KEY]}"
            )
        files_df = scratch.keep(landing.scan(scratch))

        unique_files_df = files_df.groupBy("sha256", "size_bytes").agg(
            *named_columns(path="min(path)")
        )
        new_files_df = landing.read(
            unique_files_df.join(archive.read(FILE_CONTENTS), "sha256", "left_anti")
        )
        verified_content_expr = "IF(sha2(content, 256) = sha256, content, raise_error(concat('changed or unreadable: ', path)))"
        contents_df = with_columns(
            new_files_df, content=verified_content_expr, archived_in=f"{delivery:d}"
        )

        current_versions_df = archive.read(FILE_VERSIONS).where(
            "until_delivery IS NULL"
        )
        join_keys = ["path", "sha256"]
        expired_versions_df = with_columns(
            current_versions_df.join(files_df, join_keys, "left_anti"),
            until_delivery=f"{delivery:d}",
        )
        new_versions_df = files_df.join(
            current_versions_df, join_keys, "left_anti"
        ).select(*join_keys, *literal_columns(from_delivery=delivery))
        run_concurrently(
            archive.spark,
            partial(archive.append, FILE_CONTENTS, contents_df),
            partial(
                archive.upsert,
                FILE_VERSIONS,
                union_by_name([expired_versions_df, new_versions_df]),
            ),
        )
        archive.properties[_LAST_DELIVERY_KEY] = delivery


def file_history(archive: TableStore) -> DataFrame:
    """Return every version of each path, with its size and the delivery in which its content was first archived."""
    history_df = skew_join(
        archive.read(FILE_VERSIONS),
        archive.read(FILE_CONTENTS).drop("content"),
        ["sha256"],
    )
    return history_df.select(*FILE_VERSIONS.schema.names, "size_bytes", "archived_in")


def restore_files(archive: TableStore, delivery: int, root: str) -> None:
    """Restore the files as of ``delivery``, byte for byte, into the new directory ``root``."""
    as_of_filter = f"from_delivery <= {delivery:d} AND (until_delivery IS NULL OR until_delivery > {delivery:d})"
    write_files(
        archive.read(FILE_VERSIONS)
        .where(as_of_filter)
        .join(archive.read(FILE_CONTENTS), "sha256"),
        root,
    )
