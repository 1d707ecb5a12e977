"""Incremental exact deduplication against a persistent index of text digests.

The index is a Parquet folder with one row per distinct text, bucketed and sorted by SHA-256 digest. Each new batch is
deduplicated by digest and bucketed the same way. A sort-merge anti-join then finds the texts missing from the index,
which are appended. The index is never shuffled or rewritten, and earlier documents are never reread.
"""

import json
import math
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pitchledger.distributed.sizing import spread, get_parallelism
from pitchledger.distributed.skew import join_broadcasting_hot_keys
from pitchledger.functions.expressions import (
    literal_columns,
    named_columns,
    with_columns,
)
from pitchledger.llm.documents import (
    DOC_KEY,
    NULL_DOC_ID,
    CheckpointStore,
    pack_with_key,
    bitmap_join_distinct,
    unpack_rows,
    bitmap_join,
)
from pitchledger.schemas import BINARY, LONG, STRING, struct
from pitchledger.session import with_settings
from pitchledger.sources.buckets import COLOCATED_JOIN_CONF, MAX_BUCKETS, BucketSpec
from pitchledger.sources.filesystem import HadoopFolder

# A text's digest, the key of its canonical row, and the batch in which it was first seen.
INDEX_ENTRY_SCHEMA = struct(
    digest=BINARY, keep_doc=LONG, keep_mark=LONG, first_batch=STRING
)
# About 200 MB.
ENTRIES_PER_BUCKET = 4_000_000

# Upper bound on the hot digests (about 100 bytes each) that are broadcast to avoid shuffling their duplicates.
_HOT_DIGESTS = 10_000
_DIGEST_EXPR = r"unhex(sha2(regexp_replace(text, r'[\x20\x09-\x0D]', ''), 256))"
_LAYOUT_FILE = "_layout.json"


class DigestIndex:
    """A persistent deduplication index stored in ``folder``.

    ``buckets`` applies only to a new index and defaults to one per shuffle task; use ``compacted`` to change it later.

    Two texts are duplicates if they are identical after removing ASCII whitespace. A null text is treated as empty,
    and long texts are hashed in full. The canonical row comes from the first batch containing the text: the row with
    the most code points, then the smallest ID, with null IDs last. Only one job may write to an index at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self._spark = spark
        self._folder = HadoopFolder(spark, folder)
        if not self._folder.exists(_LAYOUT_FILE):
            if not all(name.startswith(_LAYOUT_FILE) for name in self._folder.names()):
                raise FileExistsError(
                    f"{self._folder.uri} holds files but is no complete digest index"
                )
            bucket_spec = BucketSpec(
                (
                    min(get_parallelism(spark.range(0)), MAX_BUCKETS)
                    if buckets is None
                    else buckets
                ),
                ["digest"],
            )
            self._folder.publish_text(
                _LAYOUT_FILE, json.dumps({"buckets": bucket_spec.count})
            )
        self._buckets = BucketSpec(
            json.loads(self._folder.read_text(_LAYOUT_FILE))["buckets"], ["digest"]
        )

    @property
    def entries(self) -> DataFrame:
        """One ``INDEX_ENTRY_SCHEMA`` row for each distinct text added so far."""
        return self._buckets.read(self._spark, INDEX_ENTRY_SCHEMA, self._folder.uri)

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Add the new texts of the named ``batch`` to the index and return a deduplication result for each row.

        The output columns are ``doc_id``, ``keep_id`` (the canonical row's ID), ``group_size`` (the number of rows in
        this batch with the same text), ``kept``, ``text_sha256`` and ``first_batch`` (where the text was first seen).
        Other input columns are ignored. Identical rows are each counted and get the same result. An empty batch is
        a no-op.

        This is idempotent: adding a batch again under the same name leaves the index unchanged and returns the same
        results, so an interrupted job can be rerun. The same rows under a different name are all marked as duplicates.
        """
        return self._judged(docs, batch).select(
            *named_columns(
                doc_id=f"nullif(doc, {NULL_DOC_ID})",
                keep_id=f"nullif(keep_doc, {NULL_DOC_ID})",
            ),
            "group_size",
            "kept",
            *named_columns(text_sha256="lower(hex(digest))"),
            "first_batch",
        )

    def keep_new(self, docs: DataFrame, batch: str) -> DataFrame:
        """Like ``add``, but return the kept rows with all their columns. Identical rows are returned once."""
        duplicate_keys = (
            self._judged(docs, batch)
            .where("group_size > 1 OR NOT kept")
            .select(*DOC_KEY, "kept")
            .distinct()
        )
        duplicate_keys = CheckpointStore(self._spark, "copies").keep(duplicate_keys)
        unique_rows = bitmap_join(pack_with_key(docs), duplicate_keys, "left_anti")
        canonical_rows = bitmap_join_distinct(
            pack_with_key(docs), duplicate_keys.where("kept")
        )
        return unpack_rows(
            unique_rows.select("row").union(canonical_rows.select("row"))
        )

    def compacted(self, folder: str, buckets: int | None = None) -> Self:
        """Write a compacted copy of the index, with one sorted file per bucket, to a new ``folder`` and return it.

        Every batch adds a file to each bucket, and a merge join has to re-sort buckets that have multiple files.
        Unless ``buckets`` is given, the bucket count is derived from the current size. This index is not modified.
        """
        if buckets is None:
            buckets = min(
                max(
                    math.ceil(self.entries.count() / ENTRIES_PER_BUCKET),
                    self._buckets.count,
                ),
                MAX_BUCKETS,
            )
        bucket_spec = BucketSpec(buckets, ["digest"])
        target = HadoopFolder(self._spark, folder)
        target.create()
        # Spark skips the shuffle if the bucket count is unchanged, so force a bucketed scan with one task per bucket.
        with with_settings(
            self._spark,
            {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"},
        ):
            bucket_spec.append(bucket_spec.arrange(self.entries), target.uri)
        # Write the layout file last so that a partially written copy cannot be opened.
        target.publish_text(_LAYOUT_FILE, json.dumps({"buckets": bucket_spec.count}))
        return type(self)(self._spark, folder)

    def _judged(self, docs: DataFrame, batch: str) -> DataFrame:
        """Append unseen digests, then return each row's key, ``digest``, index entry, ``group_size`` and ``kept`` flag."""
        checkpoints = CheckpointStore(self._spark, "digests")
        corpus = spread(
            pack_with_key(docs).select(
                *DOC_KEY, *named_columns(text="coalesce(row.text, '')")
            ),
            "doc",
            sized_by=docs,
        )
        digests, row_count = checkpoints.keep_and_count(
            corpus.select(
                *DOC_KEY, *named_columns(digest=_DIGEST_EXPR, length="length(text)")
            )
        )
        canonical_expr = "min(struct(-length, doc AS keep_doc, mark AS keep_mark))"
        groups = digests.groupBy("digest").agg(
            *named_columns(best=canonical_expr, group_size="count(*)")
        )
        with CheckpointStore(self._spark, "batch") as staging, with_settings(
            self._spark, COLOCATED_JOIN_CONF
        ):
            bucketed = self._buckets.arrange(
                groups.select("digest", "best.*", "group_size")
            )
            groups = staging.keep_in_buckets(bucketed, self._buckets)
            unseen = groups.join(self.entries.hint("merge"), "digest", "left_anti")
            self._buckets.append(
                unseen.select(
                    *INDEX_ENTRY_SCHEMA.names[:-1], *literal_columns(first_batch=batch)
                ),
                self._folder.uri,
            )
            batch_entries = checkpoints.keep(
                groups.select("digest", "group_size").join(
                    self.entries.hint("merge"), "digest"
                )
            )
        joined = join_broadcasting_hot_keys(
            digests,
            batch_entries,
            ["digest"],
            f"group_size > {row_count // _HOT_DIGESTS}",
        )
        joined = joined.select("*", *literal_columns(batch=batch))
        return with_columns(
            joined, kept="first_batch = batch AND doc = keep_doc AND mark = keep_mark"
        )
