"""Write web pages to WARC archives and read archives into a DataFrame.

Tasks open archives through ``pyarrow.fs``. Each archive is read sequentially by a single task, so read parallelism
depends on the number of files, and the writer rolls over to a new file at a size threshold.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.distributed.batches import map_batches, batch_by_weight
from pitchledger.distributed.sizing import spread, get_parallelism
from pitchledger.distributed.skew import skew_join
from pitchledger.functions.expressions import named_columns, with_columns
from pitchledger.llm import warc_format
from pitchledger.llm.documents import CheckpointStore
from pitchledger.sources.filesystem import HadoopFolder, get_arrow_filesystem
from pitchledger.sources.parquet import read_parquet, write_parquet

_RECORD_COLUMNS = {
    "path": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "url": "string",
    "page_id": "long",
    "refers_to": "long",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
}
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**28,
    level: int = 4,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new directory ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as
    a response record and the rest as revisit records that refer to it. Null ids rank lowest. Pages tied for the
    largest id, such as duplicate rows, are all stored as responses. Null html becomes an empty payload, a null url
    becomes ``about:blank``, and characters not allowed in a URI are percent-encoded. Other columns are ignored, and
    empty input produces no archives.

    Returns the ``path`` and number of ``records`` of each archive, also saved to ``folder/manifest``. Only archives
    listed in the manifest are valid, since failed or re-executed tasks may leave orphaned files behind.
    """
    spark = pages.sparkSession
    output_dir = HadoopFolder(spark, folder)
    output_dir.create()
    payloads = spread(
        pages.select(
            "page_id", "url", *named_columns(payload="binary(coalesce(html, ''))")
        ),
        "page_id",
    )
    payloads = with_columns(
        payloads, page_id="bigint(page_id)", content="unhex(sha2(payload, 256))"
    )
    canonical_pages = (
        payloads.where(f"length(payload) >= {min_revisit_bytes}")
        .groupBy("content")
        .agg(*named_columns(original="max(page_id)", copies="count(*)"))
        .where("copies > 1")
    )
    with CheckpointStore(spark, "originals") as checkpoints:
        rows = skew_join(
            payloads, checkpoints.keep(canonical_pages), ["content"], "left"
        ).select(
            "page_id",
            "url",
            "payload",
            *named_columns(refers_to="IF(page_id <=> original, NULL, original)"),
        )
        date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        write_partition = partial(
            _write, folder=output_dir.uri, date=date, file_bytes=file_bytes, level=level
        )
        manifest = map_batches(rows, write_partition, "path string, records long")
        write_parquet(manifest, output_dir.path("manifest"))
    return read_parquet(spark, manifest.schema, output_dir.path("manifest"))


def read_archives(
    archives: DataFrame,
    payloads: bool = True,
    max_record_bytes: int = warc_format.MAX_RECORD_BYTES,
) -> DataFrame:
    """Return one row per record of the archives whose URIs are in the ``path`` column, skipping null paths.

    Framing and digests are verified, and a corrupt record fails the job with its file and offset. ``payload_digest``
    and ``payload_bytes`` describe the full payload, even for a revisit record, whose own ``payload`` is empty.
    ``page_id`` and ``refers_to`` are null in archives written by other tools. If ``payloads`` is false, payloads are
    still verified but the ``payload`` column is null.
    """
    paths = archives.select("path").dropna().repartition(get_parallelism(archives))
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    return map_batches(
        paths,
        partial(_read, payloads=payloads, max_record_bytes=max_record_bytes),
        schema,
    )


def _write(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[dict]:
    pages = (
        [value.as_py() for value in page]
        for batch in batches
        for page in zip(*batch.columns)
    )
    members = (
        warc_format.encode_gzip_member(*_build_record(*page, date), level)
        for page in pages
    )
    filesystem = get_arrow_filesystem(folder)
    for first_member in members:
        filename = f"pages-{uuid.uuid4().hex}.warc.gz"
        bytes_written = 0
        record_count = 0
        with filesystem.open_output_stream(
            filename, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for member in chain([first_member], members):
                bytes_written, record_count = (
                    bytes_written + stream.write(member),
                    record_count + 1,
                )
                if bytes_written >= file_bytes:
                    break
        yield {"path": [f"{folder}/{filename}"], "records": [record_count]}


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[dict, bytes]:
    """Build the WARC header fields and content block for a page.

    Record ids are derived from the date, page id and payload digest, so a revisit can compute its response's id.
    """
    digest = warc_format.digest(payload)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {record_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.encode_header("HTTP/1.1 200 OK", http_fields)
    if refers_to is None:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
        "Refers-To-Page-ID": refers_to,
    }
    return {**fields, "WARC-Type": "revisit", **revisit_fields}, http_header


def _read(
    batches: Iterator[pa.RecordBatch], payloads: bool, max_record_bytes: int
) -> Iterator[dict]:
    def iter_archive_rows(path: str) -> Iterator[tuple]:
        folder, _, filename = path.rpartition("/")
        with get_arrow_filesystem(folder).open_input_stream(
            filename, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            try:
                for offset, record in warc_format.iter_records(
                    stream, max_record_bytes
                ):
                    yield path, offset, *_extract_record_columns(record), (
                        record.payload if payloads else None
                    )
            except warc_format.CorruptArchiveError as error:
                raise warc_format.CorruptArchiveError(f"{path} {error}") from error

    rows = (
        row
        for batch in batches
        for path in batch["path"].to_pylist()
        for row in iter_archive_rows(path)
    )
    for row_batch in batch_by_weight(
        rows, lambda row: 1_000 + len(row[-1] or b""), _BATCH_BYTES
    ):
        yield dict(zip(_RECORD_COLUMNS, map(list, zip(*row_batch))))


def _extract_record_columns(record: warc_format.WarcRecord) -> tuple:
    """Return a record's values for the columns ``record_type`` through ``payload_bytes``."""

    def parse_int(text: str | None) -> int | None:
        return int(text) if text and text.removeprefix("-").isdecimal() else None

    get_field = record.fields.get
    payload_bytes = (
        parse_int(record.http.get("content-length"))
        if get_field("warc-type") == "revisit"
        else len(record.payload)
    )
    return (
        *map(get_field, ("warc-type", "warc-record-id", "warc-target-uri")),
        *map(parse_int, map(get_field, ("page-id", "refers-to-page-id"))),
        get_field("warc-payload-digest", "").partition(":")[2] or None,
        payload_bytes,
    )
