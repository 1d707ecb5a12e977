import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from pitchledger.llm import plans, warc_format
from pitchledger.llm.sql import statement
from pitchledger.llm.warc import read_archives, write_archives
from pitchledger.llm.warc_format import CorruptArchiveError
from tests.compare import assert_rows_equal, rows, run_sql
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic page whose content mimics a WARC record boundary.
HTML_WITH_WARC_HEADER = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\né\0</p>"


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    long_text = generate_text(random.Random(1), 400_000)
    values = [
        (1, "http://example.com/a b\r\nWARC-Type: x", HTML_WITH_WARC_HEADER),
        (2, None, None),
        (3, "http://example.com/é", ""),
        (4, "http://example.com/4", HTML_WITH_WARC_HEADER),
        (4, "http://example.com/4", HTML_WITH_WARC_HEADER),
        (None, "", HTML_WITH_WARC_HEADER),
        (None, None, "alone"),
        (-5, "http://example.com/5", long_text),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(values, PAGES_SCHEMA), "payload", "content", "original"
    )
    records = rows(read_archives(write_archives(pages_df, str(tmp_path / "archives"))))

    actual = [
        (
            r["page_id"],
            r["record_type"],
            r["refers_to"],
            r["payload_bytes"],
            r["payload"],
        )
        for r in records
    ]
    payload_size = len(HTML_WITH_WARC_HEADER.encode())
    expected = [
        (1, "revisit", 4, payload_size, b""),
        (2, "revisit", 3, 0, b""),
        (3, "response", None, 0, b""),
        *[(4, "response", None, payload_size, HTML_WITH_WARC_HEADER.encode())] * 2,
        (None, "revisit", 4, payload_size, b""),
        (None, "response", None, 5, b"alone"),
        (-5, "response", None, len(long_text.encode()), long_text.encode()),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    by_id = {record["page_id"]: record for record in records}
    assert (
        by_id[2]["payload_digest"] == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
        and by_id[2]["url"] == "about:blank"
    )
    assert by_id[1]["url"] == "http://example.com/a%20b%0D%0AWARC-Type:%20x"
    archive = Path(by_id[1]["path"].removeprefix("file:")).read_bytes()
    assert f"WARC-Refers-To: {by_id[4]['record_id']}".encode() in gzip.decompress(
        archive[by_id[1]["offset"] :]
    )


def test_files_roll_over_and_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, None, "tiny" if n % 2 else "large enough") for n in range(60)],
        PAGES_SCHEMA,
    )
    archives_df = write_archives(
        pages_df, str(tmp_path / "archives"), min_revisit_bytes=5, file_bytes=500
    )
    assert max(row["records"] for row in rows(archives_df)) == 2
    revisit_targets = dict(
        read_archives(archives_df, payloads=False)
        .select("page_id", "refers_to")
        .collect()
    )
    assert revisit_targets == {n: None if n % 2 or n == 58 else 58 for n in range(60)}


def test_empty_input_round_trips_to_no_records(spark, tmp_path):
    assert (
        rows(
            read_archives(
                write_archives(
                    spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "archives")
                )
            )
        )
        == []
    )


def test_reads_records_from_third_party_writers():
    # Synthetic WARC 1.0 record with a folded header field and a hex-encoded digest.
    fields = {"warc-type": "resource", "Note": "two\r\n lines", "content-length": 2}
    header = warc_format.encode_header(
        "WARC/1.0",
        fields | {"WARC-Block-Digest": f"sha256:{hashlib.sha256(b'hi').hexdigest()}"},
    )
    member = gzip.compress(header + b"hi\r\n\r\n")
    records = list(warc_format.iter_records(io.BytesIO(member * 2)))
    assert [(offset, record.payload) for offset, record in records] == [
        (0, b"hi"),
        (len(member), b"hi"),
    ]
    assert records[0][1].fields["note"] == "two lines"


VALID_MEMBER = warc_format.encode_gzip_member(
    {"WARC-Type": "resource"}, b"some text", 6
)


# Each archive is deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("archive", "complaint"),
    [
        (VALID_MEMBER[:-3], "cut short"),
        (VALID_MEMBER + b"trailing", f"at byte {len(VALID_MEMBER)}"),
        (VALID_MEMBER[:-8] + bytes(8), "incorrect data check"),
        (
            gzip.compress(gzip.decompress(VALID_MEMBER).replace(b"some", b"same")),
            "block-digest",
        ),
        (
            gzip.compress(
                gzip.decompress(VALID_MEMBER).replace(b"Length: 9", b"Length: 8")
            ),
            "Content-Length says",
        ),
        (gzip.compress(b"<html>"), "no WARC header"),
        (
            warc_format.encode_gzip_member(
                {"WARC-Payload-Digest": "sha1:AAAA"}, b"text", 6
            ),
            "payload-digest",
        ),
        (warc_format.encode_gzip_member({}, bytes(3 * 2**20), 6), "more than"),
    ],
    ids=range(8),
)
def test_corrupt_archive_raises_error(archive, complaint):
    with pytest.raises(CorruptArchiveError, match=complaint):
        list(warc_format.iter_records(io.BytesIO(archive), max_record_bytes=2**21))


def test_archive_round_trip_plan_matches_sql_on_sample(spark, sample):
    assert_rows_equal(
        plans.archive_round_trip(spark, sample),
        run_sql(sample, statement("archive_records")).to_pylist(),
    )
