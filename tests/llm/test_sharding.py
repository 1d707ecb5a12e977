import random
from collections import defaultdict

import pytest

from pitchledger.llm import plans, sharding
from pitchledger.llm.sharding import assign_shards, write_shards
from tests.compare import assert_projected_rows_equal, rows, table
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    with_conflicting_columns,
)

MAX_SHARD_SIZE = 1_000


def assign_shards_sequentially(docs: list[dict]) -> dict[int, str]:
    """Assign shards with standard extendible hashing, splitting a bucket on its next bit whenever it overflows."""
    buckets = {"": []}

    def insert(doc: dict) -> None:
        prefix = next(
            doc["bits"][:depth] for depth in range(65) if doc["bits"][:depth] in buckets
        )
        buckets[prefix].append(doc)
        if (
            len(buckets[prefix]) > 1
            and sum(member["n_bytes"] for member in buckets[prefix]) > MAX_SHARD_SIZE
        ):
            members = buckets.pop(prefix)
            buckets.update({f"{prefix}0": [], f"{prefix}1": []})
            for member in members:
                insert(member)

    for doc in docs:
        insert(doc)
    return {
        doc["doc_id"]: f"h{prefix}"
        for prefix, members in buckets.items()
        for doc in members
    }


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(1)
    texts = ["é" * rng.choice([1, 5, 20, 200]) for _ in range(500)]
    return list(enumerate([*texts, None, "", "x" * MAX_SHARD_SIZE, "x" * 5_000]))


def test_matches_sequential_extendible_hashing(spark, corpus):
    docs = with_conflicting_columns(
        documents(spark, corpus), "shard", "depth", "bucket"
    )
    actual = rows(
        assign_shards(docs, MAX_SHARD_SIZE).selectExpr(
            "*", "lpad(bin(xxhash64(doc_id)), 64, '0') AS bits"
        )
    )
    assert len(actual) == len(corpus) and all(
        row["n_bytes"] == len((row["text"] or "").encode()) for row in actual
    )
    assert {
        row["doc_id"]: row["shard"] for row in actual
    } == assign_shards_sequentially(actual)
    assert len({row["depth"] for row in actual}) > 3
    assert_extra_columns_preserved(actual)


def test_duplicate_ids_use_overflow_pages_without_losing_rows(spark, corpus, tmp_path):
    values = [
        *corpus[:60],
        *[(7, "same " * 20)] * 100,
        *[(None, "n" * size) for size in range(60)],
        (99, "x" * 10**6),
    ]
    docs = documents(spark, values)
    actual = rows(
        write_shards(docs.repartition(3), str(tmp_path / "shards"), MAX_SHARD_SIZE)
    )
    assert_projected_rows_equal(docs, actual)
    sizes_by_shard = defaultdict(list)
    for row in actual:
        sizes_by_shard[row["shard"]].append(row["n_bytes"])
    assert [
        sizes for sizes in sizes_by_shard.values() if sum(sizes) > MAX_SHARD_SIZE
    ] == [[10**6]]
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(sizes_by_shard)
    # Overflow pages are at least half full, except for the first and last page of each of the three tasks.
    page_sizes = [sum(sizes) for sizes in sizes_by_shard.values() if 100 in sizes]
    assert (
        sum(page_sizes) == 100 * 100
        and sum(size < MAX_SHARD_SIZE / 2 for size in page_sizes) <= 6
    )


def test_large_corpus_uses_more_write_tasks_than_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "BYTES_PER_WRITER", MAX_SHARD_SIZE)
    shards_df = write_shards(
        documents(spark, list(enumerate(["x" * 100] * 240))),
        str(tmp_path / "shards"),
        MAX_SHARD_SIZE,
    )
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    task_ids = {file.name.split("-")[1] for file in files}
    assert len(task_ids) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert shards_df.count() == 240 and len(files) == len(
        {file.parent for file in files}
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        rows(
            write_shards(documents(spark, []), str(tmp_path / "shards"), MAX_SHARD_SIZE)
        )
        == []
    )


def test_plan_writes_all_sample_documents(spark, sample):
    result_df = plans.document_shards(spark, sample).select("doc_id", "n_bytes")
    assert_projected_rows_equal(
        result_df,
        (
            row | {"n_bytes": len(row["text"].encode())}
            for row in table(sample, "documents")
        ),
    )
