import hashlib
import math
import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchledger.llm import plans
from pitchledger.llm.digest_index import DigestIndex
from pitchledger.llm.sql import statement
from pitchledger.sources.buckets import BucketSpec
from tests.compare import assert_rows_equal, get_physical_plan, rows, run_sql
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_dedup(corpus: list[tuple], batch: str, seen: dict) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in corpus:
        groups[
            hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        ].append((doc_id, text))
    results = []
    for digest, group in groups.items():
        best_row = min(
            group,
            key=lambda row: (
                -len(row[1] or ""),
                math.inf if row[0] is None else row[0],
            ),
        )
        canonical_row, first_batch = seen.setdefault(digest, (best_row, batch))
        group_fields = {
            "keep_id": canonical_row[0],
            "group_size": len(group),
            "text_sha256": digest,
            "first_batch": first_batch,
        }
        results += [
            group_fields | {"doc_id": row[0], "kept": (row, batch) == seen[digest]}
            for row in group
        ]
    return results


def make_edge_case_batch(seed: int) -> list[tuple]:
    """Sample a batch from a shared text pool, with varied whitespace and one hot text in a third of the rows."""
    rng = random.Random(seed)
    pool = [generate_text(random.Random(text_seed), 8) for text_seed in range(120)]
    texts = [
        text.replace(" ", rng.choice([" ", "", "\t\n", "\v\f\r"]))
        for text in rng.choices(pool, k=100)
    ]
    texts += [pool[0]] * 55 + [
        None,
        "",
        " \n",
        "a\xa0b",
        "a b",
        "A b",
        "😀 😀",
        "😀😀",
        generate_text(rng, 50_000),
    ]
    batch_only_text = generate_text(rng, 5)
    return [
        *enumerate(texts, 1_000 * seed),
        (-seed, batch_only_text),
        (-seed, batch_only_text),
        (None, batch_only_text),
        (None, f"only {seed}"),
    ]


def test_batches_match_brute_force_across_sessions_and_replays(spark, tmp_path):
    index_path = tmp_path / "an index [1] of 'texts'"
    seen = {}
    for seed, num_buckets in [(1, 3), (2, None), (3, 7)]:
        docs = with_conflicting_columns(
            documents(spark, make_edge_case_batch(seed)),
            "digest",
            "kept",
            "batch",
            "length",
        )
        expected = brute_force_dedup(make_edge_case_batch(seed), f"week {seed}", seen)
        assert_rows_equal(
            DigestIndex(spark, index_path, num_buckets).add(docs, f"week {seed}"),
            expected,
        )

    index = DigestIndex(spark, index_path)
    assert_rows_equal(index.add(docs, "week 3"), expected)
    assert index.add(docs, "sent again").where("kept").isEmpty()
    assert sorted(row["digest"].hex() for row in rows(index.entries)) == sorted(seen)
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(index_path).glob("*.parquet")
    ]
    assert (
        all(digests == sorted(digests) for digests in digests_per_file)
        and sum(map(bool, digests_per_file)) == 9
    )


def test_keep_new_deduplicates_within_and_across_batches(spark, tmp_path):
    index = DigestIndex(spark, tmp_path / "index", 2)
    seen = {}
    for seed in (1, 2):
        actual = rows(
            index.keep_new(
                with_conflicting_columns(
                    documents(spark, make_edge_case_batch(seed)), "kept"
                ),
                str(seed),
            )
        )
        brute_force_dedup(make_edge_case_batch(seed), str(seed), seen)
        expected = [
            canonical_row
            for canonical_row, batch in seen.values()
            if batch == str(seed)
        ]
        assert sorted(
            ((row["doc_id"], row["text"]) for row in actual), key=repr
        ) == sorted(expected, key=repr)
        assert_extra_columns_preserved(actual)


def test_index_lookup_uses_sort_merge_join_without_shuffle(
    spark, tmp_path, monkeypatch
):
    physical_plans = []
    original_append = BucketSpec.append

    def append_spy(bucket_spec, new_rows, path):
        physical_plans.append(get_physical_plan(new_rows))
        original_append(bucket_spec, new_rows, path)

    index = DigestIndex(spark, tmp_path / "index", 2)
    assert rows(index.add(documents(spark, []), "nothing")) == []
    index.add(documents(spark, [(1, "a")]), "first")
    monkeypatch.setattr(BucketSpec, "append", append_spy)
    index.add(documents(spark, [(2, "a"), (3, "b")]), "second")
    assert (
        "SortMergeJoin LeftAnti" in physical_plans[-1]
        and "Exchange" not in physical_plans[-1]
    )


def test_compaction_rebuckets_to_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pitchledger.llm.digest_index.ENTRIES_PER_BUCKET", 25)
    index = DigestIndex(spark, tmp_path / "index", 2)
    seen = {}
    for seed in (1, 2):
        index.add(documents(spark, make_edge_case_batch(seed)), str(seed))
        brute_force_dedup(make_edge_case_batch(seed), str(seed), seen)
    for name, num_buckets, expected_file_count in [
        ("same", 2, 2),
        ("grown", None, math.ceil(len(seen) / 25)),
    ]:
        compacted_index = index.compacted(tmp_path / name, num_buckets)
        digests_per_file = [
            pq.read_table(file)["digest"].to_pylist()
            for file in (tmp_path / name).glob("*.parquet")
        ]
        assert len(digests_per_file) == expected_file_count and all(
            digests == sorted(digests) for digests in digests_per_file
        )
        assert_rows_equal(compacted_index.entries, rows(index.entries))
    assert_rows_equal(
        compacted_index.add(documents(spark, make_edge_case_batch(3)), "3"),
        brute_force_dedup(make_edge_case_batch(3), "3", seen),
    )

    with pytest.raises(FileExistsError):
        index.compacted(tmp_path / "same")
    (tmp_path / "same" / "_layout.json").unlink()
    with pytest.raises(FileExistsError, match="no complete digest index"):
        DigestIndex(spark, tmp_path / "same")
    assert (
        DigestIndex(spark, tmp_path / "empty")
        .compacted(tmp_path / "still empty")
        .entries.isEmpty()
    )


def test_broadcast_and_shuffled_groups_both_match_brute_force(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pitchledger.llm.digest_index._HOT_DIGESTS", 10)
    result_df = DigestIndex(spark, tmp_path / "index").add(
        documents(spark, make_edge_case_batch(4)), "all"
    )
    assert_rows_equal(result_df, brute_force_dedup(make_edge_case_batch(4), "all", {}))


def test_plan_matches_sql_on_sample(spark, sample):
    expected = run_sql(sample, statement("exact_duplicates")).to_pylist()
    assert not all(row["kept"] for row in expected)
    assert_rows_equal(plans.exact_duplicates(spark, sample), expected)
