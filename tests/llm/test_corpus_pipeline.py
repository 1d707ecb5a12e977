import random
from collections import Counter

import pytest

import corpus_pipeline
from pitchledger.distributed.scratch import ScratchSpace
from tests.compare import rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (doc_id, generate_text(rng, 150), "aa", ["a", "b", None][doc_id % 3])
        for doc_id in range(90)
    ]
    clean += [
        (None, generate_text(rng, 150), None, "a"),
        (90, generate_text(rng, 3_000), None, "a"),
    ]
    benchmark_text = generate_text(rng, 30)
    unknown_language = [
        (100, None),
        (101, ""),
        (102, "123"),
        (103, generate_text(rng, 100, "жщю")),
    ]
    duplicates = [
        clean[0],
        (110, clean[1][1]),
        (111, apply_random_edits(rng, clean[2][1], 1)),
    ]
    contaminated = [(120, f"{generate_text(rng, 100)} {benchmark_text}")]
    documents(spark, [(1, benchmark_text)]).selectExpr(
        "doc_id AS item_id", "text"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = with_conflicting_columns(
        documents(spark, clean + unknown_language + duplicates + contaminated)
    )

    def count_ids(records) -> Counter:
        return Counter(record[0] for record in records)

    input_columns, ids_by_stage = docs.columns, {}
    with ScratchSpace(spark, "test") as scratch:
        for name, stage in corpus_pipeline.STAGES:
            assert docs.columns == input_columns
            docs = scratch.keep(stage(spark, docs, str(tmp_path)))
            ids_by_stage[name] = count_ids(docs.select("doc_id").collect())
        assert_extra_columns_preserved(rows(docs))
    assert ids_by_stage["language_id"] == count_ids(clean + duplicates + contaminated)
    assert ids_by_stage["near_duplicates"] == count_ids(clean + contaminated)
    assert ids_by_stage["decontamination"] == count_ids(clean)
    assert ids_by_stage["source_mix"].keys() < count_ids(clean).keys() and set(
        ids_by_stage["source_mix"].values()
    ) == {1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["source_mix"] and docs.columns == [
        *input_columns,
        "n_bytes",
        "depth",
        "shard",
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, []).selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_unlabeled_corpus_raises_instead_of_dropping_all_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="no text has a lang label"):
        corpus_pipeline.filter_languages(
            spark,
            documents(spark, [(1, "some words"), (2, "123", "aa")]),
            str(tmp_path),
        )
