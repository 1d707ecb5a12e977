import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pitchledger.schemas import LONG, STRING, struct
from pitchledger.sources.store import (
    MAX_DELTAS,
    DamagedTableError,
    TableSpec,
    TableStore,
)
from tests.builders import make_df

NOTES = TableSpec("notes", struct(id=LONG, text=STRING), key=["id"])
LABELS = TableSpec("labels", NOTES.schema, key=["id"])


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, tmp_path / "a store [1]")


def make_notes_df(store: TableStore, *pairs: tuple):
    return make_df(
        store.spark, NOTES.schema, [{"id": key, "text": text} for key, text in pairs]
    )


def read_committed_rows(store: TableStore, table: TableSpec = NOTES) -> list[tuple]:
    return (
        TableStore(store.spark, store.root).read(table).orderBy("id", "text").collect()
    )


def test_unwritten_table_reads_as_empty_with_schema(store):
    assert not store.has(NOTES)
    assert (store.read(NOTES).schema, store.read(NOTES).count()) == (NOTES.schema, 0)


def test_upsert_and_delete_affect_only_matching_keys(store):
    with store.transaction():
        store.overwrite(
            NOTES,
            make_notes_df(
                store, (None, "lost"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, "d")
            ),
        )
        store.upsert(NOTES, make_notes_df(store, (1, "e"), (4, "f")))
        store.delete(
            NOTES,
            store.store_keys(
                make_notes_df(store, (3, ""), (4, ""), (99, "")).select("id")
            ),
        )
        store.append(NOTES, make_notes_df(store, (3, "back")))
    assert read_committed_rows(store) == [
        (None, "lost"),
        (1, "e"),
        (2, "c"),
        (2, "c"),
        (3, "back"),
    ]


def test_transaction_is_atomic_across_tables(store):
    with store.transaction():
        store.append(NOTES, make_notes_df(store, (1, "old")))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.upsert(NOTES, make_notes_df(store, (1, "new")))
        store.append(LABELS, make_notes_df(store, (1, "new")))
        assert read_committed_rows(store) == [(1, "old")]
        raise ZeroDivisionError
    assert store.read(NOTES).collect() == read_committed_rows(store) == [(1, "old")]
    assert read_committed_rows(store, LABELS) == []


def test_reads_have_snapshot_isolation(store):
    with store.transaction():
        store.overwrite(NOTES, make_notes_df(store, (1, "old")))
    snapshot_df = store.read(NOTES)
    with store.transaction():
        store.overwrite(NOTES, make_notes_df(store, (1, "new")))
    assert snapshot_df.collect() == [(1, "old")]


def test_second_concurrent_commit_fails(store):
    concurrent_store = TableStore(store.spark, store.root)
    with pytest.raises(FileExistsError), store.transaction():
        store.append(NOTES, make_notes_df(store, (1, "slow")))
        with concurrent_store.transaction():
            concurrent_store.append(NOTES, make_notes_df(store, (1, "fast")))
    assert read_committed_rows(store) == [(1, "fast")]


def test_write_outside_transaction_raises(store):
    with pytest.raises(RuntimeError, match="transaction"):
        store.drop(NOTES)


def test_compacts_deltas_without_rewriting_base_files(store):
    expected = dict.fromkeys(range(20), "first")
    with store.transaction():
        base_files = store.overwrite(
            NOTES, make_notes_df(store, *expected.items()).coalesce(1)
        ).rows.inputFiles()
        for step in range(MAX_DELTAS + 3):
            if step % 3:
                expected[step % 7] = f"step {step}"
                store.upsert(
                    NOTES, make_notes_df(store, (step % 7, f"step {step}")).coalesce(1)
                )
            else:
                expected.pop(step)
                store.delete(
                    NOTES,
                    store.store_keys(
                        make_notes_df(store, (step, "")).select("id").coalesce(1)
                    ),
                )
    assert read_committed_rows(store) == sorted(expected.items())
    assert set(base_files) < set(store.read(NOTES).inputFiles())
    assert len(store.read(NOTES).inputFiles()) <= 5


def test_store_is_relocatable_without_unreferenced_folders(store, tmp_path):
    with store.transaction():
        store.overwrite(NOTES, make_notes_df(store, (1, "old")))
        store.overwrite(NOTES, make_notes_df(store, (1, "a"), (2, "b")))
        store.delete(
            NOTES, store.store_keys(make_notes_df(store, (2, "")).select("id"))
        )
    (unreferenced,) = store.unreferenced_folders()
    shutil.copytree(
        store.root,
        tmp_path / "moved",
        ignore=shutil.ignore_patterns(Path(unreferenced).name),
    )
    assert read_committed_rows(TableStore(store.spark, tmp_path / "moved")) == [
        (1, "a")
    ]


def test_folder_count_stays_bounded_after_many_appends(store):
    for row_id in range(50):
        with store.transaction():
            store.append(
                NOTES,
                store.spark.range(row_id, row_id + 1, numPartitions=1).selectExpr(
                    "id", "'' AS text"
                ),
            )
    assert read_committed_rows(store) == [(row_id, "") for row_id in range(50)]
    assert (
        len({Path(file).parent for file in store.read(NOTES).inputFiles()})
        <= MAX_DELTAS + 1
    )


def test_compaction_merges_previously_compacted_deltas(store):
    num_appends = 2 * MAX_DELTAS + 2
    with store.transaction():
        for row_id in range(num_appends):
            store.append(
                NOTES,
                store.spark.range(row_id, row_id + 1, numPartitions=1).selectExpr(
                    "id", "'' AS text"
                ),
            )
    assert read_committed_rows(store) == [(row_id, "") for row_id in range(num_appends)]
    assert len({Path(file).parent for file in store.read(NOTES).inputFiles()}) == 2


def test_missing_data_file_raises_corrupt_table_error(store):
    with store.transaction():
        store.overwrite(
            NOTES, store.spark.range(4, numPartitions=2).selectExpr("id", "'' AS text")
        )
    next(Path(store.root).rglob("*.parquet")).unlink()
    with pytest.raises(DamagedTableError, match="notes"):
        read_committed_rows(store)
    assert store.salvage(NOTES).count() == 2


def test_discard_superseded_only_deletes_folders_written_by_same_instance(store):
    second_store = TableStore(store.spark, store.root)
    for writer, text in [
        (store, "of an earlier run"),
        (second_store, "superseded"),
        (second_store, "current"),
    ]:
        with writer.transaction():
            writer.overwrite(NOTES, make_notes_df(store, (1, text)))
    second_store.discard_superseded()
    on_disk = [
        text
        for file in Path(store.root).rglob("*.parquet")
        for text in pq.read_table(file)["text"].to_pylist()
    ]
    assert (
        sorted(on_disk) == ["current", "of an earlier run"]
        and len(second_store.unreferenced_folders()) == 1
    )
