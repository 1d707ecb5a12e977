import pytest

from pitchledger.llm import documents as carrying
from pitchledger.llm.documents import (
    DOC_KEY,
    CheckpointStore,
    pack_with_key,
    bitmap_join_distinct,
    bitmap_join,
)
from tests.compare import get_physical_plan
from tests.llm.corpus import documents


@pytest.mark.parametrize("bitmap_words", [1, 2**20])
def test_bitmap_joins_are_correct_regardless_of_bitmap_saturation(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(carrying, "_BITMAP_WORDS", bitmap_words)
    docs = pack_with_key(
        documents(
            spark,
            [
                *((n, f"text {n}") for n in range(400)),
                *[(0, "text 0")] * 200,
                (None, None),
            ],
        )
    )
    lookup_df = (
        docs.where("doc < 300")
        .select(*DOC_KEY)
        .distinct()
        .selectExpr("*", "doc + 1 AS fact")
    )

    distinct_df = bitmap_join_distinct(docs, lookup_df).select("row.doc_id", "fact")
    assert "Partial" in get_physical_plan(distinct_df)
    assert sorted(distinct_df.collect()) == [(n, n + 1) for n in range(300)]
    assert bitmap_join(docs, lookup_df, "left").selectExpr(
        "count(*)", "count(fact)"
    ).first() == (601, 500)
    assert bitmap_join(docs, lookup_df, "left_anti").count() == 101


def test_checkpoint_triggers_full_driver_gc_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    jvm = spark.sparkContext._jvm
    strong_ref = jvm.java.util.concurrent.atomic.AtomicReference(
        jvm_object := jvm.java.lang.Object()
    )
    weak_ref = jvm.java.lang.ref.WeakReference(jvm_object)
    spark.sparkContext._gateway.detach(jvm_object)
    # Make the object survive a GC before releasing it, as broadcasts do in a long-running job.
    jvm.System.gc()
    strong_ref.set(None)

    with CheckpointStore(spark, "released") as checkpoints:
        assert checkpoints.keep(spark.range(10)).count() == 10
    assert weak_ref.get() is None
