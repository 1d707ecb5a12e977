"""Pipeline from raw documents to training shards: filter by language, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the dataset directory. All stages except the last
preserve the input schema. This module is part of ``pitchledger.llm``.

Every stage processes long texts without truncation, passes extra columns through regardless of name, and returns an
empty DataFrame for empty input. Only sharding overwrites columns, when their names match its output columns. Null ids
sort last. Duplicate rows are kept or dropped together, except in deduplication, which keeps one copy.
"""

from pyspark.sql import DataFrame, SparkSession

from pitchledger.distributed.scratch import new_scratch_path
from pitchledger.llm import plans
from pitchledger.llm.decontamination import drop_contaminated
from pitchledger.llm.documents import CheckpointStore
from pitchledger.llm.jaccard_join import drop_near_duplicates
from pitchledger.llm.language_id import drop_rejected, train_language_models
from pitchledger.llm.mixing import cyclic_weights, mix_sources
from pitchledger.llm.sharding import write_shards


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or matches no language.

    Falls back to training on all rows if the training split of a small corpus has no labels. Raises ``ValueError``
    if the corpus has text but no labels at all, since every document would be dropped.
    """
    models = plans.learn_languages(docs)
    if not models.languages:
        models = train_language_models(docs)
    if not models.languages and not docs.where(docs["text"].rlike(r"\p{L}")).isEmpty():
        raise ValueError("no text has a lang label, so no language can be learned")
    return drop_rejected(docs, models)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of duplicate rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, plans.read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share. Upsampled rows are exact copies."""
    return mix_sources(
        docs, cyclic_weights(docs, plans.SOURCE_WEIGHT_CYCLE), **plans.MIX_CONFIG
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to shards in shared storage and return them with ``n_bytes``, ``depth`` and ``shard``."""
    return write_shards(docs, new_scratch_path(spark, "shards"), plans.SHARD_BYTES)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing to Parquet between stages."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = plans.read_table(spark, sf_dir, "documents")
    with CheckpointStore(spark, "pipeline") as checkpoints:
        for _, stage in upstream_stages:
            docs = checkpoints.keep(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
