"""Preconfigured pipelines that run the corpus operators on a dataset folder.

The folder contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from pitchledger.distributed.scratch import new_scratch_path
from pitchledger.functions.expressions import named_columns
from pitchledger.llm.collocations import mine_collocations
from pitchledger.llm.decontamination import find_contamination
from pitchledger.llm.digest_index import DigestIndex
from pitchledger.llm.jaccard_join import cluster_near_duplicates
from pitchledger.llm.language_id import (
    LanguageModels,
    identify_languages,
    train_language_models,
)
from pitchledger.llm.lexical_search import build_index, rank_documents
from pitchledger.llm.mixing import cyclic_weights, plan_mix
from pitchledger.llm.phrase_dedup import remove_repeated_phrases
from pitchledger.llm.pivot_search import quantize, find_top_k_inner_products
from pitchledger.llm.sharding import write_shards
from pitchledger.llm.suffix_dedup import remove_repeated_bytes
from pitchledger.llm.token_counts import count_tokens
from pitchledger.llm.warc import read_archives, write_archives
from pitchledger.sources.filesystem import without_wildcards

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_CONFIG = {"scale": 1.5, "max_epochs": 2.0}
SHARD_BYTES = 16 * 2**20
CONTEXT_TOKENS = 1_024
TOKENIZER_FILE = "byte_bpe_50k.json"

_IS_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
_REMOVED_LENGTH_SQL = (
    "aggregate(removed_spans, 0L, (total, span) -> total + span.stop - span.start)"
)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(without_wildcards(f"{folder}/{table}.parquet"))


def learn_languages(docs: DataFrame) -> LanguageModels:
    """Train language models on 80% of the labelled documents, holding out the rest to measure accuracy."""
    return train_language_models(docs.where(f"NOT ({_IS_HELD_OUT})"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and summarise the removed and retained content per document.

    Passages of over 50 words shared with other documents are often under 400 bytes, so their words are counted too.
    """
    deduplicated = remove_repeated_bytes(
        read_table(spark, folder, "documents"), length=400, passage_words=51
    )
    summary = named_columns(
        n_removed=_REMOVED_LENGTH_SQL,
        n_spans="bigint(size(removed_spans))",
        kept_sha256="sha2(kept, 256)",
    )
    return deduplicated.select("doc_id", "n_bytes", *summary, "n_shared_words")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents with at least 80% shingle overlap."""
    return cluster_near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, match count, best match, and whether all matched items are short."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        *named_columns(
            contaminated="size(matches) > 0",
            n_items="size(matches)",
            item_id="get(matches, 0).item_id",
            similarity="coalesce(get(matches, 0).similarity, 0)",
            only_short="size(matches) > 0 AND forall(matches, found -> found.short)",
        ),
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back each record's metadata."""
    archives = write_archives(
        read_table(spark, folder, "pages"), new_scratch_path(spark, "archives")
    )
    records = read_archives(archives, payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = read_table(spark, folder, "documents")
    predictions = identify_languages(docs, learn_languages(docs))
    return predictions.select(
        "doc_id",
        *named_columns(held_out=_IS_HELD_OUT),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words each document contributes to a mix of 150% of the corpus, capped at two epochs per source."""
    docs = read_table(spark, folder, "documents")
    mix = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), **MIX_CONFIG)
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named_columns(taken="repeats * size"),
        "repeats",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as shards of at most 16 MiB of text, then read back each document's shard assignment."""
    shards = write_shards(
        read_table(spark, folder, "documents"),
        new_scratch_path(spark, "shards"),
        SHARD_BYTES,
    )
    return shards.select("doc_id", "shard", "depth", "n_bytes")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding, ranked by inner product after quantisation."""
    vectors = quantize(read_table(spark, folder, "embeddings"))
    return find_top_k_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_path).select(
        "doc_id",
        *named_columns(n_bytes="bigint(coalesce(octet_length(text), 0))"),
        "n_tokens",
        *named_columns(over_limit=f"n_tokens > {CONTEXT_TOKENS}"),
    )


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and summarise the removed and retained content per document."""
    deduplicated = remove_repeated_phrases(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        *named_columns(n_removed=_REMOVED_LENGTH_SQL, kept_sha256="sha2(kept, 256)"),
    )


def benchmark_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Index all documents and return the top 50 for each benchmark item, using its terms as the query."""
    index = build_index(
        read_table(spark, folder, "documents"), new_scratch_path(spark, "lexical-index")
    )
    return rank_documents(index, read_table(spark, folder, "benchmark"), k=50)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language among phrases of two to five words with 100+ occurrences."""
    return mine_collocations(
        read_table(spark, folder, "documents"), min_count=100, max_words=5, top=2_000
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Add all documents to a new digest index and map each one to the canonical document with the same text."""
    index = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    return index.add(read_table(spark, folder, "documents"), batch="documents").drop(
        "first_batch"
    )
