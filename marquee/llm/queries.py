"""Queries over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` in a folder.

``tokenizers`` names the folder with the vocabulary files; the environment variable
``TOKENIZER_DIR`` is its default.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (chunk_codec, exact_duplicates, near_duplicates, phrases, quality_bands, repeated_passages,
                         sequence_packing, token_counts, toxicity, vector_search, virtual_shards, web_archive, whitening)
from marquee.session import run_folder

SHARDS = 24
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps once passages of 200 bytes that the corpus has elsewhere are removed."""
    return repeated_passages.remove_repeats(_table(spark, root, "documents"))


def compression_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word measures of every document and whether it compresses like prose of its length."""
    return quality_bands.measure(_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document and which document of it stays."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"))


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """One in five documents, by a checksum of the id, is kept from fitting."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document and its worst sentence; the held-out fifth tells how good the scores are."""
    docs = _table(spark, root, "documents")
    model = toxicity.learn(docs, _table(spark, root, "labels").where(~is_held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_start", "worst_length", "worst_score")


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4,096."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), _vocabulary("piece_bpe_32k.model", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_encoding(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return chunk_codec.encode_and_decode(_table(spark, root, "documents"), _vocabulary("word_bpe_49k.json", tokenizers))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC files and list their captures in order, as read back."""
    return web_archive.archive(_table(spark, root, "pages"), run_folder(spark, "web-archive"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document and its place there, for 24 shards of near equal bytes."""
    folder = run_folder(spark, "shards")
    virtual_shards.with_slots(_table(spark, root, "documents")).write.parquet(f"{folder}/slotted")
    slotted = spark.read.parquet(f"{folder}/slotted")
    loads = virtual_shards.slot_loads(slotted)
    homes = virtual_shards.rebalance({}, {s: b for s, (b, _) in loads.items()}, SHARDS)
    virtual_shards.save_map(spark, f"{folder}/map", 1, homes, loads)
    return virtual_shards.assign(slotted, virtual_shards.load_map(spark, f"{folder}/map", 1)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The training sequence of every piece of every document, and its place there."""
    return sequence_packing.pack(_table(spark, root, "documents"), _vocabulary("byte_bpe_50k.json", tokenizers))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are equal apart from white space, and which one of each group stays."""
    return exact_duplicates.exact_duplicates(_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, root, "documents"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 32 main axes of all, scaled to unit variance."""
    return whitening.whiten(_table(spark, root, "embeddings"))
