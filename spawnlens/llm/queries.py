"""Every text operator as a query over a folder of tables: each function takes (spark, root)."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spawnlens.llm import (
    bpe, chat, credentials, decontamination, exact_dedup, jaccard, language, pivot_clusters, repeated_windows, resampling, token_files, toxicity, warc
)
from spawnlens.llm.tables import id_remainder, read
from spawnlens.session import checkpoint_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read(spark, root, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    known = language.fit_dictionaries(docs.where(~held_out))
    found = language.identify(docs, known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "accepted")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled documents that are not held out."""
    docs = read(spark, root, "documents")
    held_out = id_remainder("doc_id", 5) == 0
    model = toxicity.fit(docs, read(spark, root, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "neighbours")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets and linked parts of credentials in every document."""
    return credentials.find_secrets(read(spark, root, "documents"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of each other, and which of them stays."""
    return exact_dedup.exact_duplicates(read(spark, root, "documents"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded with the word-level BPE vocabulary in the folder TOKENIZER_DIR."""
    return bpe.encode_documents(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item."""
    return decontamination.find_leaks(read(spark, root, "documents"), benchmark_items(spark, root))


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "benchmark").select("item_id", F.col("text").alias("question"))


def chat_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that isn't an earlier snapshot of another, rendered for training."""
    return chat.render(read(spark, root, "conversations"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a web archive and read back from it."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid4().hex}"
    warc.write_archives(read(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document has."""
    return repeated_windows.remove_repeats(read(spark, root, "documents")).drop("kept")


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are near duplicates of each other."""
    return jaccard.near_duplicates(read(spark, root, "documents"))


def resembling_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the tenth of the documents drawn by it."""
    return resampling.resample(read(spark, root, "documents"), read(spark, root, "benchmark"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, and how tight the clusters are."""
    return pivot_clusters.cluster(read(spark, root, "embeddings"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids written to files for training and read back: where each document starts, and a checksum."""
    folder = f"{checkpoint_dir(spark)}/token-files-{uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    token_files.write_tokens(read(spark, root, "documents"), vocabulary, folder, END_OF_DOCUMENT)
    return token_files.checksums(token_files.read_tokens(spark, folder))
