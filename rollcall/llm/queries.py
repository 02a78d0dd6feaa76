"""The corpus operators over a folder of tables, each a function of ``(spark, data_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import contamination
from .fingerprints import fingerprint_edits
from .language import identify_language, language_profiles
from .language_model import score_texts
from .packing import pack_tokens
from .secret_scan import scan_secrets, span_report
from .similarity_join import link_similar
from .source_mix import mix_sources
from .tables import SharedTables
from .token_counts import count_tokens
from .token_files import read_token_files, write_token_files
from .toxicity import learn_toxicity, score_toxicity
from .vector_codes import compress_vectors, compression_report


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share most of their word 5-grams."""
    return link_similar(_table(spark, folder, "documents"), count_links=False)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of the evaluation benchmark, with the share of their words."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), "contaminated")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, folder, "documents")
    found = identify_language(docs, language_profiles(docs.filter(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in documents, with copied examples told apart by their number of sources."""
    return span_report(scan_secrets(_table(spark, folder, "documents")))


def length_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of documents within a budget of tokens, an end after each document included."""
    return pack_tokens(_table(spark, folder, "documents"), _tokenizer())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a context of 2,048."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer())


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents, reads them back and reports each document's place and checksum."""
    path = SharedTables(spark).path("token-ids")
    write_token_files(_table(spark, folder, "documents"), path, _tokenizer(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return fingerprint_edits(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    found = score_toxicity(docs, learn_toxicity(docs, labels.filter(_fold(5) != 0)))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents under a model of four fifths of them."""
    found = score_texts(_table(spark, folder, "documents"), training=_fold(5) != 1)
    return found.withColumn("held_out", _fold(5) == 1).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight one-byte codes, with what the compression loses per vector and label."""
    return compression_report(*compress_vectors(_table(spark, folder, "embeddings")))


def balanced_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents whose sources count once, twice or three times, in turn."""
    return mix_sources(_table(spark, folder, "documents"), weight="(number - 1) % 3 + 1")
