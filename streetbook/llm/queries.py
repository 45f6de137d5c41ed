"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size

from streetbook.llm import (
    bpe,
    extraction,
    languages,
    line_rules,
    minhash,
    neighbours,
    packing,
    passages,
    site_quality,
)
from streetbook.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
PAD_TOKEN_ID = 0

# Hold out 20% of the documents from training to evaluate the language model's accuracy.
_IS_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def corpus_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the corpus tokenizer's vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = corpus_vocabulary()
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(bpe.decode(col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extraction.extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents using the corpus tokenizer and return each chunk with a checksum in place of its token ids."""
    return packing.pack_documents(
        docs, corpus_vocabulary(), END_OF_DOCUMENT_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Build the sequences described by :func:`packing_manifest`, with their token ids and chunk lengths."""
    return packing.assemble_sequences(
        packing.pack_documents(docs, corpus_vocabulary(), END_OF_DOCUMENT_ID),
        PAD_TOKEN_ID,
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its text with failing lines removed, and whether it passes the filter."""
    return line_rules.assess_quality(read_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter("vec_id % 20 = 0"), embeddings
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, returning the text and the removed spans."""
    return passages.find_duplicate_passages(read_table(spark, data_dir, "documents"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = languages.identify_languages(
        docs, languages.train_language_model(docs.filter(f"NOT {_IS_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score", "mixture"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents have no URL, so ``source`` serves as the host and ``lang`` as the path."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return site_quality.score_quality(docs, labels, host="source", path="lang")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return minhash.find_duplicate_groups(read_table(spark, data_dir, "documents"))
