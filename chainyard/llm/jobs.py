"""One function of ``(spark, folder)`` for each operator, over a folder's whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chainyard.llm import (
    exact_dedup,
    language_model,
    line_dedup,
    packing,
    passages,
    personal_data,
    sentencepiece_codec,
    simhash,
    sketches,
    source_divergence,
    toxicity,
    vector_search,
    whitening,
)
from chainyard.llm.tables import table

#: A quarter of the documents is left out where toxicity is learnt, a tenth where language is.
LEARN_TOXICITY, NOT_LANGUAGE = "crc32(string(doc_id)) % 4 <> 2", "crc32(string(doc_id)) % 10 = 0"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents", "doc_id", "text")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without runs of three or more lines, or 50 or more words, that came before."""
    return line_dedup.without_repeated_lines(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: 3-word shingles, 2 bits at most."""
    return simhash.simhash_components(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that an earlier document has too."""
    return passages.repeated_passages(documents(spark, folder))


def sentencepiece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as SentencePiece ids, decoded again to compare."""
    return sentencepiece_codec.encoded_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The spans of personal data in all documents."""
    return personal_data.personal_data(documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest of all embeddings to each whose id is divisible by 100."""
    vectors = table(spark, folder, "embeddings", "vec_id", "embedding")
    return vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of all documents, compared with an edited copy and the next document."""
    return sketches.document_fingerprints(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of all documents, learnt from nine tenths of them."""
    return language_model.scored_documents(documents(spark, folder), NOT_LANGUAGE)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of all documents, learnt from three quarters of the labels."""
    labels = table(spark, folder, "labels", "doc_id", "toxic")
    return toxicity.toxicity(documents(spark, folder), labels, LEARN_TOXICITY)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.packed_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their terms, over all documents."""
    return source_divergence.source_divergence(table(spark, folder, "documents", "lang", "source", "text"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their four leading components, scaled to unit variance."""
    return whitening.whitened(table(spark, folder, "embeddings", "vec_id", "embedding"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the one that stays of those with equal text."""
    return exact_dedup.equal_documents(documents(spark, folder))
