"""Ready-to-run jobs over a folder of tables: ``documents`` (doc_id, text, lang, source, ...), ``embeddings``, ``pages``.

Each function takes a session and the folder and returns its result as a DataFrame. Files and intermediate tables go
to new folders under the session's checkpoint folder. The tokenizer is ``byte_bpe_50k.json`` in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.llm import (
    language, licenses, mixing, near_texts, near_vectors, packing, phrases, repeats, secret_scan, token_files, top_k,
    url_filter, vector_codes,
)
from viewlytics.session import scratch_path
from viewlytics.sources.tables import read_table


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as flat token files and read each document's place and checksum back."""
    documents = read_table(spark, folder, "documents")
    manifest = token_files.write_token_files(documents, tokenizer_file(), scratch_path(spark, "tokens"), end_id=0)
    return token_files.read_token_files(manifest)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that each source weighs the square root of its size."""
    return mixing.mix(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents, by kind and place."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector."""
    return top_k.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word sequences overlap by 0.8 or more."""
    return near_texts.near_texts(read_table(spark, folder, "documents")).select(
        "doc_id", "class_id", "n_links", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence and rights notices in all documents."""
    return licenses.find_notices(read_table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without the 400-byte strings that occur more than once, as ``text`` too.

    Where a cut splits a character, ``text`` has a replacement mark.
    """
    left = repeats.remove_repeats(read_table(spark, folder, "documents"), with_kept=True)
    return left.select("*", F.make_valid_utf8(F.col("kept").cast("string")).alias("text")).drop("kept")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.find_phrases(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to leave out of a corpus, by their addresses alone."""
    model = url_filter.fit(url_filter.labelled_urls(spark))
    return url_filter.judge(read_table(spark, folder, "pages"), model)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors as codes of four bytes, and what that loses."""
    return vector_codes.code_report(read_table(spark, folder, "embeddings"))
