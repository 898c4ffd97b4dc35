"""Prepare a corpus for training: from raw documents to packed sequences, in five stored stages.

``STAGES`` lists the stages in order. Each takes a session, the documents that the stage before it kept, and the
folder of tables, and returns a DataFrame. All but the last return the columns of ``documents``. ``run`` applies them
to ``<folder>/documents.parquet``; every result is written as Parquet and read back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlytics.llm.jobs import tokenizer_file
from viewlytics.llm.language import UNKNOWN, fit, is_held_out, language_of
from viewlytics.llm.mixing import mix
from viewlytics.llm.near_texts import one_of_each
from viewlytics.llm.packing import pack
from viewlytics.llm.secret_scan import redact_secrets
from viewlytics.llm.storage import stored
from viewlytics.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, which are in no language, and fill in the language where ``lang`` is null.

    Texts in a language that the network has not learned stay: it can't tell them from the likeliest of those it knows.
    """
    network = fit(docs, ~is_held_out(F.col("doc_id")))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")).withColumn(
        "found", language_of(F.col("row.text"), network))
    language = F.coalesce("row.lang", F.nullif("found.lang", F.lit(UNKNOWN)))
    # Without any labelled text there is no network, and letters alone decide.
    kept = found.where(F.col("found.lang") != UNKNOWN if network.languages else F.col("row.text").rlike(r"\p{L}"))
    return kept.select(*[language.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to the sources' target weights and deal them out at random."""
    number = max(docs.columns, key=len) + "_copy"  # longer than any name there is
    return mix(docs, number=number).select(*[F.col(f"`{c}`") for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts, in the order they were dealt, into sequences of at most 2048 ids."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate texts", keep_one_of_each),
    ("secret scan", remove_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
