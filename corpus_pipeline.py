"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage takes the documents that the one before it kept, and all but the last return the same
columns. :func:`run` writes what each stage returns as Parquet in the session's shared folder and
reads it again for the next, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import bpe, language, mixing, near_duplicates, secret_scan
from geopulse.llm.jobs import documents, tokenizer_file
from geopulse.llm.storage import stored

# A document goes if no language has this share of the probability.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without letters, and very short ones that suit several languages alike. A longer
    text in a language without labelled documents stays. The model learns from labelled documents;
    where there are none to learn from, every document with letters stays."""
    model = language.fit(docs.where(~language.held_out(F.col("doc_id"))), language.letter_pieces(tokenizer_file("piece_bpe_32k.model")))
    if not model.languages:
        return docs.where(language.has_letters(F.col("text")))
    found = docs.withColumn("__found", language.identifier(spark, model)("text"))
    known = (F.col("__found.lang_pred") != language.UNDETERMINED) & (F.col("__found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).drop("__found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces secrets by a mark; every document stays."""
    text = secret_scan.redact(F.col("text"), F.col("__secrets"))
    cleaned = secret_scan.find_secrets(docs, into="__secrets").withColumn("text", text)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks, in shuffled order."""
    return mixing.write_order(mixing.mix_sources(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the token ids of each text, and drops the text, which they decode to."""
    encode, _ = bpe.codec(spark, tokenizer_file("word_bpe_49k.json"))
    return docs.withColumn("token_ids", encode("text")).withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
