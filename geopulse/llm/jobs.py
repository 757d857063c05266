"""The operators applied to the tables of a data root: ``documents``, ``embeddings`` and others.

Each job reads its whole table and returns one row for each document or vector.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm import bpe, fingerprints, language, language_model, mixing, near_duplicates, repetition, secret_scan, sharding, token_counts, vectors
from geopulse.llm.neighbours import with_next
from geopulse.plans.common import table


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table(root, "documents"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encode, decode = bpe.codec(spark, tokenizer_file("word_bpe_49k.json", tokenizers))
    coded = documents(spark, root).select("doc_id", encode("text").alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"), F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, and whether it is the one to keep."""
    rows = near_duplicates.near_duplicates(documents(spark, root))
    every = rows.select("id", "group", "kept", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return every.select(F.col("id").alias("doc_id"), F.col("group").alias("group_id"), (F.col("kept") & (F.col("copy") == 1)).alias("kept"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mixed = mixing.mix_sources(documents(spark, root).select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.size("mix.shards") * F.col("mix.size")).alias("taken"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of those of known form, and all spans."""
    found = secret_scan.find_secrets(documents(spark, root).select("doc_id", "text"))
    kinds = F.transform("secrets", lambda x: x["kind"])
    count = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
             for i, (kind, *_) in enumerate(secret_scan.PATTERNS)]
    known = secret_scan.span_list(F.col("secrets"), len(secret_scan.PATTERNS))
    return found.select("doc_id", *count, F.sha2(known, 256).alias("base_sha256"), secret_scan.span_list(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Language of every document, by a model learned from two thirds of the labelled ones."""
    docs = documents(spark, root)
    held_out = language.held_out(F.col("doc_id"))
    model = language.fit(docs.where(~held_out), language.letter_pieces(tokenizer_file("piece_bpe_32k.model", tokenizers)))
    scored = docs.select("doc_id", held_out.alias("held_out"), language.identifier(spark, model)("text").alias("found"))
    return scored.select("doc_id", "held_out", "found.lang_pred", "found.score")


# UTF-8 bytes of the texts in a shard.
SHARD_BYTES = 16 << 20


def document_shards(spark: SparkSession, root: str, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of every document, with shards of at most ``limit`` bytes of text."""
    sharded = sharding.assign_shards(documents(spark, root).select("doc_id", "text"), limit)
    return sharded.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), "shard", "shard_bits")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last third comes from the next
    document, and how much the document's fingerprint is like the copy's and the next document's."""

    def compare(doc_id: int | None, text: str, following: str) -> tuple:
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        own, other, after = map(fingerprints.fingerprint, (text, edited, following))
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, own, other, fingerprints.likeness(own, other), fingerprints.likeness(own, after)

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return with_next(documents(spark, root), compare, schema)


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of every vector with those of nearly the same direction."""
    return vectors.link_vectors(spark.read.parquet(table(root, "embeddings")))


def unigram_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    pieces = token_counts.ranked_pieces(tokenizer_file("piece_bpe_32k.model", tokenizers))
    return documents(spark, root).select("doc_id", token_counts.token_counter(spark, pieces)("text").alias("n_tokens"))


def text_scores(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probability of every document by word frequencies and by an attention model, both learned
    from six sevenths of the documents."""
    return language_model.score_documents(spark, documents(spark, root), tokenizer_file("piece_bpe_32k.model", tokenizers))


def repetition_report(docs: DataFrame) -> DataFrame:
    """For every document of ``doc_id, text``: its number of runs, the longest one (of several, the one that
    starts first, then the one with the smallest period), and digests of all runs and of the text without
    their repeated words."""
    found = repetition.find_repetition(docs.select("doc_id", "text")).select("doc_id", "repetition.*")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    lines = F.concat_ws("", F.transform(listed, lambda line: F.concat(line, F.lit("\n"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"), F.expr("(1000 * longest.length) div (-longest.period)").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
