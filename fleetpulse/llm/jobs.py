"""Jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    alignment,
    boilerplate,
    decontaminate,
    hmm,
    language,
    mixing,
    near_duplicates,
    packing,
    passages,
    surrogates,
    top_k,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether the checksum of an id, written as text, falls into ``part`` of ``parts``.

    A null id does not.
    """
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    apart = held_out(F.col("doc_id"), 3, 1)
    model = language.train_language_model(docs.where(~apart))
    found = docs.select("doc_id", apart.alias("held_out"), language.identify_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixed corpus holds, beside its source's target."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mixing.assign_copies(docs)
    return mixed.select(
        "doc_id",
        "_mix.size",
        "_mix.source_size",
        "_mix.target",
        (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by four-word shingles; one document of each is kept."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    groups = near_duplicates.near_duplicates(docs, size=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words or more that came before."""
    kept = passages.remove_repeated_passages(_read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a language model learned from nine tenths of them."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return hmm.score_texts(docs.withColumn("held_out", held_out(F.col("doc_id"), 10, 0)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = _read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_k.exact_top_k(vectors, F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each passage of a document that repeats a benchmark item."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    return decontaminate.benchmark_matches(docs, _read(spark, folder, "benchmark"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "source")
    cleaned = boilerplate.remove_shared_lines(docs)
    return cleaned.select("doc_id", F.col("_lines.total").alias("n_lines"), F.col("_lines.removed").alias("n_removed"), "text")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document lies in training sequences of 1,024 tokens, and a checksum of it."""
    packed = packing.pack_documents(_read(spark, folder, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return alignment.alignment_statistics(_read(spark, folder, "documents"))


def texts_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data and credentials replaced by surrogates."""
    return surrogates.replace_personal_data(_read(spark, folder, "documents").select("doc_id", "text"), "corpus")
