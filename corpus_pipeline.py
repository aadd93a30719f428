"""From raw documents to a training corpus, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it leaves, with
all their columns; ``folder`` holds the other tables. The result of each is
written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.boilerplate import remove_shared_lines
from fleetpulse.llm.decontaminate import benchmark_matches
from fleetpulse.llm.language import UNDETERMINED, identify_language, train_language_model
from fleetpulse.llm.mixing import mix_sources
from fleetpulse.llm.near_duplicates import near_duplicates
from fleetpulse.session import stored


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject texts without a recognisable language; fill in ``lang`` where it is missing."""
    model = train_language_model(docs)
    found = docs.withColumn("_found", identify_language(docs, model))
    known = found.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= 0.5))
    return known.withColumn("lang", F.coalesce("lang", "_found.lang")).drop("_found")


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave lines that ten or more sources share in one document; drop what is then empty."""
    cleaned = remove_shared_lines(docs)
    changed = F.col("_lines.removed") > 0
    left = cleaned.where(~changed | (F.trim(F.translate("text", "\t\r\n", "   ")) != ""))
    chars = F.when(changed, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", chars).drop("_lines")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(copies, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or nearly so."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    digest = F.sha2("text", 256).alias("_digest")  # equal texts repeat the same items
    found = benchmark_matches(docs.select(digest, "text"), benchmark).select("_digest").distinct()
    return docs.select("*", digest).join(stored(found, "benchmark-texts"), "_digest", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents so that the sources come to their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language", with_language),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made of the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
