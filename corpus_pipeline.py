"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of stored tables;
all but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navstream.llm import decontamination, jobs, language_id, packing, simhash
from navstream.sources.tables import read_table
from navstream.sources.workspace import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are in none of the languages of the labelled documents, or have no letter."""
    found = language_id.identify_languages(docs, language_id.fit_languages(docs))
    return found.where("not rejected").select("row.*")


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the same one in every run.

    Documents are told apart by id and text, so unlike texts that share an id, or have none, all stay.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("doc_id").alias("given_id"), F.struct("*").alias("row"))
    groups = simhash.near_duplicate_groups(
        keyed.select("doc_id", "row.text"), jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS
    )
    first = groups.where("doc_id = component_id").select("doc_id")
    return keyed.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "given_id"]).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.mark_benchmark_words(docs, read_table(spark, folder, "benchmark"))
    return found.where("n_hit = 0").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(), end_id=0, length=jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_run_folder(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
