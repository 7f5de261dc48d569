"""The operators over the stored tables: each job takes the session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navstream.llm import (
    alignment,
    class_model,
    decontamination,
    html_extract,
    language_id,
    licences,
    nearest,
    packing,
    prefix_counts,
    quality_votes,
    simhash,
    token_files,
    whitening,
)
from navstream.sources.tables import read_table
from navstream.sources.workspace import new_run_folder

SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 4
FINGERPRINT_BITS = 4


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to coded files and report what is read back from them."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), tokenizer_file(), 2, path)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, whether they exceed a training sequence, and how much text fits in one."""
    docs = read_table(spark, folder, "documents")
    counts = prefix_counts.count_prefixes(docs, tokenizer_file(), budget=SEQUENCE_TOKENS)
    over = (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over, "fitting_chars")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file(), end_id=0, length=SEQUENCE_TOKENS)


def near_duplicate_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the near-duplicate group it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and in those of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.mark_benchmark_words(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("text", "doc_id", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "rejected")


def article_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length."""
    texts = html_extract.extract_articles(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, by a model learnt from six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    model = class_model.fit_class_model(docs.where(~held_out))
    scores = class_model.score_texts(docs.withColumn("held_out", held_out), model, keep=("doc_id", "held_out"))
    tokens = F.lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return scores.select("row.doc_id", "row.held_out", "n_tokens", "n_known", tokens, "base_score", "score")


def licence_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents, with the licence family of each."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in uncorrelated components of unit variance."""
    vectors = whitening.usable_vectors(read_table(spark, folder, "embeddings"))
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))


def judged_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document by the votes of simple rules, and whether to keep it."""
    return quality_votes.judge_texts(read_table(spark, folder, "documents")).drop("votes")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its matches are in the corpus."""
    path = new_run_folder(spark, "aligned-tokens")
    docs = read_table(spark, folder, "documents")
    alignment.align_texts(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model")).write.parquet(path)
    return alignment.rate_links(spark.read.parquet(path))
