"""One function per training-data job: ``(spark, tables_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mortwx.llm import clusters, contamination, jaccard, lengths, negatives, ngrams, packing, personal, quality, rans, substrings, toxicity
from mortwx.llm.storage import shared_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by 85 per cent shared four-word shingles."""
    return jaccard.similar_groups(_table(spark, tables_dir, "documents"), shingle_words=4, percent=85)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality.quality_verdicts(_table(spark, tables_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its score and overlaps."""
    items = contamination.benchmark_questions(_table(spark, tables_dir, "benchmark"))
    return contamination.contaminated(_table(spark, tables_dir, "documents"), items)


def best_fit_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    return packing.packed_documents(_table(spark, tables_dir, "documents"), size=2048)


def suffix_array_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to 50-byte strings of earlier ones."""
    return substrings.without_repeats(_table(spark, tables_dir, "documents"), span=50).drop("kept")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals for every context limit."""
    return lengths.context_totals(lengths.token_lengths(_table(spark, tables_dir, "documents")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labels of four fifths of the ids."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.toxicity(docs, model).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "worst_sentence")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token-id files and returns what reading them back gives."""
    path = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    rans.write_token_files(_table(spark, tables_dir, "documents"), path)
    read = rans.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, and the spans as text and as a hash."""
    found = personal.personal_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"), keep_text=False)

    def named(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = named(F.filter("spans", lambda s: s["kind"] != "secret"))
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(fixed, 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))


def hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector, with the label of every seventh moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(_table(spark, tables_dir, "embeddings").withColumn("label", label), lambda vec_id: vec_id % 100 == 0)


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors in eight clusters, after ten rounds."""
    return clusters.k_means(_table(spark, tables_dir, "embeddings"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by a model of the texts of four fifths of the ids."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    scored = ngrams.log_likelihoods(docs, ngrams.train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
