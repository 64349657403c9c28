"""Cleans a table of documents for training and packs it into sequences.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last one returns where each piece of text goes. ``run`` writes each result
as Parquet to the session's shared folder and reads it for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortwx.llm import contamination, jaccard, packing, personal, toxicity
from mortwx.llm.storage import saved
from mortwx.operators.joins import prove_small


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are toxic more likely than not, by a model of the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return toxicity.without_toxic(docs, model)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``id`` is not among ``ids``, from ``row`` with all their columns."""
    return docs.join(prove_small(saved(ids)), "id", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group linked by 80 per cent shared five-word shingles."""
    # written, so that the numbers hold in every pass
    docs = saved(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("id")))
    groups = jaccard.similar_groups(docs.select("id", "row.text"), shingle_words=5, percent=80, id_col="id")
    return without(docs, groups.where("doc_id != component_id").select(F.col("doc_id").alias("id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    items = contamination.benchmark_questions(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    docs = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("id"))
    found = contamination.contaminated(docs.select("id", "row.text"), items, id_col="id")
    return without(docs, found.select(F.col("doc_id").alias("id")).distinct())


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind; the character count follows."""
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row")
    found = personal.masked(personal.personal_spans(docs.select(others, "text")))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return found.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return packing.packed_documents(docs, size=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table of documents and returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir))
    return docs
