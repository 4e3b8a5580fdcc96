"""From raw documents to packed training sequences.

Each stage reads what its predecessor kept, as Parquet in the shared folder, so a lost executor or a stopped run costs one stage at
most. All stages but the last keep the columns of the documents. Rows that share a doc_id but not the text stay or go together in
the near-duplicate stage and are judged one by one in the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import with_benchmark_hits
from tessera.llm.divergence import language_references, quality_verdict
from tessera.llm.near_duplicates import similar_documents
from tessera.llm.packing import pack_documents
from tessera.llm.tokens import default_tokenizer
from tessera.llm.toxicity import toxicity_of, train
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and lie close to their language's histograms."""
    verdict = quality_verdict(language_references(docs))
    return docs.where(verdict("text")["kept"])


def keep_clean_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half, by a model of the labelled ones."""
    score = toxicity_of(train(docs, read_table(spark, tables_dir, "labels", "doc_id", "toxic")))
    return docs.where(score("text")["score"] < 0.5)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every class of near duplicates, and one row for each id and text.

    Rows without an id take part under a number made from their text, which is above 2^62 so that documents with an id go first.
    """
    name = "number"
    while name in docs.columns:
        name += "_"
    made = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    numbered = docs.withColumn(name, F.coalesce(F.col("doc_id").cast("long"), made))
    classes = similar_documents(numbered.select(F.col(name).alias("doc_id"), "text"))
    others = classes.where("class_id != doc_id").select(F.col("doc_id").alias(name)).distinct()
    return numbered.join(others, name, "left_anti").dropDuplicates([name, "text"]).drop(name)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    name = "benchmark_hits"
    while name in docs.columns:
        name += "_"
    hits = with_benchmark_hits(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"), name)
    return hits.where(F.col(name)["n_hit"] == 0).drop(name)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the kept documents in sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", keep_clean_language),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_dir(spark, "pipeline-stage")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
