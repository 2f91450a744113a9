"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of tables. All but the last return documents with
their columns; what a stage returns is written to Parquet before the next one
reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm import jobs, language, personal_data, quality, simhash
from cyclewise.session import new_run_dir
from cyclewise.sources.tables import load


#: Set before document columns while an operator adds its own, which may have the same names.
OWN = "document "


def _apart(docs: DataFrame) -> DataFrame:
    return docs.toDF(*[OWN + c for c in docs.columns])


def _documents(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Only the columns of ``docs``, under their names and as they were."""
    return df.select([F.col(f"`{OWN}{c}`").alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.with_quality(_apart(docs), quality.train(docs), OWN + "text")
    return _documents(scored.where("kept"), docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of no known language; the given language of the others stays."""
    found = language.with_language(_apart(docs), language.train(docs), OWN + "text")
    return _documents(found.where("accepted"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-identical documents, keep the one with the smallest id.

    Exactly one row of a group stays: one without an id only if none has any,
    and one of those that share the smallest id.
    """
    path = f"{new_run_dir(spark, 'numbered')}/documents"
    number = F.monotonically_increasing_id().alias("number")
    # written, as numbers can differ when rows are computed again
    docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number)).write.parquet(path)
    numbered = spark.read.parquet(path)
    groups = simhash.near_duplicates(numbered, key="_row")
    first = groups.where(F.col("_row.number") == F.col("component_id.number")).select(F.col("_row.number").alias("_first"))
    return numbered.join(first, F.col("_row.number") == F.col("_first"), "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by their kind and count the characters anew."""
    masked = _documents(personal_data.masked(_apart(docs), OWN + "text"), docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents to training sequences."""
    return jobs.packed_sequences(docs)


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents of ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
