"""Jobs over a folder of tables: each applies one operator to all rows of one table.

``documents`` has doc_id, text, lang and source, ``benchmark`` has text,
``pages`` has page_id and url, ``embeddings`` has vec_id and embedding. Files of tokenizers are read from the folder that the environment
variable TOKENIZER_DIR names on every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewise.llm import (
    bpe, divergence, importance, language, neighbours, packing, personal_data, quality, repetition, secret_scan, simhash,
    token_files, url_filter,
)
from cyclewise.session import new_run_dir
from cyclewise.sources.tables import load

TOKENIZER = "$TOKENIZER_DIR/byte_bpe_50k.json"
RANKS = "$TOKENIZER_DIR/byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2
#: Characters per training sequence, about a thousand tokens.
SEQUENCE = 4096
#: Hosts and paths of pages to leave out or to keep whatever else is known of them.
URL_RULES = [
    (url_filter.BLOCK, "net/"), (url_filter.ALLOW, "example.net/en/"),
    (url_filter.BLOCK, "example.com/de/"), (url_filter.ALLOW, "org/fr/"),
]


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data(load(spark, folder, "documents"))


def write_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents into packed id files and report what the files hold of each."""
    path = f"{new_run_dir(spark, 'token-ids')}/segments"
    token_files.write(load(spark, folder, "documents"), path, TOKENIZER, END_OF_DOCUMENT)
    return token_files.documents(spark, path)


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents by their length in characters; copies of one text are a duplicate cluster."""
    return packing.pack(docs, F.length("text"), F.xxhash64("text"), SEQUENCE)


def packed_apart(docs: DataFrame) -> DataFrame:
    """As ``packed_sequences``, with every group of near-identical documents as one duplicate cluster."""
    path = f"{new_run_dir(docs.sparkSession, 'packing')}/groups"
    row = F.struct("doc_id", "source", F.length("text").alias("total")).alias("row")
    groups = simhash.near_duplicates(docs.select(row, "text"), key="row")
    groups.select("row.*", F.xxhash64("component_id").alias("group")).write.parquet(path)
    grouped = docs.sparkSession.read.parquet(path)
    return packing.pack(grouped, F.col("total"), F.col("group"), SEQUENCE)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence each document goes to, and where in it."""
    return packed_apart(load(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text, learned without labelled data."""
    return quality.quality(load(spark, folder, "documents"))


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return bpe.encode_and_decode(load(spark, folder, "documents"), RANKS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-identical documents that each belongs to."""
    return simhash.near_duplicates(load(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return neighbours.nearest(load(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds keys, passwords and other secrets."""
    return secret_scan.secrets(load(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    return language.languages(load(spark, folder, "documents"))


def measure_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """How repetitive each document is, and whether to keep it."""
    return repetition.repetition(load(spark, folder, "documents"))


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL."""
    return url_filter.judged(load(spark, folder, "pages"), URL_RULES)


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence.divergence(load(spark, folder, "documents"))


def draw_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, those most like the texts of ``benchmark`` preferred."""
    return importance.resampled(load(spark, folder, "documents"), load(spark, folder, "benchmark"))
