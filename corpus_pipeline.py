"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then lines that much of a site repeats, near
duplicates but for one of each group, and passages that the corpus holds
before. What is left is packed into sequences of tokens. Each stage reads what
the one before it has written, so a run that breaks off loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from betaframe.llm.near_duplicates import drop_near_duplicates
from betaframe.llm.packing import pack_documents
from betaframe.llm.repeated_text import remove_repeats
from betaframe.llm.site_lines import drop_site_lines
from betaframe.llm.tables import read_table
from betaframe.llm.tokens import tokenizer_path
from betaframe.llm.toxicity import drop_toxic
from betaframe.plans.session import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _documents(docs: DataFrame) -> DataFrame:
    """The columns of the documents table, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject; the labels table teaches it."""
    return _documents(drop_toxic(docs, read_table(spark, sf_dir, "labels")))


def without_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that much of their source repeats."""
    return _documents(drop_site_lines(docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _documents(drop_near_duplicates(docs))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes that occur before."""
    return _documents(remove_repeats(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of at most 4096 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("site lines", without_site_lines),
    ("near duplicates", without_near_duplicates),
    ("repeated text", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; intermediate tables lie in the checkpoint folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for at, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{at + 1}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
