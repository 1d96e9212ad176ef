"""Prepares a text corpus for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)``,
docs being what the stage before kept, and returns the documents that it keeps,
with the same columns; the last returns the mixture, with ``epochs`` beside
them.  :func:`run` writes every stage's result as Parquet under the cluster's
shared folder and reads it back for the next one, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse.llm import contamination, language, mixing, secrets, simhash
from txpulse.llm.text import read_documents
from txpulse.session import scratch_path

# The identified language counts more than the given one from this mean probability
# on, in texts of at least so many characters.
CLEAR_LANGUAGE = 0.9
CLEAR_CHARS = 20


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text or letters and identify the language of every
    other text.  It fills missing languages and replaces those that the text clearly
    contradicts.  Where no document has a language, there is nothing to learn from
    and it stays null."""
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    network = language.train_language_network(docs)
    if network is None:
        return lettered
    found = language.language_column(network, F.col("text"))
    clear = (found["score"] >= CLEAR_LANGUAGE) & (F.length("text") >= CLEAR_CHARS)
    replaced = F.col("lang").isNull() | clear
    return lettered.withColumn("lang", F.when(replaced, found["lang"]).otherwise(F.col("lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return contamination.drop_contaminated(docs, read_documents(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by a mark."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose a mixture of half the tokens, even over text forms, languages and sources."""
    levels = {"form": mixing.text_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mixing.mix_sources(docs, levels)


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret redaction", redact_secrets),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
