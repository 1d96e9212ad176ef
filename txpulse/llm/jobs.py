"""Jobs over a data folder's ``documents``: each takes ``(spark, data_dir)`` and
returns one row for each document, with its ``doc_id``.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source), and for
some jobs ``labels.parquet`` (doc_id, quality, toxic) and ``benchmark.parquet``
(item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse.llm import collocations, contamination, fill_middle, language, licenses, mixing, quality_net
from txpulse.llm import quality_rules, repeated_phrases, secrets, sharding, simhash
from txpulse.llm.text import read_documents

#: Labels (under 50 bytes each) that may be broadcast.
BROADCAST_LABELS = 5_000_000

#: A score from this on predicts label 1.
GOOD_SCORE = 0.7


def _remainder(folds: int) -> Column:
    """Fold of a document, from 0, by a checksum of its id; null for a null id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(_remainder(folds) == fold, F.lit(False)).alias("held_out")


def _beside_texts(rows: DataFrame) -> DataFrame:
    """Labels to be joined to documents: broadcast as long as they are few, so
    that the texts stay where they are."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_LABELS else rows


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = read_documents(spark, data_dir)
    network = language.train_language_network(documents.where(_remainder(5) != 0))
    found = language.language_column(network, F.col("text"))
    return documents.select("doc_id", _held_out(5, 0), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a reader would label a document good, learned from three
    quarters of the labels; ``predicted`` is 1 from a score of 0.7 on."""
    documents = read_documents(spark, data_dir)
    labels = read_documents(spark, data_dir, "labels").select("doc_id", "quality")
    labelled = documents.select("doc_id", "text").join(_beside_texts(labels.where(_remainder(4) != 2)), "doc_id")
    network = quality_net.train_quality_network(labelled)
    score = quality_net.quality_score(network, F.col("text"))
    return documents.select("doc_id", _held_out(4, 2), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    report = contamination.contamination_report(read_documents(spark, data_dir),
                                                read_documents(spark, data_dir, "benchmark"))
    return report.select("doc_id", "n_words", "n_hit", "n_items",
                         _sha256(F.array_join("items", ",")).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is kept; documents labelled
    good and not toxic are the trusted texts."""
    documents = read_documents(spark, data_dir)
    good = read_documents(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    trusted = documents.select("doc_id", "text").join(_beside_texts(good), "doc_id", "left_semi")
    return quality_rules.apply_quality_rules(documents, trusted).select("doc_id", "rules.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mixture of half the corpus's tokens: long and
    short texts, then languages, then sources in equal shares as far as their
    texts reach, each text used at most four times."""
    levels = {"form": mixing.text_form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix_sources(read_documents(spark, data_dir), levels)
    return mixed.select("doc_id", "lang", "source", "n_chars", "epochs")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, as ``kind:start:end`` in characters."""
    rows = read_documents(spark, data_dir).select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"] != "novel")
    return rows.select("doc_id", count("assign"), count("access"), count("hex"),
                       _sha256(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    rows = licenses.scan_licenses(read_documents(spark, data_dir).select("doc_id", "text"))
    starts = F.transform("name_places", lambda p: p["start"]).cast("array<long>")
    named = F.transform("name_places", lambda p: p["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return rows.select("doc_id", "n_words", F.size("name_places").cast("long").alias("n_base"),
                       F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                       listed(named).alias("base_labels"), listed(F.concat(named, "notice_labels")).alias("labels"),
                       "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages that an earlier document
    has as well, and a digest of the words left."""
    rows = repeated_phrases.remove_repeated_passages(read_documents(spark, data_dir))
    return rows.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(F.col("row_id").alias("doc_id"),
                         F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, with digests of the
    result and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(F.col("text"), F.col("doc_id"))
    rows = read_documents(spark, data_dir).select("doc_id", made.alias("made"))
    return rows.select("doc_id", F.col("made.units").alias("n"), "made.form", "made.prefix_chars", "made.middle_chars",
                       _sha256(F.col("made.output")).alias("output_sha256"),
                       _sha256(fill_middle.restore_text(F.col("made.output"), F.col("made.form"))).alias("restored_sha256"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together more often than chance has it."""
    return collocations.collocations(read_documents(spark, data_dir))


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in eight shards of equal bytes, cut along language and
    length.  Copies of a text share both, so they stay together unless a cut runs
    through them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_documents(spark, data_dir).select(
        "doc_id", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    dimensions = {"lang": sharding.text_position(F.col("lang")), "length": F.log2("size")}
    sharded = sharding.shard_by_metadata(rows, dimensions, F.col("size"), group=F.col("text_crc32"), shards=8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
