"""Features of the failure model.

Four category columns are encoded with dictionaries fitted on the cleaned
history: distinct values (null written ``'nan'``) sorted in binary text order
and numbered from 0.  Labels absent from a dictionary get one extra code, the
dictionary's size.  Time features are the validated hour, the minute, the day
and the month.  Any missing feature is -999.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txpulse import schema as S

MISSING = -999
NULL_LABEL = "nan"
ENCODED = [f"{c}_encoded" for c in S.CATEGORY_COLUMNS]
TIME_FEATURES = [S.HOUR, S.MINUTE, S.DAY, S.MONTH]
FEATURES = ENCODED + TIME_FEATURES


def category_labels(df: DataFrame, columns=tuple(S.CATEGORY_COLUMNS)) -> DataFrame:
    """``(column_name, label)`` for every value of the category columns, null
    written as ``'nan'``."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(NULL_LABEL)).alias("label"))
        for c in columns])).alias("kv")).select("kv.*")


def category_codes(cleaned: DataFrame, columns=tuple(S.CATEGORY_COLUMNS)) -> DataFrame:
    """The dictionaries: ``column_name, label, code`` with codes 0..n-1 per
    column in binary text order of the labels.  Distinct labels are found by a
    partially aggregated group-by; the numbering runs over them only."""
    distinct = category_labels(cleaned, columns).distinct()
    w = Window.partitionBy("column_name").orderBy("label")
    return distinct.select("column_name", "label", (F.row_number().over(w) - 1).cast("int").alias("code"))


def indexer_from_codes(codes: DataFrame, columns=tuple(S.CATEGORY_COLUMNS)) -> list[StringIndexerModel]:
    """Fitted ``StringIndexerModel`` stages holding the dictionaries, one per
    column so that an unseen label maps to its own dictionary's size.  A saved
    model carries its dictionaries, so their labels (one per distinct category
    value) reach the driver here; :func:`encode` does without."""
    rows = codes.orderBy("column_name", "code").collect()
    labels = {c: [] for c in columns}
    for r in rows:
        labels[r["column_name"]].append(r["label"])
    return [StringIndexerModel.from_labels(labels[c], inputCol=f"_label_{c}", outputCol=f"_index_{c}",
                                           handleInvalid="keep")
            for c in columns]


PREPARE_STATEMENT = (
    "SELECT *, " + ", ".join(f"coalesce({c}, '{NULL_LABEL}') AS _label_{c}" for c in S.CATEGORY_COLUMNS)
    + " FROM __THIS__")

FINISH_STATEMENT = (
    "SELECT *, " + ", ".join(f"CAST(_index_{c} AS INT) AS {c}_encoded" for c in S.CATEGORY_COLUMNS)
    + ", " + ", ".join(f"coalesce(CAST({t} AS INT), {MISSING}) AS _f_{t}" for t in TIME_FEATURES)
    + " FROM __THIS__")

# Names of the assembled inputs, in model order: codes, then filled time parts.
ASSEMBLED = ENCODED + [f"_f_{t}" for t in TIME_FEATURES]


def encode(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the four ``*_encoded`` codes to rows with the category columns, by
    joins with the dictionaries; a label that is not there gets the dictionary's size."""
    sizes = {r["column_name"]: r["count"] for r in codes.groupBy("column_name").count().collect()}
    out = df
    for c in S.CATEGORY_COLUMNS:
        entries = codes.filter(F.col("column_name") == c).select(F.col("label").alias("_label"), F.col("code").alias("_code"))
        out = (out.join(entries, F.coalesce(F.col(c), F.lit(NULL_LABEL)) == F.col("_label"), "left")
               .withColumn(f"{c}_encoded", F.coalesce("_code", F.lit(sizes.get(c, 0)))).drop("_label", "_code"))
    return out


def feature_matrix(cleaned: DataFrame, codes: DataFrame, label: str | Column = S.ROW_ID,
                   with_target: bool = True) -> DataFrame:
    """``label, [target,] <8 features>``: codes and time parts, -999 for missing."""
    enc = encode(cleaned, codes)
    cols = [F.col(label) if isinstance(label, str) else label]
    if with_target:
        cols.append((~F.col(S.RESPONSE).eqNullSafe(F.lit(0))).cast("int").alias(S.TARGET))
    cols += [F.coalesce(F.col(c), F.lit(MISSING)).cast("int").alias(c) for c in ENCODED]
    cols += [F.coalesce(F.col(t).cast("int"), F.lit(MISSING)).alias(t) for t in TIME_FEATURES]
    return enc.select(*cols)


def holdout_flag(label_col: str = S.ROW_ID, seed: int = 42, test_share: float = 0.25):
    """1 for holdout rows: a seeded 64-bit hash of the row label, so the split is
    the same on every run and under any partitioning or file order."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(label_col)), F.lit(1_000_000))
    return (bucket < int(test_share * 1_000_000)).cast("int")


def holdout_split(cleaned: DataFrame, seed: int = 42, test_share: float = 0.25) -> DataFrame:
    """``row_id, is_test`` for every cleaned row."""
    return cleaned.select(S.ROW_ID, holdout_flag(S.ROW_ID, seed, test_share).alias("is_test"))


def unseen_labels(batch: DataFrame, codes: DataFrame, columns=tuple(S.CATEGORY_COLUMNS)) -> DataFrame:
    """Per column, batch labels absent from its dictionary, with how many rows
    carry each."""
    labels = category_labels(batch, columns)
    known = codes.select("column_name", "label")
    missing = labels.join(known, ["column_name", "label"], "left_anti")
    return missing.groupBy("column_name", "label").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))


# Features of the short form used when no feature list is given: codes, day, month.
SHORT_FEATURES = ENCODED + [S.DAY, S.MONTH]


def align_features(encoded: DataFrame, feature_names: list[str] | None = None, keep=()) -> DataFrame:
    """Features in the order a model expects: every name in
    ``feature_names`` (absent ones as -999, missing values -999).  Without a
    list, the short form: the codes present, then day and month if present."""
    if feature_names is None:
        feature_names = [c for c in SHORT_FEATURES if c in encoded.columns]
    cols = [F.col(k) for k in keep]
    for name in feature_names:
        value = F.col(name).cast("int") if name in encoded.columns else F.lit(None).cast("int")
        cols.append(F.coalesce(value, F.lit(MISSING)).alias(name))
    return encoded.select(*cols)


def feature_counts(cleaned: DataFrame, codes: DataFrame, rows: str, missing: str) -> DataFrame:
    """``feature, value`` with how many rows hold the value and how many of them lack the input."""
    features = feature_matrix(cleaned, codes, F.struct(*S.CATEGORY_COLUMNS).alias("texts"), with_target=False)
    absent = {f"{c}_encoded": F.col(f"texts.{c}").isNull() for c in S.CATEGORY_COLUMNS}
    return features.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"),
                 absent.get(f, F.col(f) == MISSING).cast("long").alias("absent"))
        for f in FEATURES])).alias("f")).groupBy("f.feature", "f.value").agg(
            F.count(F.lit(1)).alias(rows), F.sum("f.absent").alias(missing))


def feature_drift(history: DataFrame, batch: DataFrame, codes: DataFrame) -> DataFrame:
    """Per feature, the share of missing inputs in both sets of cleaned rows and
    how far their mixes of values are apart: 0 for equal mixes, 1 for no common
    value.  A set without rows makes its own share and the drift null."""
    counts = feature_counts(history, codes, "_h", "_h_missing").unionByName(
        feature_counts(batch, codes, "_b", "_b_missing"), allowMissingColumns=True)
    # One more row for each feature, which counts nothing, so that all are reported.
    every = history.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, FEATURES))).alias("feature"))
    sums = ["_h", "_h_missing", "_b", "_b_missing"]
    values = counts.unionByName(every, allowMissingColumns=True).groupBy("feature", "value").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    whole = Window.partitionBy("feature")
    apart = F.abs(F.try_divide("_h", F.sum("_h").over(whole)) - F.try_divide("_b", F.sum("_b").over(whole)))
    return values.withColumn("_apart", apart).groupBy("feature").agg(
        F.try_divide(F.sum("_h_missing"), F.sum("_h")).alias("history_missing"),
        F.try_divide(F.sum("_b_missing"), F.sum("_b")).alias("batch_missing"),
        (F.sum("_apart") / 2).alias("drift"))
