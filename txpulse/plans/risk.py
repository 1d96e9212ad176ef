"""The risk jobs: dictionaries, features, split, the boosted-tree failure model,
its evaluation, batch and history scoring, alerts and the end-to-end run.

Queries that need the model share one fit per data folder: the first trains
and saves it under the cluster's shared folder (``spark.checkpoint.dir``), the
others load it.  Training itself is deterministic (seeded sampling, seeded
hash split).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.model import alerts as AL
from txpulse.model import evaluate as EV
from txpulse.model import features as FE
from txpulse.model import explain
from txpulse.model.alerts import now_iso
from txpulse.model.train import DEFAULT_PARAMS, PROBABILITY, FailureModel, Training, fit_failure_model
from txpulse.functions import normalize_type, utc_day
from txpulse.operators.clean import clean_rows, clean_transactions
from txpulse.plans import inputs
from txpulse.plans import sql_fragments as Q
from txpulse.session import (
    code_fingerprint, files_fingerprint, run_tag, scratch_path, shared_folder, written_table,
)
from txpulse.sources.json_lines import json_lines_sink
from txpulse.sources.tables import lacking_columns, path_exists, read_score_batch, table_path

_LOADED: dict[tuple[int, str], FailureModel] = {}
_FRAMES: dict[tuple[int, str], DataFrame] = {}


def cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(inputs.trx_log(spark, data_dir))


def model_path(spark: SparkSession, data_dir: str, params: dict | None = None) -> str:
    """Where the model fitted on the present history of ``data_dir`` with ``params`` is kept."""
    history = files_fingerprint(spark, table_path(data_dir, inputs.TRX_LOG))
    key = repr((os.path.abspath(data_dir), history, sorted({**DEFAULT_PARAMS, **(params or {})}.items()), code_fingerprint()))
    return f"{shared_folder(spark)}/txpulse/{run_tag(spark)}/models/{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def train_and_save(cleaned: DataFrame, path: str, params: dict | None = None) -> Training:
    training = fit_failure_model(cleaned, params)
    training.model.save(path)
    return training


def failure_model(spark: SparkSession, data_dir: str, params: dict | None = None) -> FailureModel:
    """The failure model of ``data_dir``: loaded if already saved, else trained
    on the cleaned history and saved."""
    path = model_path(spark, data_dir, params)
    cached = _LOADED.get((id(spark), path))
    if cached is not None:
        return cached
    if FailureModel.saved(spark, path):
        model = FailureModel.load(spark, path)
    else:
        training = train_and_save(cleaned_history(spark, data_dir), path, params)
        model = FailureModel.load(spark, path)
        # The training frame (features, label, split) is a written table: reuse it.
        _FRAMES[(id(spark), path)] = training.data
    _LOADED[(id(spark), path)] = model
    return model


def labelled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """``row_id, target, is_test, features`` of the cleaned history for the
    data folder's model (the training frame when it was fitted in this session)."""
    model = failure_model(spark, data_dir)
    frame = _FRAMES.get((id(spark), model_path(spark, data_dir)))
    return frame if frame is not None else model_frame(model, cleaned_history(spark, data_dir))


def model_frame(model: FailureModel, cleaned: DataFrame) -> DataFrame:
    """``row_id, target, is_test, features`` for cleaned rows, through the saved
    pipeline's preparation stages."""
    from pyspark.ml import PipelineModel
    prep = PipelineModel(stages=model.pipeline.stages[:-1]).transform(cleaned)
    return prep.select(S.ROW_ID, (~F.col(S.RESPONSE).eqNullSafe(F.lit(0))).cast("int").alias(S.TARGET),
                       FE.holdout_flag(S.ROW_ID).alias("is_test"), "features")


def holdout_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with target, failure probability and predicted class."""
    model = failure_model(spark, data_dir)
    frame = labelled_frame(spark, data_dir).filter(F.col("is_test") == 1)
    scored = model.trees_model.transform(frame)
    p = vector_to_array("probability")[1]
    return scored.select(S.ROW_ID, S.TARGET, p.alias("probability"), (p > 0.5).cast("int").alias("prediction"))


# ---- dictionaries and features ------------------------------------------------------------

def history_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dictionaries of the cleaned history.

    Repeat removal drops only rows whose every value another row also has, so
    the distinct values of each column are those of the raw log with the type
    clean-up applied; reading them there skips the repeat-removal shuffle."""
    raw = inputs.trx_log(spark, data_dir)
    return FE.category_codes(raw.select(*[normalize_type(c).alias(c) if c == S.TYPE else F.col(c)
                                          for c in S.CATEGORY_COLUMNS]))


def category_codes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Integer codes of channel, device, transaction code and type, fitted on
    the cleaned history and saved as the model's dictionaries in ``out`` or a
    fresh folder under the shared one."""
    out = out or scratch_path(spark, "category-codes")
    history_codes(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure label and the eight ordered features of every cleaned transaction."""
    return FE.feature_matrix(cleaned_history(spark, data_dir), category_codes(spark, data_dir))


def cleaned_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring batch with the per-row cleaning of the history (no repeat removal)."""
    return clean_rows(inputs.score_batch(spark, data_dir), [S.REQUEST_ID])


def score_batch_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ordered features of the scoring batch; unseen labels get the
    dictionary size, missing parts -999."""
    return FE.feature_matrix(cleaned_batch(spark, data_dir), category_codes(spark, data_dir),
                             label=S.REQUEST_ID, with_target=False)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model input of the scoring batch has moved from the history."""
    return FE.feature_drift(cleaned_history(spark, data_dir), cleaned_batch(spark, data_dir),
                            category_codes(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned transaction's side of the 25% holdout (seed 42)."""
    return FE.holdout_split(cleaned_history(spark, data_dir))


def unseen_category_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch labels that the dictionaries fitted on the history lack."""
    return FE.unseen_labels(cleaned_batch(spark, data_dir), history_codes(spark, data_dir))


# ---- the model -------------------------------------------------------------------------

def train_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the failure model and report train and holdout sizes,
    holdout accuracy and ROC AUC.  The per-class report, the confusion matrix
    and the top features are written beside the model."""
    scored = written_table(holdout_scored(spark, data_dir), "scored-holdout")
    reports = {"classification_report": EV.classification_report(scored),
               "confusion_matrix": EV.confusion_matrix(scored), "top_features": top_features(spark, data_dir)}
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{model_path(spark, data_dir)}/report/{name}")
    sizes = labelled_frame(spark, data_dir).agg(F.count_if(F.col("is_test") == 0).cast("bigint").alias("train_rows"))
    acc = EV.accuracy(scored)
    auc = EV.rank_auc(scored).select("auc")
    return sizes.crossJoin(acc).crossJoin(auc).select("train_rows", "test_rows", "accuracy", "auc")


def training_report(training: Training) -> dict[str, DataFrame]:
    """Holdout accuracy, per-class report, confusion matrix, ROC AUC and top
    features of a fresh fit."""
    scored = written_table(training.test_scored(), "scored-holdout")
    spark = scored.sparkSession
    top = EV.top_features(training.model.trees_model, training.model.features, 10)
    return {
        "accuracy": EV.accuracy(scored),
        "classification_report": EV.classification_report(scored),
        "confusion_matrix": EV.confusion_matrix(scored),
        "auc": EV.rank_auc(scored),
        "top_features": spark.createDataFrame(top, "rank INT, feature STRING, importance DOUBLE"),
    }


def auc_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout ROC AUC after each boosting round."""
    model = failure_model(spark, data_dir)
    holdout = labelled_frame(spark, data_dir).filter(F.col("is_test") == 1)
    return EV.auc_by_round(model.trees_model, holdout)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's features ranked by normalised importance (at most ten)."""
    model = failure_model(spark, data_dir)
    rows = EV.top_features(model.trees_model, model.features, 10)
    return spark.createDataFrame(rows, "rank INT, feature STRING, importance DOUBLE")


def failure_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure probability and predicted class of every holdout transaction."""
    return holdout_scored(spark, data_dir)


# ---- scoring and alerts ------------------------------------------------------------------

def score_rows(model: FailureModel, rows: DataFrame, id_col: str, as_of: str, threshold: float = AL.THRESHOLD,
               high_mark: float = AL.HIGH_MARK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Alerts for cleaned rows scored by ``model``."""
    from txpulse.model.train import PROBABILITY
    scored = model.score(rows)
    return AL.risk_alerts(scored, id_col, PROBABILITY, as_of, threshold, high_mark, keep=keep)


def write_alerts(alerts: DataFrame, id_col: str, out: str) -> DataFrame:
    """Write alerts as a table (``alerts``) and as one JSON document each
    (``alerts_json``) under ``out``; returns the table written."""
    alerts.write.mode("overwrite").parquet(f"{out}/alerts")
    written = alerts.sparkSession.read.parquet(f"{out}/alerts")
    json_lines_sink(AL.alert_json(written, id_col), f"{out}/alerts_json")
    return written


def model_in_use(spark: SparkSession, models: str) -> str:
    """The model that was last put in use in a folder of models; a folder
    without such decisions is a model itself."""
    if not path_exists(spark, f"{models}/in_use"):
        return models
    return spark.read.parquet(f"{models}/in_use").agg(F.max_by("model", "decision")).first()[0]


def put_in_use(spark: SparkSession, models: str, model: str) -> None:
    """Let later scoring from the folder ``models`` use the model saved in ``model``."""
    decision = spark.read.parquet(f"{models}/in_use").count() if path_exists(spark, f"{models}/in_use") else 0
    spark.createDataFrame([(decision, model)], "decision long, model string").write.mode("append").parquet(f"{models}/in_use")


def score_file(spark: SparkSession, model: str, batch: str, out: str, as_of: str | None = None) -> DataFrame:
    """Risk alerts for a Parquet or CSV file of transactions, from the model
    saved in the folder ``model``, or the one in use in a folder of models;
    fails if there is none.  Written to ``out``."""
    fitted = FailureModel.load(spark, model_in_use(spark, model))
    rows = clean_rows(read_score_batch(spark, batch), [S.REQUEST_ID])
    scored = fitted.score(rows, tuple(lacking_columns(spark, batch, S.CATEGORY_COLUMNS)))
    return write_alerts(AL.risk_alerts(scored, S.REQUEST_ID, PROBABILITY, as_of or now_iso()), S.REQUEST_ID, out)


def score_transaction_batch(spark: SparkSession, data_dir: str, as_of: str | None = None,
                            threshold: float = AL.THRESHOLD, high_mark: float = AL.HIGH_MARK,
                            model: FailureModel | None = None, out: str | None = None) -> DataFrame:
    """Graded risk alerts for the scoring batch, from the saved failure model;
    written to ``out`` or a fresh folder under the shared one."""
    model = model or failure_model(spark, data_dir)
    alerts = score_rows(model, cleaned_batch(spark, data_dir), S.REQUEST_ID, as_of or now_iso(), threshold, high_mark)
    return write_alerts(alerts, S.REQUEST_ID, out or scratch_path(spark, "batch-alerts"))


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each risk alert of the scoring batch, how much each feature raises its
    failure probability over the usual one, strongest first."""
    return explain.explain_alerts(failure_model(spark, data_dir), cleaned_batch(spark, data_dir),
                                  cleaned_history(spark, data_dir), S.REQUEST_ID)


def score_history_risk(spark: SparkSession, data_dir: str, as_of: str | None = None, out: str | None = None,
                       threshold: float = AL.THRESHOLD) -> DataFrame:
    """Backtest: alerts for every cleaned historical transaction, written by the
    transaction's UTC day to ``out`` or a fresh folder under the shared one.
    All days of an earlier run there are replaced."""
    from txpulse.functions import utc_day
    model = failure_model(spark, data_dir)
    rows = cleaned_history(spark, data_dir).withColumn("day", utc_day(S.DATETIME))
    alerts = score_rows(model, rows, S.ROW_ID, as_of or now_iso(), threshold, keep=("day",))
    out = out or scratch_path(spark, "history-alerts")
    alerts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(out)
    return spark.read.schema(alerts.schema).parquet(out).drop("day")


# Reference SQL of the dictionaries and features.

_CATEGORIES = ["channel", "devicenameid", "transactioncode", "transactiontype"]


def _labels_sql(source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, coalesce({c}, 'nan') AS label FROM {source}" for c in _CATEGORIES)


_CODES_CTE = f""", labels AS ({_labels_sql('clean')}),
codes AS (SELECT column_name, label, CAST(row_number() OVER (PARTITION BY column_name ORDER BY label) - 1 AS INTEGER)
                 AS code FROM (SELECT DISTINCT column_name, label FROM labels)),
sizes AS (SELECT column_name, CAST(count(*) AS INTEGER) AS n FROM codes GROUP BY 1)"""

CATEGORY_CODES_SQL = Q.WITH_CLEAN.rstrip() + _CODES_CTE + "\nSELECT * FROM codes"


def _features_sql(source: str, label: str, with_target: bool) -> str:
    joins = "\n".join(
        f"LEFT JOIN codes k{i} ON k{i}.column_name = '{c}' AND k{i}.label = coalesce(s.{c}, 'nan') "
        f"LEFT JOIN sizes z{i} ON z{i}.column_name = '{c}'" for i, c in enumerate(_CATEGORIES))
    codes = ", ".join(f"coalesce(k{i}.code, z{i}.n) AS {c}_encoded" for i, c in enumerate(_CATEGORIES))
    target = f"{Q.FAILURE.replace('responsecode', 's.responsecode')} AS target, " if with_target else ""
    times = ", ".join(f"coalesce(s.{t}, -999) AS {t}" for t in ("hour", "minute", "finaltrxday", "finaltrxmonth"))
    return f"SELECT s.{label}, {target}{codes}, {times}\nFROM {source} s\n{joins}"


FEATURE_MATRIX_SQL = Q.WITH_CLEAN.rstrip() + _CODES_CTE + "\n" + _features_sql("clean", "row_id", True)

_BATCH_CTES = ",\n" + Q.raw_cte("raw_batch", "score_batch", "request_id", Q.SCORING_TEXT) + ",\n" + Q.parsed_cte(
    "batch", "raw_batch", "request_id")

SCORE_BATCH_FEATURES_SQL = (Q.WITH_CLEAN.rstrip() + _CODES_CTE + _BATCH_CTES + "\n"
                            + _features_sql("batch", "request_id", False))

UNSEEN_CATEGORY_LABELS_SQL = (Q.WITH_CLEAN.rstrip() + _CODES_CTE + _BATCH_CTES + f""",
batch_labels AS ({_labels_sql('batch')})
SELECT b.column_name, b.label, count(*) AS requests
FROM batch_labels b LEFT JOIN codes k ON k.column_name = b.column_name AND k.label = b.label
WHERE k.label IS NULL GROUP BY 1, 2""")


def model_decay_by_day(spark: SparkSession, data_dir: str, training_days: int = 7,
                       params: dict | None = None) -> DataFrame:
    """How well a model fitted on the first days of the history ranks the
    failures of every later day, to decide how often to train again.

    Dictionaries and trees see the rows of the training days only.  A history
    of no more days than these gives no rows; a day without failures, or with
    nothing else, has a null ``auc``.
    """
    path, target = scratch_path(spark, "dated-history"), (~F.col(S.RESPONSE).eqNullSafe(F.lit(0))).cast("int")
    (cleaned_history(spark, data_dir).where(F.col(S.DATETIME).isNotNull())
     .withColumns({"day": utc_day(S.DATETIME), S.TARGET: target}).write.parquet(path))
    rows = spark.read.parquet(path)
    first = [r["day"] for r in rows.select("day").distinct().orderBy("day").limit(training_days).collect()]
    last = F.lit(max(first, default=None)).cast("date")
    later = rows.where(F.col("day") > last)
    days = later.groupBy("day").agg(F.date_diff("day", last).alias("age_days"), F.count(F.lit(1)).alias("rows"),
                                    F.sum(S.TARGET).alias("failures"))
    if later.isEmpty():
        return days.withColumn("auc", F.lit(None).cast("double"))
    training = fit_failure_model(rows.where(F.col("day") <= last).select(*S.CLEAN_COLUMNS), params, test_share=0.0)
    auc = EV.rank_auc(training.model.score(later), PROBABILITY, S.TARGET, by=["day"])
    return days.join(auc.select("day", "auc"), "day", "left")


MODEL_DECAY_DAYS_SQL = Q.WITH_CLEAN.rstrip() + f""",
dated AS (SELECT CAST(transaction_datetime AS DATE) AS day, {Q.FAILURE} AS target, dense_rank() OVER (ORDER BY day) AS n
          FROM clean WHERE transaction_datetime IS NOT NULL)
SELECT day, day - (SELECT max(day) FROM dated WHERE n <= 7) AS age_days, count(*) AS rows, sum(target) AS failures
FROM dated WHERE n > 7 GROUP BY day"""

_FEATURE_NAMES = [f"{c}_encoded" for c in _CATEGORIES] + ["hour", "minute", "finaltrxday", "finaltrxmonth"]


def _feature_values_sql(features: str, source: str, label: str) -> str:
    absent = {f"{c}_encoded": f"s.{c} IS NULL" for c in _CATEGORIES}
    return "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, f.{f} AS value, {absent.get(f, f'f.{f} = -999')} AS absent "
        f"FROM {features} f JOIN {source} s USING ({label})" for f in _FEATURE_NAMES)


FEATURE_DRIFT_SQL = (Q.WITH_CLEAN.rstrip() + _CODES_CTE + _BATCH_CTES + f""",
hf AS ({_features_sql('clean', 'row_id', False)}),
bf AS ({_features_sql('batch', 'request_id', False)}),
hv AS ({_feature_values_sql('hf', 'clean', 'row_id')}),
bv AS ({_feature_values_sql('bf', 'batch', 'request_id')}),
hs AS (SELECT feature, value, count(*) / (SELECT count(*) FROM clean) AS share FROM hv GROUP BY 1, 2),
bs AS (SELECT feature, value, count(*) / (SELECT count(*) FROM batch) AS share FROM bv GROUP BY 1, 2),
drifts AS (SELECT feature, sum(abs(coalesce(hs.share, 0) - coalesce(bs.share, 0))) / 2 AS drift
           FROM hs FULL JOIN bs USING (feature, value) GROUP BY feature)
SELECT feature, (SELECT avg(absent::INT) FROM hv WHERE hv.feature = d.feature) AS history_missing,
       (SELECT avg(absent::INT) FROM bv WHERE bv.feature = d.feature) AS batch_missing, drift
FROM drifts d""")


def alert_precision_by_severity(spark: SparkSession, data_dir: str, threshold: float = AL.THRESHOLD,
                                high_mark: float = AL.HIGH_MARK) -> DataFrame:
    """Backtest of the alert rules: for each severity, how many cleaned
    historical transactions would have raised it and how many of those really
    failed (precision), to tune the threshold and the high mark."""
    from txpulse.model.train import PROBABILITY
    model = failure_model(spark, data_dir)
    scored = model.score(cleaned_history(spark, data_dir))
    p = F.col(PROBABILITY)
    failed = (~F.col(S.RESPONSE).eqNullSafe(F.lit(0))).cast("int")
    alerted = scored.filter(p > threshold).select(
        F.when(p > high_mark, F.lit("HIGH")).otherwise(F.lit("MEDIUM")).alias("severity"), failed.alias("failed"))
    return alerted.groupBy("severity").agg(
        F.count(F.lit(1)).cast("bigint").alias("alerts"), F.sum("failed").cast("bigint").alias("failed"),
        F.avg("failed").alias("precision"))
