"""Training, saving and loading of the failure model.

The saved model is one folder: a ``PipelineModel`` that goes from cleaned rows
to a failure probability (label preparation, the fitted dictionaries as a
``StringIndexerModel``, code casting and -999 filling, ``VectorAssembler`` and
the ``GBTClassificationModel``), the dictionaries as a table and the ordered
feature names.  Everything is built-in Spark ML, so the folder reloads with
``PipelineModel.load`` anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txpulse import schema as S
from txpulse.model import features as FE
from txpulse.model.boosting import fit_boosted_trees
from txpulse.session import ensure_checkpoint_dir, written_table

FEATURES_COL = "features"
PROBABILITY = "probability_failure"
PREDICTION = "predicted_failure"

# Rows in one partition of the training frame.
ROWS_PER_PARTITION = 500_000

# Boosting settings of the failure model.
DEFAULT_PARAMS = dict(maxIter=100, maxDepth=4, stepSize=0.1, subsamplingRate=0.8,
                      featureSubsetStrategy="0.8", seed=42, maxBins=256, lossType="logistic")


@dataclass
class FailureModel:
    """A fitted failure model with its dictionaries and feature names."""

    pipeline: PipelineModel
    codes: DataFrame
    features: list[str]

    @property
    def trees_model(self):
        return self.pipeline.stages[-1]

    def score(self, rows: DataFrame, lacking: tuple[str, ...] = ()) -> DataFrame:
        """Add the failure probability and the predicted class (probability
        above 0.5) to cleaned rows; intermediate columns are dropped.  The
        features of ``lacking`` category columns, which the input never had,
        are -999 instead of the code of a null."""
        encoded = PipelineModel(stages=self.pipeline.stages[:-2]).transform(rows)
        aligned = FE.align_features(encoded.drop(*[f"{c}_encoded" for c in lacking]), FE.ASSEMBLED, keep=rows.columns)
        out = PipelineModel(stages=self.pipeline.stages[-2:]).transform(aligned)
        p = vector_to_array(F.col("probability"))[1]
        return out.select(*rows.columns, p.alias(PROBABILITY)).withColumn(
            PREDICTION, (F.col(PROBABILITY) > 0.5).cast("int"))

    def save(self, path: str) -> None:
        """Write pipeline, dictionaries and feature names under ``path``,
        replacing an earlier model there."""
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        self.codes.write.mode("overwrite").parquet(f"{path}/codes")
        spark = self.codes.sparkSession
        spark.createDataFrame([(i, f) for i, f in enumerate(self.features)], "position INT, feature STRING") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/features")

    @staticmethod
    def saved(spark: SparkSession, path: str) -> bool:
        """Whether a whole model lies there; errors other than a missing path are raised."""
        try:
            spark.read.parquet(f"{path}/features")
            return True
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureModel":
        pipeline = PipelineModel.load(f"{path}/pipeline")
        codes = spark.read.parquet(f"{path}/codes")
        feats = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
        return cls(pipeline, codes, feats)


def preparation_stages(indexer) -> list:
    """Stages from cleaned rows to the assembled feature vector."""
    return [
        SQLTransformer(statement=FE.PREPARE_STATEMENT),
        *indexer,
        SQLTransformer(statement=FE.FINISH_STATEMENT),
        VectorAssembler(inputCols=FE.ASSEMBLED, outputCol=FEATURES_COL),
    ]


@dataclass
class Training:
    """Result of :func:`fit_failure_model`."""

    model: FailureModel
    data: DataFrame       # row_id, target, is_test, features: a written table
    train_rows: int
    test_rows: int

    def test_scored(self) -> DataFrame:
        """Holdout rows with target, probability and prediction."""
        gbt = self.model.trees_model
        scored = gbt.transform(self.data.filter(F.col("is_test") == 1))
        p = vector_to_array(F.col("probability"))[1]
        return scored.select(S.ROW_ID, S.TARGET, p.alias("probability"),
                             (p > 0.5).cast("int").alias("prediction"))


def fit_failure_model(cleaned: DataFrame, params: dict | None = None, seed: int = 42,
                      test_share: float = 0.25) -> Training:
    """Fit the failure model on the training share of ``cleaned``.

    Dictionaries are fitted on all cleaned rows; rows are split by the seeded
    hash of ``row_id``; the boosted trees see only the training rows.  The
    cleaned rows and the prepared frame are written as tables, so each is
    computed once and no cache outlives the fit.
    """
    spark = cleaned.sparkSession
    ensure_checkpoint_dir(spark)
    settings = {**DEFAULT_PARAMS, **(params or {})}
    cleaned = written_table(cleaned, "training-history")
    codes = written_table(FE.category_codes(cleaned), "training-codes")
    indexer = FE.indexer_from_codes(codes)
    stages = preparation_stages(indexer)
    prepared = PipelineModel(stages=stages).transform(cleaned)
    # Boosting makes several passes per round over balanced partitions, at
    # least one per core and more as the history grows.
    parts = max(spark.sparkContext.defaultParallelism, cleaned.count() // ROWS_PER_PARTITION)
    data = written_table(prepared.select(
        S.ROW_ID, (~F.col(S.RESPONSE).eqNullSafe(F.lit(0))).cast("int").alias(S.TARGET),
        FE.holdout_flag(S.ROW_ID, seed, test_share).alias("is_test"), FEATURES_COL,
    ).repartition(parts), "training-frame")
    counts = data.groupBy("is_test").count().collect()
    n = {r["is_test"]: r["count"] for r in counts}
    train = data.filter(F.col("is_test") == 0)
    gbt = fit_boosted_trees(
        GBTClassifier(featuresCol=FEATURES_COL, labelCol=S.TARGET, checkpointInterval=25, **settings), train)
    model = FailureModel(PipelineModel(stages=[*stages, gbt]), codes, list(FE.FEATURES))
    return Training(model, data, int(n.get(0, 0)), int(n.get(1, 0)))
