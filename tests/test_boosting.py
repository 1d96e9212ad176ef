"""Boosting on packed bins finds the trees of Spark ML's own classifier."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.ml.functions import vector_to_array

from txpulse.model import boosting


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows whose label depends on two of three features, with noise.
    draw = np.random.default_rng(5)
    values = draw.integers(0, [7, 40, 200], (3000, 3))
    labels = (values[:, 0] * 5 + values[:, 1] + draw.normal(0, 9, 3000) > 35).astype(int)
    return spark.createDataFrame([(i, int(t), Vectors.dense(v)) for i, (t, v) in enumerate(zip(labels, values))],
                                 ["id", "target", "features"]).repartition(3).cache()


def test_equals_spark_where_nothing_is_drawn(rows):
    settings = GBTClassifier(labelCol="target", maxIter=6, maxDepth=3, stepSize=0.1, seed=1, maxBins=256)
    scored = []
    for model in (boosting.fit_boosted_trees(settings, rows), settings.fit(rows)):
        found = model.transform(rows).select("id", vector_to_array("probability")[1]).orderBy("id").collect()
        scored.append(np.array([p for _, p in found]))
        assert len(model.trees) == 6 and model.featureImportances[0] > 0 and model.numFeatures == 3
    assert np.abs(scored[0] - scored[1]).max() < 1e-5


def test_the_partitioning_of_the_rows_changes_nothing_but_the_draw(rows):
    settings = GBTClassifier(labelCol="target", maxIter=4, maxDepth=3, seed=1, maxBins=64)
    one, other = (boosting.fit_boosted_trees(settings, rows.repartition(n)) for n in (1, 7))
    assert [t.toDebugString.split("\n", 1)[1] for t in one.trees] == [t.toDebugString.split("\n", 1)[1] for t in other.trees]


def test_no_rows_are_refused(rows):
    with pytest.raises(ValueError, match="no rows"):
        boosting.fit_boosted_trees(GBTClassifier(labelCol="target"), rows.limit(0))
