"""Equal training rows are fitted as one row with a weight."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from coldstar.operators import models
from coldstar.operators.segments import Segment
from coldstar.session import shared_dir


@pytest.mark.parametrize("l1", [False, True])
def test_weighted_rows_give_the_same_logistic_model(spark, l1):
    shared_dir(spark)
    rng = np.random.default_rng(3)
    users = rng.normal(size=(40, 2)).round(2)
    owner = np.minimum(rng.geometric(0.1, 1500), 40) - 1
    label = np.clip(np.round(users[owner, 0] + rng.normal(size=1500)) + 1, 0, 2)
    rows = [(f"r{n:04}", float(a), float(b), float(y)) for n, ((a, b), y) in enumerate(zip(users[owner], label))]
    frame = spark.createDataFrame(rows, "review_id string, a double, b double, label double").persist()
    estimator = models.logistic(l1, reg=0.05)
    single = estimator.fit(VectorAssembler(inputCols=["a", "b"], outputCol=models.FEATURES).transform(frame))
    merged, _ = models.weighted_rows(frame, estimator)
    assert merged.count() <= 3 * 40
    model = models.fit_segment(frame, Segment(3, True, False, ("a", "b"), False, False), None, estimator).stages[-1]
    np.testing.assert_allclose(model.coefficientMatrix.toArray(), single.coefficientMatrix.toArray(), atol=2e-4)
