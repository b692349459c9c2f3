"""Each job against its DuckDB reference statement over the same landed tables."""

import pytest

from barflow.plans import bars, features
from oracle import compare

K = ["symbol", "datetime"]
G = ["model", "granularity", "split"]


def test_model_dataset_30min_at_larger_scale(spark, data_root):
    folder = f"{data_root}/sf0.1"
    compare(features.model_dataset_30min(spark, folder), features.MODEL_DATASET_30MIN_SQL, folder, K)
