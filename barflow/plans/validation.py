"""Whether a trained signal holds over time: models refitted period by period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import metrics
from barflow.operators.walkforward import quarter_start, walk_forward
from barflow.plans import tables
from barflow.schemas import MINUTE_FEATURES
from barflow.session import materialize
from barflow.sources import files


def quarterly_report(scored: DataFrame) -> DataFrame:
    """Rows, accuracy, AUC and baseline accuracy per quarter; rows without a probability count for the baseline only."""
    shares = scored.groupBy("quarter").agg(
        F.count("*").alias("rows"),
        F.avg(F.when(F.col("probability").isNotNull(), ((F.col("probability") > 0.5).cast("int") == F.col("target")).cast("int"))).alias("accuracy"),
        F.avg((F.col("baseline") == F.col("target")).cast("int")).alias("baseline_accuracy"))
    auc = metrics.roc_auc(scored, ["quarter"]).select("quarter", "auc")
    return shares.join(auc, "quarter", "left").select("quarter", "rows", "accuracy", "auc", "baseline_accuracy")


def walk_forward_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every 1-minute bar scored by a logistic model that was fitted on all symbols' bars of earlier quarters.

    The scores are written, and beside them a report per quarter (``walk_forward_report``).
    """
    rows = tables.base_features_1min(spark, data_dir).withColumn("quarter", quarter_start("datetime"))
    scored = walk_forward(materialize(rows.select("symbol", "datetime", "quarter", "target", *MINUTE_FEATURES)), MINUTE_FEATURES)
    out = files.stored(scored.select("symbol", "datetime", "quarter", "target", "probability", "baseline"), out_dir, "walk_forward")
    files.stored(quarterly_report(out), out_dir, "walk_forward_report")
    return out
