"""Models trained on the extract with Spark ML.

* :func:`deadline_miss_model` predicts whether a workflow row will be
  completed after its deadline, from what is known when the month's work is
  opened (workgroup, opening event code, slack until the deadline, date).
* :func:`substep_forecast` forecasts next month's sub-step volume per
  workgroup from the monthly series, by a least-squares trend computed with
  grouped aggregates (no per-group Python).

Training and held-out rows are split by a hash of the case, so all rows of a
workflow are on one side, and the split doesn't depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casetrail.functions.timestamps import month_of
from casetrail.session import fresh_dir

HOLD_OUT_BUCKETS = 5  # one bucket in five is held out


def _hours(a: str, b: str):
    return F.timestamp_diff("MINUTE", F.col(a), F.col(b)) / F.lit(60.0)


def deadline_features(extract: DataFrame) -> DataFrame:
    """Labelled workflow rows: ``late`` = completed after the deadline."""
    rows = extract.where(F.col("workflow_id").isNotNull() & F.col("due_at").isNotNull()
                         & F.col("completed_at").isNotNull() & F.col("created_at").isNotNull())
    return rows.select(
        "step_id", "workflow_id",
        F.col("workgroup").cast("string").alias("workgroup_s"),
        F.coalesce(F.col("event_code"), F.lit("?")).alias("event_s"),
        F.coalesce(_hours("created_at", "due_at"), F.lit(0.0)).alias("slack_hours"),
        F.month("created_at").cast("double").alias("month_of_year"),
        F.dayofweek("created_at").cast("double").alias("weekday"),
        (F.col("completed_at") > F.col("due_at")).cast("double").alias("label"),
        (F.abs(F.xxhash64("case_id")) % HOLD_OUT_BUCKETS == 0).alias("held_out"),
    )


def _pipeline() -> Pipeline:
    cats = ["workgroup_s", "event_s"]
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                        handleInvalid="keep")
    nums = ["slack_hours", "month_of_year", "weekday"]
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + nums, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                            standardization=True)
    return Pipeline(stages=[*idx, ohe, vec, lr])


@dataclass
class DeadlineModel:
    model: PipelineModel
    held_out: DataFrame

    def scored(self) -> DataFrame:
        """Held-out rows with the predicted probability of a late completion."""
        out = self.model.transform(self.held_out)
        return out.select("step_id", "workflow_id", "label",
                          F.element_at(vector_to_array(F.col("probability")), 2).alias("p_late"),
                          "prediction")

    def auc(self) -> float:
        ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
        return float(ev.evaluate(self.model.transform(self.held_out)))


def deadline_miss_model(extract: DataFrame, model_dir: str | None = None) -> DeadlineModel:
    """Fit the late-completion classifier on the training buckets and save it in
    ``model_dir``, by default a new folder."""
    feats = deadline_features(extract)
    path = model_dir or fresh_dir(extract.sparkSession, "models/deadline_miss")
    _pipeline().fit(feats.where(~F.col("held_out"))).write().save(path)
    # A freshly fitted model keeps its training summary, which can't be sent to tasks; a loaded one doesn't.
    return DeadlineModel(PipelineModel.load(path), feats.where(F.col("held_out")))


def monthly_substeps(extract: DataFrame, end=None) -> DataFrame:
    """Sub-steps per workgroup and month; with ``end``, only months that the
    range covers completely."""
    m = extract.groupBy("workgroup", month_of("created_at").alias("month")).agg(
        F.coalesce(F.sum("sub_count"), F.lit(0)).cast("double").alias("sub_steps"))
    if end is not None:
        m = m.where(F.add_months("month", 1) <= F.lit(end))
    return m


def substep_forecast(extract: DataFrame, start=None, end=None) -> DataFrame:
    """Next month's sub-steps per workgroup by a linear trend over all complete
    months of ``[start, end)``, with a back-test of the same method on the last
    of them. A month without rows counts as 0. Without bounds, the months of
    the extract are used."""
    series = monthly_substeps(extract, end).where(F.col("month").isNotNull())
    if start is None or end is None:
        start, last = series.agg(F.min("month"), F.max("month")).head()
        last = F.lit(last).cast("date")
    else:
        last = F.add_months(F.trunc(F.lit(end).cast("date"), "month"), -1)
    first = F.trunc(F.lit(start).cast("date"), "month")
    grid = series.select("workgroup").distinct().withColumn(
        "month", F.explode(F.sequence(first, last, F.expr("interval 1 month"))))
    series = (grid.join(series.withColumnRenamed("workgroup", "_own").withColumnRenamed("month", "_month"),
                        F.col("workgroup").eqNullSafe(F.col("_own")) & (F.col("month") == F.col("_month")), "left")
              .select("workgroup", F.coalesce("sub_steps", F.lit(0.0)).alias("y"),
                      F.months_between(last, F.col("month")).cast("int").alias("age")))

    def trend(offset: int) -> list:
        # x counts months back from the forecast month; fit y = a + b*x by
        # least squares and evaluate at x = 0.
        used = F.col("age") >= offset
        x = F.when(used, (F.lit(offset - 1) - F.col("age")).cast("double"))
        y = F.when(used, F.col("y"))
        n, sx, sy = F.count(x), F.sum(x), F.sum(y)
        den = n * F.sum(x * x) - sx * sx
        slope = F.when(den != 0, (n * F.sum(x * y) - sx * sy) / F.nullif(den, F.lit(0.0))).otherwise(0.0)
        return [n, F.when(n > 0, F.greatest((sy - slope * sx) / F.nullif(n, F.lit(0)), F.lit(0.0)))]

    (n, ahead), (_, back) = trend(0), trend(1)
    out = series.groupBy("workgroup").agg(
        ahead.alias("forecast_sub_steps"), n.alias("months_used"),
        F.max(F.when(F.col("age") == 0, F.col("y"))).alias("last_actual"), back.alias("backtest_forecast"))
    return out.select("workgroup", F.add_months(last, 1).alias("forecast_month"), "forecast_sub_steps", "months_used",
                      "last_actual", "backtest_forecast",
                      F.abs(F.col("backtest_forecast") - F.col("last_actual")).alias("backtest_abs_error"))
