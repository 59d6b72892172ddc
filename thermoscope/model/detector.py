"""Apply a trained detector to batch and streaming DataFrames entirely in the JVM."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoscope.functions.temperature import MAX_DOUBLE
from thermoscope.model.forest import ForestSettings, ScoreCurve
from thermoscope.operators.steps import evaluate_step_function

DEPLOYED = "current"
CANDIDATE = "candidate"

# Above this many decision boundaries, the expression is too large for one generated method,
# so a lookup is used instead.
_MAX_INLINE_BOUNDARIES = 64


class AnomalyClassifier(Protocol):
    """Classifier interface for the scoring stream: a single detector, or one per sensor."""

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``is_anomaly`` and ``detector``, the name of the detector that classified the row."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``."""


@dataclass(frozen=True, eq=False)
class Detector:
    """Flags the temperatures whose score is strictly above ``score_cut``.

    Scores lie in (0, 1] and higher is more anomalous. Null, NaN and infinite temperatures have no
    score and are never flagged.
    """

    name: str
    curve: ScoreCurve
    score_cut: float
    settings: ForestSettings
    n_train: int | None = None

    def score(
        self, df: DataFrame, column: str = "temperature", result: str = "score"
    ) -> DataFrame:
        """Add the anomaly score of ``column``."""
        return evaluate_step_function(
            df, column, self.curve.edges, self.curve.scores, result
        )

    def flag(
        self, df: DataFrame, column: str = "temperature", result: str = "is_anomaly"
    ) -> DataFrame:
        """Add a non-null anomaly flag for ``column`` using a few comparisons, without scoring."""
        boundaries, predictions = self._verdict_steps()
        if len(boundaries) <= _MAX_INLINE_BOUNDARIES:
            return df.withColumn(result, F.expr(self.verdict_sql(f"`{column}`")))
        predictions_df = evaluate_step_function(
            df, column, boundaries, predictions, result
        )
        return predictions_df.withColumn(result, F.coalesce(result, F.lit(False)))

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``is_anomaly`` and a ``detector`` column with this detector's name."""
        return self.flag(df).withColumn("detector", F.lit(self.name))

    def judge(self, df: DataFrame) -> DataFrame:
        """Add ``score``, ``score_cut`` and ``is_anomaly``."""
        return with_anomaly_flag(
            self.score(df).withColumn("score_cut", F.lit(self.score_cut))
        )

    def register(
        self, spark: SparkSession, function_name: str = "detect_anomaly"
    ) -> None:
        """Create or replace a temporary SQL function that returns the anomaly flag."""
        if not function_name.isidentifier():
            raise ValueError(f"Not a function name: {function_name!r}")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(reading DOUBLE) "
            f"RETURNS BOOLEAN RETURN {self.verdict_sql('reading')}"
        )

    def verdict_sql(self, operand: str) -> str:
        """Build SQL that classifies ``operand`` by binary search over the decision boundaries."""
        boundaries, predictions = self._verdict_steps()

        def build_search_sql(low: int, high: int) -> str:
            if low == high:
                return str(predictions[low]).lower()
            middle = (low + high) // 2
            left_sql = build_search_sql(low, middle)
            right_sql = build_search_sql(middle + 1, high)
            return f"if({operand} <= {float(boundaries[middle])!r}D, {left_sql}, {right_sql})"

        return f"if(abs({operand}) <= {MAX_DOUBLE!r}D, {build_search_sql(0, len(boundaries))}, false)"

    def _verdict_steps(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the decision boundaries and the prediction for each interval they define."""
        is_anomaly = self.curve.scores > self.score_cut
        change_indices = np.flatnonzero(is_anomaly[:-1] != is_anomaly[1:])
        return self.curve.edges[change_indices], np.append(
            is_anomaly[change_indices], is_anomaly[-1]
        )


def with_anomaly_flag(scored_df: DataFrame) -> DataFrame:
    """Add ``is_anomaly`` to rows that have ``score`` and ``score_cut``."""
    exceeds_threshold = F.col("score") > F.col("score_cut")
    return scored_df.withColumn(
        "is_anomaly", F.coalesce(exceeds_threshold, F.lit(False))
    )


def flagged_ranges() -> Column:
    """Return the maximal intervals (``above``, ``up_to``] flagged by a model table row, ascending.

    Unbounded endpoints are null. A forest has only a few such intervals, even though its score
    curve has thousands of steps.
    """

    def is_flagged(step: Column) -> Column:
        return F.coalesce(F.get("scores", step) > F.col("score_cut"), F.lit(False))

    def build_interval(first_step: Column, last_step: Column) -> Column:
        lower = F.get("edges", first_step - 1)
        upper = F.get("edges", last_step)
        return F.struct(lower.alias("above"), upper.alias("up_to"))

    steps = F.sequence(F.lit(0), F.size("edges"))
    interval_starts = F.filter(
        steps, lambda step: is_flagged(step) & ~is_flagged(step - 1)
    )
    interval_ends = F.filter(
        steps, lambda step: is_flagged(step) & ~is_flagged(step + 1)
    )
    return F.zip_with(interval_starts, interval_ends, build_interval)
