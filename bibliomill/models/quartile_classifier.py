"""Journal quartile prediction from article-level features only.

Quartiles are ordinal, so a single regression on their rank scores every article. The scores are bucketed, and each
article is assigned the most frequent quartile among the training articles in and around its bucket (``step``).
"""

from functools import partial
from math import fsum

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from bibliomill.functions.records import QUARTILES
from bibliomill.models.regression import (
    ARTICLE_FEATURES,
    predict_regression,
    fit_regression,
    log_features,
)
from bibliomill.sources.versions import Draft, Version

TARGET = "quartile"
IS_LABELLED = f"quartile IN {QUARTILES}"

# Exclude journal identifiers and metrics, which are unavailable when the quartile has to be imputed.
FEATURES = ARTICLE_FEATURES + log_features("citations")

# Number of buckets over predicted ranks 0.5 to 4.5, and the weight multiplier per bucket of distance.
_STEPS = 40
_DECAY = 0.4


def _with_prediction_step(rows: DataFrame, model: Version) -> DataFrame:
    step_expr = f"int(least(greatest((prediction - 0.5) / {len(QUARTILES)} * {_STEPS}, 0), {_STEPS - 1})) AS step"
    return predict_regression(rows, FEATURES, model).selectExpr(
        *rows.columns, step_expr
    )


def fit(train_df: DataFrame, model: Draft) -> None:
    """Fit the rank regression and the bucket-to-quartile mapping, and save both to the model draft."""
    fit_regression(
        train_df, FEATURES, f"array_position(array{QUARTILES}, quartile)", model
    )
    histogram = (
        _with_prediction_step(train_df, model.version)
        .groupBy("quartile", "step")
        .count()
        .collect()
    )

    def compute_smoothed_count(quartile: str, step: int) -> float:
        return fsum(
            count * _DECAY ** abs(other_step - step)
            for label, other_step, count in histogram
            if label == quartile
        )

    model.version.notes["scale"] = [
        max(QUARTILES, key=partial(compute_smoothed_count, step=step))
        for step in range(_STEPS)
    ]


def predict(publications: DataFrame, model: Version) -> DataFrame:
    """Add ``predicted_quartile``."""
    quartile_col = get(lit(model.notes["scale"]), "step")
    return (
        _with_prediction_step(publications, model)
        .withColumn("predicted_quartile", quartile_col)
        .drop("step")
    )
