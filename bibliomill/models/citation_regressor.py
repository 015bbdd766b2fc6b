"""Citation count prediction by regressing ln(1 + citations) on article and journal features."""

from pyspark.sql import DataFrame

from bibliomill.functions.records import QUARTILES
from bibliomill.models.regression import (
    ARTICLE_FEATURES,
    predict_regression,
    fit_regression,
    indicator_feature,
    log_features,
)
from bibliomill.sources.versions import Draft, Version

TARGET = "citations"
IS_LABELLED = "citations >= 0"

_JOURNAL_FEATURES = [
    *log_features("impact_factor"),
    indicator_feature("issn IS NULL"),
    *(indicator_feature(f"quartile = '{q}'") for q in QUARTILES),
]
FEATURES = ARTICLE_FEATURES + _JOURNAL_FEATURES


def fit(train_df: DataFrame, model: Draft) -> None:
    """Fit the regression and save it to the model draft."""
    fit_regression(train_df, FEATURES, "log1p(citations)", model)


def predict(publications: DataFrame, model: Version) -> DataFrame:
    """Add ``predicted_citations``, clipped to the non-negative int32 range and rounded to three decimals."""
    citations_expr = f"round(least(expm1(greatest(prediction, 0D)), {2**31 - 1}D), 3) AS predicted_citations"
    return predict_regression(publications, FEATURES, model).selectExpr(
        *publications.columns, citations_expr
    )
