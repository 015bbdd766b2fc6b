"""Linear regression on numeric publication features, fitted in a single pass.

Features are always finite, even when input values are missing or invalid.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from bibliomill.sources.versions import Draft, Version

_SIZE_EXPRS = (
    "page_count",
    "figures_count",
    "tables_count",
    "array_size(authors)",
    "array_size(cited_dois)",
)
_AGE_EXPR = "if(year > year(scraped_at), 0, year(scraped_at) - bigint(year))"


def log_features(value_expr: str) -> list[str]:
    """Return SQL expressions for the log1p of a value and an indicator for null, NaN or out-of-range values."""
    is_valid = f"({value_expr}) BETWEEN 0 AND 1e9"
    return [f"if({is_valid}, log1p({value_expr}), 0D)", f"if({is_valid}, 0D, 1D)"]


def indicator_feature(condition: str) -> str:
    """Return a SQL expression that is 1 when ``condition`` is true and 0 otherwise."""
    return f"if({condition}, 1D, 0D)"


# Article-level features: age at scrape time, size, author count and open access status.
ARTICLE_FEATURES = [
    *(
        feature
        for value in (_AGE_EXPR, *_SIZE_EXPRS)
        for feature in log_features(value)
    ),
    indicator_feature("open_access"),
]


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(features)})"))
    )


def fit_regression(
    train_df: DataFrame, features: Sequence[str], label_expr: str, model: Draft
) -> None:
    """Fit a regression on ``label_expr`` and save it to the model draft.

    Fall back to a constant prediction if there are fewer than two distinct labels.
    """
    examples = train_df.withColumn("label", expr(f"double({label_expr})"))
    min_label, max_label = examples.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        model.version.notes["constant"] = min_label or 0.0
        return
    regression = LinearRegression(solver="normal", regParam=1e-3).fit(
        _with_feature_vector(examples, features)
    )
    model.version.notes["regression"] = part = model.new_part("regression")
    regression.save(f"{model.version.root}/{part}")


def predict_regression(
    df: DataFrame, features: Sequence[str], model: Version
) -> DataFrame:
    """Add a ``prediction`` column using the regression or constant saved in ``model``."""
    if "constant" in model.notes:
        return df.withColumn("prediction", lit(model.notes["constant"]))
    regression = LinearRegressionModel.load(f"{model.root}/{model.notes['regression']}")
    return regression.transform(_with_feature_vector(df, features)).drop("features")
