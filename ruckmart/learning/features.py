"""Feature scaling."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Z-scores grow logarithmically beyond roughly this many standard deviations. This preserves order while stopping an
# outlier, such as a distance entered ten times too large, from skewing the fit.
_LINEAR_RANGE = 2


def _finite(name: str) -> str:
    return f"if(abs(double({name})) < double('inf'), double({name}), NULL)"


def standard_scores(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Build a vector of dampened z-scores and missing-value indicators, using statistics from `train_df` only."""
    moments = train_df.selectExpr(
        *(
            f"array(avg({_finite(name)}), stddev_pop({_finite(name)}))"
            for name in feature_cols
        )
    ).first()
    features = [
        (
            f"zeroifnull({_LINEAR_RANGE} * asinh(({_finite(name)} - {mean!r}D) / {stddev!r}D / {_LINEAR_RANGE}))"
            if stddev and stddev < float("inf")
            else "0D"
        )
        for name, (mean, stddev) in zip(feature_cols, moments)
    ]
    features += [f"double({_finite(name)} IS NULL)" for name in feature_cols]
    return array_to_vector(F.expr(f"array({', '.join(features)})"))


def scale_to_unit_variance(
    profiles: DataFrame, feature_cols: Sequence[str]
) -> list[Column]:
    """Divide each column by its population standard deviation, or use 0 if that is zero, null or non-finite."""
    stddevs = profiles.agg(*(F.stddev_pop(name) for name in feature_cols)).first()
    return [
        (
            F.col(name) / stddev if stddev and stddev < float("inf") else F.lit(0.0)
        ).alias(name)
        for name, stddev in zip(feature_cols, stddevs)
    ]
