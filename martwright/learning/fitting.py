"""Fit models on pre-aggregated, weighted training cells and use them to score DataFrames."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.aggregates import union_by_name
from martwright.sources.scratch import materialize

# Categories are hashed into a fixed number of features, so no vocabulary is ever collected.
_NUM_HASHED_FEATURES = 1 << 14

# The precision of a Gaussian prior on each coefficient. It regularizes rare categories, and its
# effect diminishes as the training set grows.
_L2_PENALTY = 2.0


def bin_value(value: Column, width: float) -> Column:
    """Round to the nearest multiple of ``width``, so that similar rows aggregate into one cell."""
    return F.rint(value / width) * width


def materialize_sorted(cells: DataFrame) -> DataFrame:
    """Sort and materialize training cells, so that fitting is independent of input row order."""
    return materialize(
        cells.repartition(*cells.columns).sortWithinPartitions(*cells.columns)
    )


def score_probability(
    train_df: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit logistic regression on ``train_df`` and add the ``probability`` of label 1 to ``df``.

    String and boolean features are categorical; null or unseen values have no effect.
    """
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=features, outputCol="features"
    )
    cells = _prepare_training_cells(
        train_df.groupBy(*features, "label").agg(F.count("*").alias("weight"))
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_L2_PENALTY / cells.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=1e-5,
        probabilityCol="chances",
        rawPredictionCol="",
        predictionCol="",
    ).fit(hasher.transform(cells))
    scored = model.transform(hasher.transform(df))
    return scored.select(
        *df.columns, vector_to_array(F.col("chances"))[1].alias("probability")
    )


def score_count(
    train_df: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Predict a count from numeric features and add it to ``df`` as ``expected``.

    ``train_df`` needs ``label`` (the count) and ``weight`` columns. Uses ridge regression, which
    has a closed-form solution; iterative Poisson regression diverges on outliers.
    """
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    label_means = train_df.groupBy(*features, F.col("weight").alias("each")).agg(
        F.avg("label").alias("label"), F.count("*").alias("rows")
    )
    cells = _prepare_training_cells(
        label_means.selectExpr(*features, "label", "rows * each AS weight")
    )
    ridge = LinearRegression(solver="normal", weightCol="weight", regParam=0.01)
    model = ridge.fit(assembler.transform(cells.fillna(0, features)))
    expected = F.greatest("prediction", F.lit(0.0)).alias("expected")
    return model.transform(assembler.transform(df)).select(*df.columns, expected)


def _prepare_training_cells(observed: DataFrame) -> DataFrame:
    """Materialize the cells, adding two null-feature rows labelled 0 and 1 as a Laplace prior.

    This allows a model to be fitted even if the training set is empty or has only one class.
    """
    prior = observed.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id AS label", "1L AS weight"
    )
    return materialize_sorted(union_by_name([observed, prior]))
