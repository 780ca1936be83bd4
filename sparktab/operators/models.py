"""Feature vectors, the three candidate classifiers, fitting and scoring with MLlib.

Training is MLlib's distributed tree aggregation; the scaler is fitted once per sweep and
shared by every candidate; scoring is a plain ``transform`` that runs in the executors.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.operators.binning import WEIGHT, in_shares, weighted_rows

RAW_VECTOR = "features_raw"
VECTOR = "features"
BINS = 32
MANY_ROWS = 200_000     # above this number trees are fitted on weighted rows


def assembler(cols) -> VectorAssembler:
    """Pack the features in order; a NULL or NaN feature is an error, never a silent 0."""
    return VectorAssembler(inputCols=list(cols), outputCol=RAW_VECTOR, handleInvalid="error")


def fit_scaler(assembled_train: DataFrame) -> StandardScalerModel:
    """Unit-variance scaling from the training rows only: divide by the sample standard
    deviation, no centring; a constant feature becomes 0.0."""
    return StandardScaler(inputCol=RAW_VECTOR, outputCol=VECTOR, withStd=True,
                          withMean=False).fit(assembled_train)


def logistic(max_iter: int = 200, tol: float = 1e-6, label: str = "label") -> LogisticRegression:
    """Unregularised logistic regression with intercept, threshold 0.5."""
    return LogisticRegression(featuresCol=VECTOR, labelCol=label, maxIter=max_iter, regParam=0.0,
                              elasticNetParam=0.0, tol=tol, fitIntercept=True, threshold=0.5)


def forest(seed: int = 42, num_trees: int = 200, max_depth: int = 8,
           label: str = "label") -> RandomForestClassifier:
    """Random forest: gini, 32 bins, bootstrap samples, automatic feature subsets.

    Every row meets every tree, so the histograms of all trees at once would be fetched from main
    memory for each row. Passes over a few trees, whose histograms stay in the processor's cache,
    take less than half the time.
    """
    return RandomForestClassifier(featuresCol=VECTOR, labelCol=label, numTrees=num_trees,
                                  maxDepth=max_depth, impurity="gini", maxBins=BINS,
                                  bootstrap=True, featureSubsetStrategy="auto", seed=seed,
                                  maxMemoryInMB=2)


def boosted(seed: int = 42, rounds: int = 100, max_depth: int = 5, step: float = 0.1,
            label: str = "label") -> GBTClassifier:
    """Gradient-boosted trees with logistic loss."""
    return GBTClassifier(featuresCol=VECTOR, labelCol=label, maxIter=rounds, maxDepth=max_depth,
                         maxBins=BINS, stepSize=step, lossType="logistic", seed=seed)


def candidates(seed: int = 42) -> list[tuple[str, object]]:
    """The sweep's candidates in their fixed order."""
    return [("LogReg", logistic()), ("RandomForest", forest(seed)), ("GBT", boosted(seed))]


def grows_trees(estimator) -> bool:
    return isinstance(estimator, (RandomForestClassifier, GBTClassifier))


def tree_rows(train: DataFrame, cols, scaler: StandardScalerModel, label_col: str = "label"
              ) -> DataFrame:
    """The scaled rows to fit trees on. Of many rows, those that share all bins and the label become
    one with their number as weight: hundreds of passes then take no longer than the number of
    different combinations of bins calls for."""
    scaled = scaler.transform(assembler(cols).transform(train))
    if train.count() <= MANY_ROWS:
        return scaled
    return weighted_rows(scaled, len(cols), BINS, VECTOR, label_col)


def fit(train: DataFrame, cols, estimator, scaler: StandardScalerModel | None = None,
        label_col: str = "label", for_trees: DataFrame | None = None) -> PipelineModel:
    """Assembler, scaler and classifier fitted on ``train``; a given fitted scaler is reused, and so
    are the ``tree_rows`` given as ``for_trees``.

    Boosted trees learn from weighted rows what they would from the single ones. A forest draws its
    bootstrap samples from about ``MANY_ROWS`` shares of like rows, drawn together: every row is in
    a tree's sample as likely as if drawn alone.
    """
    asm = assembler(cols)
    scaler = scaler or fit_scaler(asm.transform(train))
    if not grows_trees(estimator):
        return PipelineModel(stages=[asm, scaler, estimator.fit(scaler.transform(asm.transform(train)))])
    rows = tree_rows(train, cols, scaler, label_col) if for_trees is None else for_trees
    if WEIGHT in rows.columns:
        estimator = estimator.copy({estimator.weightCol: WEIGHT})
        if isinstance(estimator, RandomForestClassifier):
            rows = in_shares(rows, MANY_ROWS)
    return PipelineModel(stages=[asm, scaler, estimator.fit(rows)])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Append raw scores, class probabilities and the predicted class."""
    return model.transform(df)


def class1(vec: str | Column) -> Column:
    """Element for class 1 of a two-class score or probability vector."""
    v = F.col(vec) if isinstance(vec, str) else vec
    return vector_to_array(v)[1]


def as_array(vec: str | Column) -> Column:
    v = F.col(vec) if isinstance(vec, str) else vec
    return vector_to_array(v)
