"""Training fraud classifiers and k-means on Spark ML.

Every classifier is a ``PipelineModel`` whose first stages hold the
feature scaling (a SQL projection dividing raw columns by their divisors,
then a vector assembler), so a saved model scores raw transactions and a
reloaded one predicts exactly as the fitted one did.

Settings are fixed per model kind and differ from the ``pyspark.ml``
defaults:

- logistic regression: no penalty, no intercept (option), prediction 1
  when the probability is strictly above 0.5;
- linear SVM: hinge loss plus 0.01 * |w|^2 / 2, no intercept, solved by
  ``fraudlens.operators.linear_svm`` and saved as a SQL scoring stage;
- random forest: 3 Gini trees, depth 4, 32 bins, all features tried at
  every node, bootstrap samples, **majority vote** of the trees (Spark ML
  averages class probabilities instead);
- boosted trees: 3 rounds of log-loss boosting, depth 3, rate 0.1;
- k-means: random starting points, at most 10 iterations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions.layouts import fixed_divisors, layout_columns
from fraudlens.operators.linear_svm import fit_linear_svm
from fraudlens.functions.vectors import nearest_centre

FEATURES = "features"
LABEL = "label"
SVM_MARGIN = "svm_margin"
SVM_REG = 0.01
KINDS = ("logistic", "svm", "forest", "gbt")


def _fmt(x: float) -> str:
    return repr(float(x))


def scaling_stages(names: Sequence[str], divisors: Mapping[str, float]) -> list:
    """A SQL projection ``f_i = col_i / d_i`` and an assembler into ``features``."""
    exprs = []
    for i, name in enumerate(names):
        d = float(divisors.get(name, 1.0))
        exprs.append(f"`{name}` AS f{i}" if d == 1.0 else f"`{name}` / {_fmt(d)} AS f{i}")
    sql = SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"f{i}" for i in range(len(names))], outputCol=FEATURES,
                                handleInvalid="error")
    return [sql, assembler]


def make_estimator(kind: str, seed: int = 42, fit_intercept: bool = False):
    if kind == "logistic":
        return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, fitIntercept=fit_intercept,
                                  regParam=0.0, elasticNetParam=0.0, maxIter=500, tol=1e-10,
                                  threshold=0.5)
    if kind == "forest":
        # The rule for large feature sets would hide one of two features from a
        # node, and trees without a split are the result.
        return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, numTrees=3, maxDepth=4,
                                      maxBins=32, impurity="gini", featureSubsetStrategy="all",
                                      bootstrap=True, seed=seed)
    if kind == "gbt":
        return GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, maxIter=3, maxDepth=3, stepSize=0.1,
                             maxBins=32, lossType="logistic", seed=seed)
    raise ValueError(f"unknown classifier kind {kind!r}; expected one of {KINDS}")


@dataclass
class FraudClassifier:
    """A fitted pipeline plus the rule that turns it into 0/1 predictions."""

    model: PipelineModel
    kind: str
    coefficients: Sequence[float] | None = None

    @property
    def final(self):
        return self.model.stages[-1]

    def features(self, df: DataFrame) -> DataFrame:
        return PipelineModel(stages=self.model.stages[:-1]).transform(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` (0/1) and ``score`` to raw rows.

        Forests vote: each tree predicts a class and the majority wins;
        ``score`` is the share of trees voting 1.  Other kinds keep Spark
        ML's prediction; ``score`` is the probability of fraud (logistic),
        the margin (SVM) or the boosted margin (trees).
        """
        keep = [c for c in df.columns if c not in ("score", "prediction")]
        feats = self.features(df)
        if self.kind == "forest":
            out = _majority_vote(self.final, feats)
        elif self.kind == "svm":
            out = self.final.transform(feats).withColumn("score", F.col(SVM_MARGIN))
        else:
            out = self.final.transform(feats)
            if self.kind == "logistic":
                score = vector_to_array(F.col("probability"))[1]
            else:
                score = vector_to_array(F.col("rawPrediction"))[1]
            out = out.withColumn("score", score)
        return out.select(*keep, "score", "prediction")

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path)

    @staticmethod
    def load(path: str) -> "FraudClassifier":
        model = PipelineModel.load(path)
        return FraudClassifier(model, kind_of(model.stages[-1]))


def kind_of(stage) -> str:
    if isinstance(stage, SQLTransformer) and SVM_MARGIN in stage.getStatement():
        return "svm"
    name = type(stage).__name__
    return {"LogisticRegressionModel": "logistic",
            "RandomForestClassificationModel": "forest", "GBTClassificationModel": "gbt"}[name]


def _majority_vote(forest: RandomForestClassificationModel, feats: DataFrame) -> DataFrame:
    trees: list[DecisionTreeClassificationModel] = forest.trees
    out = feats
    vote_cols = []
    for i, tree in enumerate(trees):
        col = f"__vote{i}"
        tree = tree.copy()
        tree.setFeaturesCol(FEATURES).setPredictionCol(col).setRawPredictionCol("").setProbabilityCol("")
        out = tree.transform(out)
        vote_cols.append(col)
    ones = sum((F.col(c) for c in vote_cols), F.lit(0.0))
    return (out.withColumn("score", ones / F.lit(float(len(trees))))
            .withColumn("prediction", F.when(ones > F.lit(len(trees) / 2.0), F.lit(1.0)).otherwise(F.lit(0.0)))
            .drop(*vote_cols))


def fit_classifier(train: DataFrame, kind: str, layout: str = "p3",
                   divisors: Mapping[str, float] | None = None, seed: int = 42,
                   fit_intercept: bool = False, label: str = "Class") -> FraudClassifier:
    """Fit a scaling-plus-model pipeline on raw training rows."""
    names = layout_columns(layout)
    divs = divisors if divisors is not None else fixed_divisors(layout)
    labelled = train.withColumn(LABEL, F.col(label).cast("double"))
    if kind == "svm":
        if fit_intercept:
            raise ValueError("the linear SVM is fitted through the origin")
        sql = scaling_stages(names, divs)[0]
        cols = [f"f{i}" for i in range(len(names))]
        w = fit_linear_svm(sql.transform(labelled), cols, LABEL, reg=SVM_REG)
        return FraudClassifier(PipelineModel(stages=[sql, svm_scoring_stage(w)]), "svm", list(map(float, w)))
    stages = scaling_stages(names, divs) + [make_estimator(kind, seed, fit_intercept)]
    model = Pipeline(stages=stages).fit(labelled)
    coefficients = None
    if kind == "logistic":
        coefficients = list(map(float, model.stages[-1].coefficients.toArray()))
    return FraudClassifier(model, kind, coefficients)


def svm_scoring_stage(weights: Sequence[float]) -> SQLTransformer:
    """The fitted SVM as a saved SQL stage: margin ``w.f`` and prediction ``margin > 0``."""
    margin = " + ".join(f"{_fmt(w)} * f{i}" for i, w in enumerate(weights)) or "0.0"
    return SQLTransformer(statement=(
        f"SELECT *, CASE WHEN {SVM_MARGIN} > 0.0 THEN 1.0 ELSE 0.0 END AS prediction "
        f"FROM (SELECT *, CAST({margin} AS DOUBLE) AS {SVM_MARGIN} FROM __THIS__)"))


def coefficient_rows(clf: FraudClassifier, names: Sequence[str], with_intercept: bool = False):
    """``(feature_index, feature, coefficient)`` tuples of a linear model."""
    weights = clf.coefficients if clf.coefficients is not None else clf.final.coefficients.toArray()
    rows = [(i, n, float(w)) for i, (n, w) in enumerate(zip(names, weights))]
    if with_intercept:
        rows.insert(0, (-1, "intercept", float(clf.final.intercept)))
    return rows


# ---------------------------------------------------------------- k-means

def cluster_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A vector column ``features`` over the listed columns (repeats allowed)."""
    return df.withColumn(FEATURES, array_to_vector(F.array(*[F.col(c).cast("double") for c in columns])))


def fit_kmeans(points: DataFrame, k: int = 2, seed: int = 42, max_iter: int = 10, restarts: int = 3,
               tol: float = 1e-4) -> list[list[float]]:
    """Best of ``restarts`` random-start k-means fits; centres sorted ascending.

    The data stays distributed; only the ``k`` centres and the cost of
    each fit reach the driver.
    """
    best = None
    for r in range(max(1, restarts)):
        model = KMeans(k=k, maxIter=max_iter, initMode="random", seed=seed + r, tol=tol,
                       featuresCol=FEATURES).fit(points)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    return sorted(best[1])


def cluster_costs(points: DataFrame, columns: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Per cluster: n_points, sum of unsquared distances and sum of squares."""
    cluster, d2 = nearest_centre([F.col(c) for c in columns], centres)
    return (points.select(cluster.alias("cluster_id"), d2.alias("d2"))
            .groupBy("cluster_id")
            .agg(F.count(F.lit(1)).alias("n_points"), F.sum(F.sqrt("d2")).alias("sum_distance"),
                 F.sum("d2").alias("wssse")))
