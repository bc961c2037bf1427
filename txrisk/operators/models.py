"""Model inputs, class-weighted classifiers, scoring and explanations (Spark ML).

Each fitted model is a ``PipelineModel``: assembler -> scaler (divide by the
sample standard deviation, no centring) -> classifier, so the input scaling
is saved with the model.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.hashing import uniform01
from txrisk.operators.evaluation import roc_auc, score_table
from txrisk.operators.features import MODEL_INPUTS

MODEL_NAMES = ("logistic_regression", "random_forest", "gradient_boosted_trees")


def complete_inputs(features: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """Rows with every model input present (drops each card's first two rows)."""
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in inputs])
    return features.filter(cond)


def scaled_input_matrix(rows: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """transaction_id, label and the inputs divided by their sample standard
    deviation over ``rows`` (0 for a constant input), as an array."""
    sd = rows.agg(*[F.stddev_samp(F.col(c).cast("double")).alias(f"_sd{i}") for i, c in enumerate(inputs)])
    j = rows.crossJoin(F.broadcast(sd))
    scaled = [F.when(F.col(f"_sd{i}") > 0, F.col(c).cast("double") / F.col(f"_sd{i}")).otherwise(F.lit(0.0))
              for i, c in enumerate(inputs)]
    return j.select("transaction_id", F.col("label").cast("int"), F.array(*scaled).alias("features"))


def classifier(name: str, weight_col: str = "weight", seed: int = 42):
    common = dict(featuresCol="scaled", labelCol="label", weightCol=weight_col)
    if name == "logistic_regression":
        return LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.5, **common)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=100, maxDepth=10, featureSubsetStrategy="sqrt",
                                      subsamplingRate=0.8, seed=seed, **common)
    if name == "gradient_boosted_trees":
        return GBTClassifier(maxIter=50, maxDepth=5, stepSize=0.1, subsamplingRate=0.8, seed=seed, **common)
    raise ValueError(f"unknown model {name}")


def pipeline(name: str, inputs=MODEL_INPUTS, weight_col: str = "weight", seed: int = 42) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(inputs), outputCol="raw", handleInvalid="skip"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=False, withStd=True),
        classifier(name, weight_col, seed)])


def input_vectors(rows: DataFrame, keep, inputs=MODEL_INPUTS) -> DataFrame:
    """The columns ``keep`` and the inputs as one vector (``raw``), for rows whose inputs are all valid.

    :func:`fit` and :func:`score` take such rows too. Learners pass over their
    rows many times, so assembling the vectors once saves most of the reading.
    """
    return VectorAssembler(inputCols=list(inputs), outputCol="raw", handleInvalid="skip").transform(rows).select(*keep, "raw")


def varied_vectors(rows: DataFrame, feature: str, values: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """Input vectors of every row with ``feature`` set to each ``value`` of the short table ``values``, whose columns stay.

    The other inputs are assembled once per row, not once per value.
    """
    at = list(inputs).index(feature)
    parts = ["value"]
    for name, columns, place in (("_before", inputs[:at], 0), ("_after", inputs[at + 1:], 2)):
        if columns:
            rows = VectorAssembler(inputCols=list(columns), outputCol=name, handleInvalid="skip").transform(rows)
            parts.insert(place, name)
    varied = rows.select(*[p for p in parts if p != "value"]).crossJoin(F.broadcast(values))
    return input_vectors(varied, values.columns, parts)


def fit(train: DataFrame, name: str, seed: int = 42) -> PipelineModel:
    """Fit ``name`` to rows that hold the inputs, or their vectors."""
    whole = pipeline(name, seed=seed)
    if "raw" not in train.columns:
        return whole.fit(train)
    assembler, *stages = whole.getStages()
    return PipelineModel(stages=[assembler, *Pipeline(stages=stages).fit(train).stages])


def score(model: PipelineModel, rows: DataFrame, keep=("transaction_id", "label")) -> DataFrame:
    """fraud_probability = P(label 1); prediction = 1.0 only when it exceeds 0.5.

    ``rows`` hold the inputs, or their vectors.
    """
    out = (PipelineModel(stages=model.stages[1:]) if "raw" in rows.columns else model).transform(rows)
    p = vector_to_array(F.col("probability"))[1]
    return out.select(*keep, p.alias("fraud_probability")).withColumn(
        "prediction", F.when(F.col("fraud_probability") > 0.5, 1.0).otherwise(0.0))


def save(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to a new path."""
    model.write().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def linear_contributions(model: PipelineModel, rows: DataFrame, inputs=MODEL_INPUTS) -> DataFrame:
    """Per row and input: coefficient x (scaled input - its mean over ``rows``).

    The intercept plus coefficient . mean plus the contributions equals the
    model's log-odds. Only the coefficient vector (one value per input)
    travels to the executors.
    """
    lr = model.stages[-1]
    coef = [float(c) for c in lr.coefficients.toArray()]
    scaled = PipelineModel(stages=model.stages[:-1]).transform(rows).select(
        "transaction_id", vector_to_array("scaled").alias("_x"))
    means = scaled.agg(*[F.avg(F.col("_x")[i]).alias(f"_m{i}") for i in range(len(inputs))])
    j = scaled.crossJoin(F.broadcast(means))
    parts = F.array(*[F.struct(F.lit(name).alias("feature"),
                               (F.lit(coef[i]) * (F.col("_x")[i] - F.col(f"_m{i}"))).alias("contribution"))
                      for i, name in enumerate(inputs)])
    return j.select("transaction_id", F.explode(parts).alias("c")).select(
        "transaction_id", "c.feature", "c.contribution")


def log_odds(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The logistic model's raw margin for each row (for checking contributions)."""
    out = model.transform(rows)
    return out.select("transaction_id", vector_to_array("rawPrediction")[1].alias("log_odds"))


def random_places(rows: DataFrame, salt: str, id_col: str = "transaction_id", buckets: int = 1 << 16) -> DataFrame:
    """Number the rows 1, 2, ... in a random order that only their ids and
    ``salt`` decide (``_place``). Rows are ranked within narrow ranges of a
    hash, so no task orders them all."""
    rows = rows.withColumn("_u", uniform01(F.col(id_col), salt)).withColumn("_b", F.floor(F.col("_u") * buckets))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    carried = rows.groupBy("_b").agg(F.count(F.lit(1)).alias("_n")).select(
        "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_u", id_col))
    return rows.withColumn("_r", within).join(F.broadcast(carried), "_b").withColumn(
        "_place", F.col("_r") + F.col("_before")).drop("_u", "_b", "_r", "_before")


def permutation_importance(model: PipelineModel, rows: DataFrame, seed: int = 42, inputs=MODEL_INPUTS) -> DataFrame:
    """Per input: ROC AUC of ``model`` on ``rows``, the same after the input's
    values are shuffled among the rows, the loss, and its rank.

    Two random orders pair each row with another that lends it a value, so each
    value is kept as often as it was and one join serves all inputs.
    """
    own = random_places(rows.select("transaction_id", "label", *inputs), f"{seed}-own")
    lent = random_places(rows.select("transaction_id", F.struct(*inputs).alias("_lent")), f"{seed}-lent")
    pairs = own.join(lent.select("_place", "_lent"), "_place")
    varied = pairs.withColumn("feature", F.explode(F.array(*[F.lit(c) for c in ("", *inputs)]))).select(
        "feature", "label",
        *[F.when(F.col("feature") == c, F.col("_lent")[c]).otherwise(F.col(c)).alias(c) for c in inputs])
    auc = roc_auc(score_table(score(model, varied, keep=("feature", "label")), group="feature"), "feature")
    base = F.max(F.when(F.col("feature") == "", F.col("roc_auc"))).over(Window.partitionBy())  # one row per input
    out = auc.withColumn("base_auc", base).where("feature != ''").withColumn("importance", F.col("base_auc") - F.col("roc_auc"))
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), "feature"))
    return out.select("feature", "base_auc", F.col("roc_auc").alias("permuted_auc"), "importance", rank.alias("rank"))
