"""Early-claim risk model: one-hot encoding, random forest, scoring and cross-validation.

The model is an MLlib pipeline (string indexers and one-hot encoders fitted on the
training window only, a vector assembler, the random forest of ``operators.forest``), saved and loaded as one
``PipelineModel`` so encoders always travel with the forest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators.forest import Forest
from riskloom.operators.quantiles import group_positions
from riskloom.operators.reuse import reuse
from riskloom.plans.reports import TEST_WINDOW, TRAIN_WINDOW, in_window

KEY = ["proposal_number", "life_seq"]
LABEL = "label1"
CATEGORICAL = ["frequence", "is_po", "gender", "married_status", "ym"]
NUMERIC = ["life_seq", "total_premium", "ape", "height", "weight", "average_income", "total_sa",
           "daily_alcohol_consumption", "l12m_smoked", "avg_daily_cig", "impairments_count",
           "attended_age", "bmi", "ds_ps_ismedci", "agsale_pol_bad", "agsale_risk_score",
           "manually_uab", "productline_risk_score", "job_historical_riskscore"]


@dataclass(frozen=True)
class ForestSettings:
    """Forest settings: 300 trees, at least 5 training rows per leaf, unweighted."""
    num_trees: int = 300
    min_rows_per_leaf: int = 5
    max_depth: int = 8
    max_bins: int = 32
    seed: int = 20170101


#: Each level of the trees reads all rows, so a task gets no more than about so many.
ROWS_PER_TASK = 1_000_000


def training_rows(model: DataFrame, window: tuple[str, str] = TRAIN_WINDOW) -> DataFrame:
    return model.where(in_window("proposal_date", window))


def test_rows(model: DataFrame, window: tuple[str, str] = TEST_WINDOW) -> DataFrame:
    return model.where(in_window("proposal_date", window))


def with_category_text(df: DataFrame) -> DataFrame:
    """The categorical features as text columns ``<name>_text`` (integers in plain decimal)."""
    return df.withColumns({f"{c}_text": F.col(c).cast("string") for c in CATEGORICAL})


def forest_pipeline(settings: ForestSettings = ForestSettings()) -> Pipeline:
    """Indexers (byte-order vocabulary, unseen values kept apart), encoders, assembler, forest.

    With ``handleInvalid='keep'`` an unseen value gets index k, and the encoder's
    ``dropLast`` removes exactly that slot, so it encodes as all zeros and every
    vocabulary of k values gives k columns.
    """
    text = [f"{c}_text" for c in CATEGORICAL]
    idx = [f"{c}_idx" for c in CATEGORICAL]
    vec = [f"{c}_vec" for c in CATEGORICAL]
    indexer = StringIndexer(inputCols=text, outputCols=idx, stringOrderType="alphabetAsc",
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True)
    assembler = VectorAssembler(inputCols=NUMERIC + vec, outputCol="features")
    forest = Forest(LABEL, trees=settings.num_trees, depth=settings.max_depth, least=settings.min_rows_per_leaf,
                    bins=settings.max_bins, seed=settings.seed)
    return Pipeline(stages=[indexer, encoder, assembler, forest])


def spread_rows(train: DataFrame, *also: str) -> DataFrame:
    """What encoders and forest read of ``train``, and the columns ``also``, dealt out for the fit.

    The rows are hash-partitioned on the entity key over the cluster's parallelism
    first: the forest makes many passes over its input, and a small, coalesced input
    would otherwise train on one core. Hashing on the key and sorting also make the
    bagging independent of the input's order.
    """
    columns = [*KEY, LABEL, *(c for c in [*NUMERIC, *CATEGORICAL] if c not in KEY)]
    tasks = max(train.sparkSession.sparkContext.defaultParallelism, math.ceil(train.count() / ROWS_PER_TASK))
    spread = train.select(*columns, *also).repartition(tasks, *KEY).sortWithinPartitions(*columns)
    return with_category_text(spread).withColumn(LABEL, F.col(LABEL).cast("double"))


def fit_forest(train: DataFrame, settings: ForestSettings = ForestSettings()) -> PipelineModel:
    """Fit encoders and forest on ``train``."""
    # Indexers, encoders and the forest each read the input; keep it for the fit only.
    rows = spread_rows(train).persist()
    try:
        return forest_pipeline(settings).fit(rows)
    finally:
        rows.unpersist()


def vocabularies(model: PipelineModel) -> dict[str, list[str]]:
    """Learned vocabulary of each categorical feature, in index order."""
    labels = model.stages[0].labelsArray
    return {c: list(v) for c, v in zip(CATEGORICAL, labels)}


def feature_names(model: PipelineModel) -> list[str]:
    """Assembled feature names: numeric columns, then ``{column}_{index}`` per vocabulary entry."""
    names = list(NUMERIC)
    for c, vocab in vocabularies(model).items():
        names += [f"{c}_{i}" for i in range(len(vocab))]
    return names


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``risk_pct`` and ``nonrisk_pct`` (class probabilities) and the predicted class per row."""
    scored = model.transform(with_category_text(rows))
    p = vector_to_array("probability")
    return scored.select(*KEY, F.col(LABEL).cast("int").alias(LABEL),
                         p[1].alias("risk_pct"), p[0].alias("nonrisk_pct"),
                         F.col("prediction").cast("int").alias("prediction"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)


def training_summary(train: DataFrame, model: PipelineModel, settings: ForestSettings) -> DataFrame:
    """One row: training rows, positives, trees and assembled feature count."""
    width = len(NUMERIC) + sum(len(v) for v in vocabularies(model).values())
    counts = train.agg(F.count(F.lit(1)).alias("train_rows"),
                       F.count_if(F.col(LABEL) == 1).alias("train_positives"))
    return counts.select("train_rows", "train_positives",
                         F.lit(settings.num_trees).cast("int").alias("num_trees"),
                         F.lit(width).cast("int").alias("num_features"))


def feature_importance(spark: SparkSession, model: PipelineModel, top: int = 20) -> DataFrame:
    """The ``top`` features by normalised impurity importance, ties by name."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    rows = list(zip(feature_names(model), [float(v) for v in values]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return (df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select(F.col("rank").cast("int"), "feature", "importance"))


# ---------------------------------------------------------------- calibration


def held_out_scores(train: DataFrame, settings: ForestSettings = ForestSettings(), folds: int = 5, parallel_fits: int = 4) -> DataFrame:
    """``risk_pct`` of every training row by a forest that was fitted without the row's fold."""
    from concurrent.futures import ThreadPoolExecutor
    from functools import reduce
    assigned = reuse(stratified_folds(train, folds))

    def one(k: int) -> DataFrame:
        return score(fit_forest(assigned.where(F.col("fold") != k), settings), assigned.where(F.col("fold") == k))
    with ThreadPoolExecutor(max_workers=parallel_fits) as pool:
        return reduce(DataFrame.union, pool.map(one, range(1, folds + 1)))


def calibrated(scored: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``calibrated_pct``, the probability that a ``risk_pct`` has stood for among the ``known`` rows.

    It is the non-decreasing function of the score that comes nearest to the known labels, with
    straight lines between neighbouring scores. Equal scores are put together before the fit.
    """
    steps = known.groupBy("risk_pct").agg(F.avg(LABEL).alias("rate"), F.count(F.lit(1)).cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="risk_pct", labelCol="rate", weightCol="weight", predictionCol="calibrated_pct").fit(steps)
    return curve.transform(scored)


# ---------------------------------------------------------------- one-hot encoding as a table


def one_hot_positions(model_table: DataFrame, window: tuple[str, str] = TRAIN_WINDOW) -> DataFrame:
    """Per (row, categorical feature): the text value, its vocabulary position (null if unseen)
    and the vocabulary size, vocabularies learned from the training window in byte order.

    A vocabulary has one entry per column of the encoded model, so it is held as a literal map and
    the rows are not shuffled.
    """
    def entries(rows: DataFrame, about) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}_text").alias("value_text"), *about(c)) for c in CATEGORICAL]
        return with_category_text(rows).select(*KEY, F.explode(F.array(*pairs)).alias("kv")).select(*KEY, "kv.*")

    seen = entries(training_rows(model_table, window), lambda c: []).where("value_text is not null")
    words: dict[str, list[str]] = {c: [] for c in CATEGORICAL}
    for row in seen.select("feature", "value_text").distinct().orderBy("feature", "value_text").collect():
        words[row["feature"]].append(row["value_text"])

    def place(c: str) -> list:
        known = F.create_map(*[F.lit(x) for i, word in enumerate(words[c]) for x in (word, i)]).cast("map<string,int>")
        return [F.try_element_at(known, F.col(f"{c}_text")).alias("position"), F.lit(len(words[c])).alias("vocabulary_size")]
    return entries(model_table, place)


# ---------------------------------------------------------------- cross-validation


def stratified_folds(train: DataFrame, folds: int = 10, order: Sequence[str] = ("proposal_date", *KEY)
                     ) -> DataFrame:
    """Add ``fold`` 1..folds: per label class, contiguous blocks in ``order``, larger blocks first."""
    first, *rest = order
    ranked = group_positions(train, [LABEL], first, rest)
    q = F.floor(F.col("_n") / folds)
    r = F.col("_n") - q * folds
    big = r * (q + 1)
    fold = F.when(F.col("_idx") < big, F.floor(F.col("_idx") / (q + 1)) + 1) \
            .otherwise(r + F.floor((F.col("_idx") - big) / q) + 1)
    return ranked.withColumn("fold", fold.cast("int")).drop("_idx", "_n")


def cross_validate(train: DataFrame, settings: ForestSettings = ForestSettings(), folds: int = 10,
                   parallel_fits: int = 4) -> DataFrame:
    """Per fold: rows, positives, accuracy and positive-class F1 of a forest fitted on the other folds.

    Up to ``parallel_fits`` fold fits run as concurrent Spark jobs, as MLlib's own
    cross-validator does with its ``parallelism`` setting; each fit is distributed.
    """
    spark = train.sparkSession
    assigned = stratified_folds(train, folds)
    if spark.sparkContext.getCheckpointDir():
        assigned = assigned.checkpoint(eager=True)
    else:
        assigned = assigned.persist()
    # Every fit reads most of the rows, so they are dealt out once for all fits.
    rows = spread_rows(assigned, "fold").persist()
    try:
        results = _fold_metrics(rows, settings, folds, parallel_fits)
    finally:
        rows.unpersist()
        assigned.unpersist()
    return spark.createDataFrame(results, "fold int, test_rows bigint, test_positives bigint, "
                                          "accuracy double, f1 double")


def _fold_metrics(rows: DataFrame, settings: ForestSettings, folds: int, parallel_fits: int
                  ) -> list[tuple]:
    from concurrent.futures import ThreadPoolExecutor

    def one(k: int) -> tuple:
        model = forest_pipeline(settings).fit(rows.where(F.col("fold") != k))
        pred = score(model, rows.where(F.col("fold") == k))
        m = pred.agg(
            F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col(LABEL) == 1).alias("test_positives"),
            F.count_if(F.col(LABEL) == F.col("prediction")).alias("correct"),
            F.count_if((F.col(LABEL) == 1) & (F.col("prediction") == 1)).alias("tp"),
            F.count_if((F.col(LABEL) == 0) & (F.col("prediction") == 1)).alias("fp"),
            F.count_if((F.col(LABEL) == 1) & (F.col("prediction") == 0)).alias("fn")).first()
        n = m["test_rows"]
        denom = 2 * m["tp"] + m["fp"] + m["fn"]
        return (k, n, m["test_positives"], (m["correct"] / n) if n else 0.0,
                (2 * m["tp"] / denom) if denom else 0.0)

    with ThreadPoolExecutor(max_workers=max(1, parallel_fits)) as pool:
        return list(pool.map(one, range(1, folds + 1)))
