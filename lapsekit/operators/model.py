"""Churn classifier: MLlib boosted trees over the snapshot features.

The model input is every snapshot column except the keys and the label, in a
fixed order. Nulls (a 0/0 share, a gap that cannot be filled) become a
sentinel in the model input only; the label is cast to double. The decision
threshold is applied by the caller on the probability, not MLlib's 0.5.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.functions.lines import channel_columns
from lapsekit.settings import DEFAULT_CHANNELS, ModelSettings

KEY_COLUMNS = ("fold", "split", "anchor_date", "client_id")
LABEL_COLUMN = "churn"


def feature_columns(channels: tuple[str, ...] = DEFAULT_CHANNELS) -> list[str]:
    return [
        "sales_net",
        "quantity",
        *channel_columns(channels),
        "perc_sales_net",
        "perc_quantity",
        "perc_nr_orders",
        "avg_time_purchase",
        "return_count",
        "ret_pct",
        "return_count_now",
        "ret_pct_now",
    ]


def model_input(snaps: DataFrame, features: list[str], missing: float = -1.0) -> DataFrame:
    """Keys, features as non-null doubles, and the label as double."""
    keys = [c for c in KEY_COLUMNS if c in snaps.columns]
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(missing)).alias(c) for c in features]
    label = [F.col(LABEL_COLUMN).cast("double").alias("label")] if LABEL_COLUMN in snaps.columns else []
    extra = [F.col(LABEL_COLUMN)] if LABEL_COLUMN in snaps.columns else []
    return snaps.select(*keys, *cols, *label, *extra)


BOOSTED_TREES, RANDOM_FOREST = "boosted_trees", "random_forest"


def churn_pipeline(features: list[str], settings: ModelSettings = ModelSettings(), kind: str = BOOSTED_TREES) -> Pipeline:
    common = {"featuresCol": "features", "labelCol": "label", "maxBins": settings.max_bins, "seed": settings.seed}
    learners = {
        BOOSTED_TREES: lambda: GBTClassifier(
            maxIter=settings.max_iter, maxDepth=settings.max_depth, stepSize=settings.step_size, lossType="logistic", **common),
        RANDOM_FOREST: lambda: RandomForestClassifier(numTrees=settings.forest_trees, maxDepth=settings.forest_depth, **common),
    }
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), learners[kind]()])


ROWS_PER_TRAIN_PARTITION = 200_000
SHARED_PARTITIONS, LEAST_SHARED_ROWS = 8, 25_000


def train_partitions(rows: int) -> int:
    """Partitions for a fit on ``rows`` rows, which depend on nothing else.

    Every pass over the rows takes one task per partition, so mid-sized snapshots
    are shared out too. Each task sends the histograms of all open nodes, whatever its
    rows: hence no more than eight partitions until these would hold too many rows.
    """
    shared = min(SHARED_PARTITIONS, -(-rows // LEAST_SHARED_ROWS))
    return max(1, shared, -(-rows // ROWS_PER_TRAIN_PARTITION))


def fit_churn_model(train: DataFrame, features: list[str], settings: ModelSettings = ModelSettings(),
                    kind: str = BOOSTED_TREES) -> PipelineModel:
    """Fit on a train snapshot.

    Trees are built from per-partition histograms, so the input is given a
    layout that depends only on the rows: hash partitions by client, sorted by
    client. The fit does not then depend on the order or partitioning the
    snapshot arrived in. The laid-out input is persisted for the tree passes
    and released after.
    """
    data = model_input(train, features, settings.missing_value)
    n = data.count()
    if n == 0:
        raise ValueError("empty train snapshot")
    laid_out = data.repartition(train_partitions(n), "client_id").sortWithinPartitions("client_id").persist()
    try:
        return churn_pipeline(features, settings, kind).fit(laid_out)
    finally:
        laid_out.unpersist()


def score_clients(model: PipelineModel, snaps: DataFrame, features: list[str],
                  settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Keys, label and ``preds``, the probability of the churn class."""
    scored = model.transform(model_input(snaps, features, settings.missing_value))
    keys = [c for c in KEY_COLUMNS if c in snaps.columns]
    label = [LABEL_COLUMN] if LABEL_COLUMN in snaps.columns else []
    return scored.select(*keys, *label, vector_to_array("probability")[1].alias("preds"))


def save_model(model: PipelineModel, path: str, features: list[str]) -> str:
    """Save the fitted pipeline under ``path/model`` and its ordered feature list
    under ``path/features`` (one row per feature, with its position)."""
    model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.builder.getOrCreate()
    rows = [(i, f) for i, f in enumerate(features)]
    spark.createDataFrame(rows, "position int, feature string").coalesce(1).write.mode("overwrite").json(
        f"{path}/features")
    return path


def load_model(path: str) -> tuple[PipelineModel, list[str]]:
    """A saved pipeline and its feature list."""
    spark = SparkSession.getActiveSession()
    rows = spark.read.schema("position int, feature string").json(f"{path}/features").collect()
    return PipelineModel.load(f"{path}/model"), [r["feature"] for r in sorted(rows, key=lambda r: r["position"])]


def feature_matrix(snaps: DataFrame, features: list[str], missing: float = -1.0) -> DataFrame:
    """Keys, the assembled feature vector and the label, as the classifier reads them."""
    data = model_input(snaps, features, missing)
    keys = [c for c in KEY_COLUMNS if c in data.columns]
    label = ["label"] if "label" in data.columns else []
    return VectorAssembler(inputCols=features, outputCol="features").transform(data).select(*keys, "features", *label)


def fit_calibration(scores: DataFrame) -> IsotonicRegressionModel:
    """The never-falling function of ``preds`` closest to what clients did, by least squares.

    Rows are first counted per score, so the fit handles each score once.
    """
    per_score = scores.groupBy("preds").agg(F.avg(F.col(LABEL_COLUMN).cast("double")).alias("label"), F.count(F.lit(1)).cast("double").alias("rows"))
    return IsotonicRegression(featuresCol="preds", labelCol="label", weightCol="rows", predictionCol="calibrated").fit(per_score)
