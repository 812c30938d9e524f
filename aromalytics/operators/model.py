"""The market-hit classifier: a seeded split, a random forest and its evaluation.

Training is distributed MLlib (``RandomForestClassifier``); the split is a
hash of the product id, so the same rows are held out on any cluster size or
partitioning, unlike ``randomSplit``.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ensure_checkpoint_dir
from .features import FEATURES, LABEL

TEST_BOUND = "33333333"  # md5 prefixes below this hex string (about 20%) form the test split


def in_test_split(product_id: str = "product_id", seed: int = 42) -> "F.Column":
    """True when md5('<seed>:<product_id>') sorts below '33333333' (about a fifth of ids)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(product_id).cast("string"))) < F.lit(TEST_BOUND)


def split_train_test(features: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    flagged = features.withColumn("in_test", in_test_split("product_id", seed))
    return flagged.where(~F.col("in_test")), flagged.where(F.col("in_test"))


def train_success_model(train: DataFrame, trees: int = 100, seed: int = 42, max_depth: int = 8,
                        min_instances_per_node: int = 1, features: list[str] = FEATURES) -> PipelineModel:
    """Fit the vector assembler and a random forest of ``trees`` trees on the training rows.

    Depth is bounded (``max_depth``) so tree size, and the model broadcast to
    executors at scoring time, does not grow with the data. Each row's tree
    position is cached between levels (``cacheNodeIds``) and, with the
    reliable checkpoint folder set, checkpointed every 10 levels.
    """
    ensure_checkpoint_dir(train.sparkSession)
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol=LABEL, featuresCol="features", numTrees=trees, seed=seed,
                                    maxDepth=max_depth, minInstancesPerNode=min_instances_per_node,
                                    featureSubsetStrategy="sqrt", cacheNodeIds=True, checkpointInterval=10)
    return Pipeline(stages=[assembler, forest]).fit(train.withColumn(LABEL, F.col(LABEL).cast("double")))


def predict_success(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probability`` of being a hit and ``prediction`` (1 when probability > 0.5)."""
    scored = model.transform(rows)
    p1 = vector_to_array("probability")[1]
    return (scored.withColumn("probability", p1)
            .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
            .drop("features", "rawPrediction"))


def model_accuracy(scored_test: DataFrame, train_count: DataFrame | None = None) -> DataFrame:
    """One row: test size, majority-class share and accuracy on the scored test rows."""
    agg = scored_test.agg(F.count(F.lit(1)).alias("test_count"),
                          F.sum(F.col(LABEL)).alias("positives"),
                          F.sum((F.col("prediction") == F.col(LABEL)).cast("int")).alias("correct"))
    n = F.col("test_count").cast("double")
    return agg.select(
        "test_count",
        (F.greatest(F.col("positives"), F.col("test_count") - F.col("positives")) / n).alias("majority_share"),
        (F.col("correct") / n).alias("accuracy"))


def feature_importance(model: PipelineModel, features: list[str] = FEATURES) -> DataFrame:
    """The model's features with their importance (summing to 1), most important first."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    spark = SparkSession.active()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    rows = spark.createDataFrame(list(zip(features, [float(v) for v in values])), schema)
    return rows.orderBy(F.col("importance").desc(), "feature")


def poisson_weight(key: str, replicate: str) -> "F.Column":
    """How often a row is drawn in a bootstrap replicate: a Poisson(1) number that follows from hashes of both."""
    place = F.pmod(F.xxhash64(F.lit("bootstrap"), F.col(replicate), F.col(key)), F.lit(1 << 53)) / float(1 << 53)
    shares = [math.exp(-1) / math.factorial(k) for k in range(12)]
    return sum(((place >= sum(shares[:k + 1])).cast("int") for k in range(12)), F.lit(0))


def accuracy_gain(scored: DataFrame, replicates: int = 2000) -> DataFrame:
    """One row: how two models do on the same rows, and a 95% interval of the second one's gain in accuracy.

    ``scored`` holds product_id, the label, ``base`` and ``extended`` (predictions). The interval is a bootstrap in
    one pass: each row joins each replicate with a weight hashed from its id, so that reruns
    agree on any partitioning, and only sums per replicate are shuffled.
    """
    right = lambda model: (F.col(model) == F.col(LABEL)).cast("long")
    rows = scored.select("product_id", right("base").alias("base"), right("extended").alias("extended"))
    totals = rows.agg(F.count("*").alias("test_count"), F.avg("base").alias("base_accuracy"), F.avg("extended").alias("extended_accuracy"),
                      F.count_if(F.col("base") > F.col("extended")).alias("base_only"),
                      F.count_if(F.col("extended") > F.col("base")).alias("extended_only"))
    drawn = (rows.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
             .withColumn("weight", poisson_weight("product_id", "replicate"))
             .groupBy("replicate").agg((F.try_divide(F.sum(F.col("weight") * (F.col("extended") - F.col("base"))),
                                                     F.sum("weight").cast("double"))).alias("gain")))
    ends = drawn.select(F.percentile("gain", F.array(F.lit(0.025), F.lit(0.975)))).scalar()
    gain = F.try_divide((F.col("extended_only") - F.col("base_only")).cast("double"), F.col("test_count").cast("double"))
    return totals.withColumn("ends", ends).select(*totals.columns, gain.alias("gain"), F.col("ends")[0].alias("gain_low"),
                                         F.col("ends")[1].alias("gain_high"))
