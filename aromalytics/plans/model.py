"""Success-model jobs: feature table, training, evaluation, importance, scoring and export."""

from __future__ import annotations

import hashlib
import json

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import model as mdl
from ..operators.demand import keyword_seasonality
from ..operators.market import classify_trend
from ..operators.prices import DRIVERS, competitor_price_position, price_driver_features
from ..session import output_root
from ..sources.schemas import MODEL_INPUT
from ..sources.sinks import export_report, latest_run, load_table, new_run_folder, stable_copy, write_parquet
from ..sources.tables import read_source_csv, table_path
from ..functions.rules import SUCCESS_THRESHOLD
from .common import inputs, output, prepare


MODEL_INPUT_TABLE = "market.model_input"


def model_input_ingest(spark: SparkSession, csv_path: str, table: str = MODEL_INPUT_TABLE) -> DataFrame:
    """Load the model's input file, a CSV under its source's column names, replacing the model input table."""
    return load_table(read_source_csv(prepare(spark), csv_path, MODEL_INPUT), table)


def _feature_table(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    if table is not None:
        return feat.build_features(prepare(spark).table(table).withColumnRenamed("rating_value", "rating_raw"))
    (model_input,) = inputs(spark, data_dir, "product_features")
    return feat.build_features(model_input)


# Raise when training itself changes, so that models of older code are not reused.
FIT_VERSION = 2
# Fitted models of this process, by (SparkContext, model folder).
_FITTED: dict = {}


def input_fingerprint(spark: SparkSession, path: str, *params) -> str:
    """Hash of the input files (path, size, modification time) and the parameters.

    The file listing comes from the ``binaryFile`` source with its content
    column pruned, so no data is read; any rewrite of the input changes it.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h"), "length")
             .agg(F.count("h"), F.bit_xor("h"), F.sum("length")).first())
    text = json.dumps([*files, *map(str, params)])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def fit_success_model(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42,
                      max_depth: int = 8, retrain: bool = False) -> tuple[DataFrame, PipelineModel]:
    """Feature rows flagged ``in_test`` and the forest fitted on the training rows only.

    A fitted forest is saved under ``<output root>/models/success/<fingerprint>``
    and reused by the importance, scoring and export jobs while the input files, the
    parameters and the definitions of label and features are unchanged. ``retrain``
    fits anew in any case.
    """
    features = _feature_table(spark, data_dir).withColumn("in_test", mdl.in_test_split("product_id", seed))
    fingerprint = input_fingerprint(spark, table_path(data_dir, "product_features"), trees, seed, max_depth,
                                    SUCCESS_THRESHOLD, feat.FEATURE_TABLE_COLUMNS, FIT_VERSION)
    model_dir = f"{output_root(spark)}/models/success/{fingerprint}"
    cache_key = (id(spark.sparkContext), model_dir)
    if cache_key in _FITTED and not retrain:
        return features, _FITTED[cache_key]
    model = None
    saved = None if retrain else latest_run(spark, model_dir, "stages/*/metadata/part-*")
    if saved is not None:
        try:
            model = PipelineModel.load(saved)
        except Exception:
            model = None
    if model is None:
        # the forest reads its input several times; keep the training rows for the fit
        train = features.where(~F.col("in_test")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = mdl.train_success_model(train, trees, seed, max_depth)
        finally:
            train.unpersist()
        model.write().save(new_run_folder(model_dir))
    _FITTED[cache_key] = model
    return features, model


def success_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     table: str | None = None) -> DataFrame:
    """Write the model's feature table and return it as written.

    Built from the file in ``data_dir``, or from ``table`` as ``model_input_ingest`` leaves it.
    """
    folder = write_parquet(_feature_table(spark, data_dir, table).select(*feat.FEATURE_TABLE_COLUMNS),
                           output(spark, "success_features", out_dir))
    return spark.read.parquet(folder)


def success_model_evaluation(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Train on the fixed 80/20 split; one row with split sizes, majority share and accuracy."""
    features, model = fit_success_model(spark, data_dir, trees, seed, retrain=True)
    scored = mdl.predict_success(model, features.where(F.col("in_test")))
    train_count = features.where(~F.col("in_test")).select(F.count(F.lit(1))).scalar()
    return mdl.model_accuracy(scored).select(train_count.alias("train_count"), "test_count", "majority_share",
                                             "accuracy")


def success_feature_importance(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """The five features ranked by importance in the fitted forest."""
    _, model = fit_success_model(spark, data_dir, trees, seed)
    return mdl.feature_importance(model)


def success_price_drivers(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Rank purchase intent, price elasticity and brand reputation by how much each drives a market hit."""
    tables = inputs(spark, data_dir, "product_features", "product_sales", "perfumes")
    features = spark.read.parquet(write_parquet(price_driver_features(*tables), output(spark, "price_drivers", out_dir)))
    train = features.where(~mdl.in_test_split("product_id", seed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return mdl.feature_importance(mdl.train_success_model(train, trees, seed, features=DRIVERS), DRIVERS)
    finally:
        train.unpersist()


def success_batch_scoring(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Score every usable product (train and test); write and return the scored table."""
    features, model = fit_success_model(spark, data_dir, trees, seed)
    scored = mdl.predict_success(model, features).select(
        "product_id", "is_success", "prediction", "probability", "in_test")
    return spark.read.parquet(write_parquet(scored, output(spark, "success_scores", out_dir)))


def success_analysis_export(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42,
                            out_dir: str | None = None) -> DataFrame:
    """Export the feature table and the importance table as one report folder; return the features."""
    features, model = fit_success_model(spark, data_dir, trees, seed)
    path = output(spark, "success_report", out_dir)
    written = export_report({"features": features.select(*feat.FEATURE_TABLE_COLUMNS),
                             "feature_importance": mdl.feature_importance(model)}, path)
    return spark.read.parquet(written["features"])


def success_model_upgrade(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42,
                          out_dir: str | None = None) -> DataFrame:
    """Whether seasonal trends and competitor prices improve the market-hit model: both accuracies, and how sure the gain is.

    Both models are trained and tested on the same rows. The extended feature table is written.
    """
    perfumes, sales, interest = inputs(spark, data_dir, "perfumes", "product_sales", "search_interest")
    features, base = fit_success_model(spark, data_dir, trees, seed)
    extended = feat.add_market_features(features, competitor_price_position(perfumes, sales), classify_trend(perfumes),
                                        keyword_seasonality(interest))
    extended = spark.read.parquet(write_parquet(extended, output(spark, "extended_features", out_dir)))
    model = mdl.train_success_model(extended.where(~F.col("in_test")), trees, seed, features=feat.FEATURES + feat.MARKET_FEATURES)
    test = extended.where(F.col("in_test"))
    predicted = lambda fitted, name: mdl.predict_success(fitted, test).select("product_id", F.col("prediction").alias(name))
    scored = test.select("product_id", feat.LABEL).join(predicted(base, "base"), "product_id").join(predicted(model, "extended"), "product_id")
    return mdl.accuracy_gain(stable_copy(scored))
