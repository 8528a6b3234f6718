"""Model jobs: feature frame, split, fits, metrics, searches, scoring and forecasts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_grid.jobs.analysis import cell_area_features
from incident_grid.jobs.common import CATEGORY, PLACE, derived_table, input_digest, tables, write_table
from incident_grid.ml import dense as D
from incident_grid.ml import forecast as FC
from incident_grid.ml import frame as MF
from incident_grid.ml import metrics as ME
from incident_grid.ml import models as MO
from incident_grid.ml import outlook as OL
from incident_grid.ml.scoring import named_features, score_requests, with_feature_names
from incident_grid.operators import timeseries as TS
from incident_grid.session import shared_dir, ship_package
from incident_grid.sources.requests import validate_requests


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        return MF.model_frame(cell_area_features(spark, data_dir), tables(spark, data_dir).incidents,
                              CATEGORY, PLACE)
    return derived_table(spark, "model_frame", data_dir, build)


def frame_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived_table(spark, "model_frame_split", data_dir,
                         lambda: MF.train_test_split(model_frame(spark, data_dir), 0.2, 42))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_split(spark, data_dir).select(*MF.KEY, "split")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return MF.standard_scale(frame_split(spark, data_dir)).select(*MF.KEY, "split", "scaled")


def _model_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Models saved by this application, one folder per model and state of the inputs."""
    return f"{shared_dir(spark)}/models/{spark.sparkContext.applicationId}/{name}_{input_digest(spark, data_dir)}"


def _classifier(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    pred, model = MO.classifier_predictions(frame_split(spark, data_dir), kind)
    model.write().overwrite().save(_model_path(spark, f"{kind}_classifier", data_dir))
    return pred


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier(spark, data_dir, "logistic")


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier(spark, data_dir, "tree")


def forest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _classifier(spark, data_dir, "forest")


def _regressor(spark: SparkSession, data_dir: str, kind: str) -> tuple[DataFrame, object]:
    split = frame_split(spark, data_dir)
    model = MO.fit_regressor(split, kind)
    model.write().overwrite().save(_model_path(spark, f"{kind}_regressor", data_dir))
    return MO.regress(model, split.filter(F.col("split") == "test")), model


def linear_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    pred, model = _regressor(spark, data_dir, "linear")
    write_table(spark, pred, "linear_regressor_test_predictions")
    return MO.coefficients(spark, model)


def ridge_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _regressor(spark, data_dir, "ridge")
    return MO.coefficients(spark, model)


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, "tree")[0]


def forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, "forest")[0]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ME.confusion_matrix(spark, logistic_classifier(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ME.classification_metrics(logistic_classifier(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ME.regression_metrics(linear_regressor_predictions(spark, data_dir))


def linear_regressor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _regressor(spark, data_dir, "linear")[0]


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three classifiers on one split, fitted at the same time; predictions and confusion matrices are written per model."""
    split = frame_split(spark, data_dir)
    ship_package(spark)

    def predictions(kind: str) -> DataFrame:
        return write_table(spark, MO.classifier_predictions(split, kind)[0], f"{kind}_classifier_test_predictions")
    kinds = ("logistic", "tree", "forest")
    with ThreadPoolExecutor(len(kinds)) as pool:
        predicted = dict(zip(kinds, pool.map(predictions, kinds)))
    tagged, metrics, matrices = [], [], []
    for kind, pred in predicted.items():
        tagged.append(pred.withColumn("model", F.lit(kind)))
        matrices.append(ME.confusion_matrix(spark, pred).withColumn("model", F.lit(kind)))
        rows = pred.count()
        metrics.append(ME.classification_metrics(pred).select(
            F.lit(kind).alias("model"), "accuracy", "precision", "recall", "f1", F.lit(rows).cast("long").alias("test_rows")))
    write_table(spark, _union(tagged), "classifier_test_predictions")
    write_table(spark, _union(matrices), "classifier_confusion_matrices")
    return _union(metrics)


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three regressors on one split; actual against predicted values are written per model."""
    split = frame_split(spark, data_dir)
    tagged, metrics = [], []
    for kind in ("linear", "tree", "forest"):
        model = MO.fit_regressor(split, kind)
        pred = write_table(spark, MO.regress(model, split.filter(F.col("split") == "test")),
                           f"{kind}_regressor_test_predictions")
        tagged.append(pred.withColumn("model", F.lit(kind)))
        rows = pred.count()
        metrics.append(ME.regression_metrics(pred).select(F.lit(kind).alias("model"), "mse", "rmse", "r2",
                                                          F.lit(rows).cast("long").alias("test_rows")))
    write_table(spark, _union(tagged), "regressor_test_predictions")
    return _union(metrics)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _train_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return derived_table(spark, "model_train_folds", data_dir, lambda: MF.assign_folds(
        frame_split(spark, data_dir).filter(F.col("split") == "train"), 3, 42))


def _tune(spark: SparkSession, data_dir: str, name: str, space: dict, make, search=None) -> DataFrame:
    if search is not None:
        results, best, refit = search(spark, _train_folds(spark, data_dir), space)
    else:
        results, best, refit = MO.random_search(spark, _train_folds(spark, data_dir), space, make)
    refit.write().overwrite().save(_model_path(spark, name, data_dir))
    test = MO.with_vector(frame_split(spark, data_dir).filter(F.col("split") == "test"))
    report = ME.regression_metrics(refit.transform(test)).select("mse", "r2")
    write_table(spark, report, f"{name}_test_report")
    return results


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tune(spark, data_dir, "tuned_forest", MO.FOREST_SPACE, MO.forest_from, search=MO.forest_search)


def tune_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tune(spark, data_dir, "tuned_tree", MO.TREE_SPACE, MO.tree_from)


def tune_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tune(spark, data_dir, "tuned_ridge", MO.RIDGE_SPACE, MO.ridge_from, search=MO.ridge_search)


def random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic search, shown on the ridge space."""
    results, _, _ = MO.random_search(spark, _train_folds(spark, data_dir), MO.RIDGE_SPACE, MO.ridge_from)
    return results


_SAVED: set[str] = set()


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tuned ridge model with its feature names, load it back and score the test rows with both."""
    _, best, refit = MO.ridge_search(spark, _train_folds(spark, data_dir), MO.RIDGE_SPACE)
    path = _model_path(spark, "scoring_model", data_dir)
    model = with_feature_names(refit, MF.FEATURE_NAMES)
    model.write().overwrite().save(path)
    _SAVED.add(path)
    loaded = PipelineModel.load(path)
    test = named_features(frame_split(spark, data_dir).filter(F.col("split") == "test"), MF.FEATURE_NAMES)
    before = model.transform(test).select(*MF.KEY, F.col("prediction").alias("prediction_before"))
    after = loaded.transform(test).select(*MF.KEY, F.col("prediction").alias("prediction_after"))
    return before.join(after, MF.KEY)


def scoring_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved ridge model for the present inputs, trained first if this application has not done so."""
    path = _model_path(spark, "scoring_model", data_dir)
    if path not in _SAVED:
        model_roundtrip(spark, data_dir)
    return PipelineModel.load(path)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validate_requests(tables(spark, data_dir).model_requests).drop("payload")
    out = write_table(spark, checked, "validated_requests")
    write_table(spark, out.filter(F.col("reason").isNotNull()), "request_quarantine")
    return out


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid feature requests with the saved model; rejected ones are quarantined with their reason."""
    checked = validate_requests(tables(spark, data_dir).model_requests).filter(F.col("route") == "predict_ml")
    checked = write_table(spark, checked, "feature_requests_checked")
    write_table(spark, checked.filter(F.col("reason").isNotNull()), "feature_request_quarantine")
    valid = checked.filter(F.col("reason").isNull())
    scores = score_requests(scoring_model(spark, data_dir), valid)
    return write_table(spark, scores, "request_scores")


def dense_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    rows = write_table(spark, D.training_rows(t.incidents), "dense_rows")
    weights, stats, metrics = D.fit_dense(write_table(spark, D.split_rows(rows), "dense_split"))
    write_table(spark, metrics, "dense_classifier_test_metrics")
    requests = validate_requests(t.model_requests)
    write_table(spark, requests.filter(F.col("reason").isNotNull()), "dense_request_quarantine")
    valid = requests.filter((F.col("route") == "predict_deep") & F.col("reason").isNull())
    return D.score_positions(weights, stats, valid)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly burglaries of every city area and of the whole city, written once per application."""
    return derived_table(spark, "monthly_series", data_dir, lambda: FC.with_city(
        TS.burglary_monthly_series(tables(spark, data_dir).incidents, PLACE)))


def backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest of every series, trained once per application."""
    ship_package(spark)
    return derived_table(spark, "backtests", data_dir, lambda: FC.forecast_backtest(
        FC.backtest_inputs(monthly_series(spark, data_dir))[0]))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest of every city area; areas with too short a series or a failed training are written apart."""
    _, short = FC.backtest_inputs(monthly_series(spark, data_dir))
    write_table(spark, short, "forecast_too_short")
    forecasts, failed = FC.split_failed(backtests(spark, data_dir).filter(F.col("area_code") != FC.CITY))
    write_table(spark, failed, "forecast_failed")
    return write_table(spark, forecasts, "forecast_backtest")


def forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest that each valid forecast request asks for; invalid requests are written with their reason."""
    checked = validate_requests(tables(spark, data_dir).model_requests).filter(F.col("route") == "forecast")
    checked = write_table(spark, checked, "forecast_requests_checked")
    write_table(spark, checked.filter(F.col("reason").isNotNull()), "forecast_request_quarantine")
    valid = checked.filter(F.col("reason").isNull()).select("request_id", "received_at", "payload")
    return FC.answer_requests(valid, monthly_series(spark, data_dir), backtests(spark, data_dir))


def next_month_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected burglaries of every city area in the coming month; areas with too short a series are written apart."""
    ship_package(spark)
    series = monthly_series(spark, data_dir).filter(F.col("area_code") != FC.CITY)
    short = series.groupBy("area_code").agg(F.count("*").alias("months")).filter("months < 13")
    write_table(spark, short, "next_month_too_short")
    return write_table(spark, OL.next_month_forecast(series), "next_month_forecast")
