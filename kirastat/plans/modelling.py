"""Learned jobs: cross-validation, tuning, out-of-fold predictions, refits and importances.

All of them start from the same written tables: the modelling table joined to
the split and fold assignment, with rows lacking a rent left out. Models are
saved below the dataset's work folder, so later jobs (holdout evaluation,
scoring) load what earlier jobs saved.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirastat.functions import vocab
from kirastat.operators import encode, evaluate, features, models, split
from kirastat.plans import cleaning, encoding, splitting
from kirastat.session import dataset_folder
from kirastat.sources.tables import latest_table, path_exists, write_table

SEED = 42
FOLDS = [1, 2, 3, 4, 5]
TRIALS_AT_ONCE = 25


@dataclass
class ModellingData:
    train: DataFrame          # engineered columns + fold, non-null target
    test: DataFrame           # engineered columns, non-null target
    features: list[str]       # feature names in table order
    vocabularies: dict[str, list[str]]
    assembled: DataFrame      # row_id, fold, label, features (cached)
    exclusive: list[list[int]]  # places of features of which at most one is set


def modelling_data(spark: SparkSession, data_dir: str) -> ModellingData:
    """Write the train and test modelling tables and assemble the training vectors once."""
    cleaned = cleaning.clean_listings(spark, data_dir)
    engineered = encoding.engineer_cleaned(spark, data_dir, cleaned)
    vocabularies = encoding.saved_vocabularies(spark, data_dir)
    splits = splitting.split_cleaned(spark, data_dir, cleaned)
    folds = split.assign_folds(splits.filter(F.col("split") == "train").select("row_id"), "row_id",
                               len(FOLDS), SEED)
    labelled = engineered.filter(F.col(vocab.LOG_TARGET).isNotNull())
    train = write_table(labelled.join(folds, "row_id"), dataset_folder(spark, data_dir, "train"))
    test = write_table(labelled.join(splits.filter(F.col("split") == "test").select("row_id"), "row_id"),
                       dataset_folder(spark, data_dir, "test"))
    features = models.feature_columns(engineered, vocab.LOG_TARGET, exclude=["row_id"])
    assembled = models.assemble(train, vocab.LOG_TARGET, features, keep=["row_id", "fold"], vocabularies=vocabularies)
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    return ModellingData(train, test, features, vocabularies, assembled,
                         models.exclusive_indicators(features, vocabularies))


def random_forest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold metrics of the 300-tree forest on the training split.

    Also writes the mean and population std of fold RMSE and the top-15
    importances of the forest refitted on all training rows.
    """
    data = modelling_data(spark, data_dir)
    fits = models.fold_fits({"forest": models.forest()}, FOLDS) + [models.Fit("all", models.forest())]
    trained = write_table(models.train(data.assembled, fits, data.exclusive), dataset_folder(spark, data_dir, "forest_fits"))
    metrics = write_table(models.fold_metrics(models.left_out_predictions(trained, fits)),
                          dataset_folder(spark, data_dir, "cv_forest"))
    summary = evaluate.cv_summary(metrics.withColumn("trial", F.lit(1)), keys=["model", "trial"])
    write_table(summary, dataset_folder(spark, data_dir, "cv_forest_summary"))
    write_table(_importance_table(trained, data, len(FOLDS)), dataset_folder(spark, data_dir, "forest_importance"))
    return metrics.orderBy("model", "fold")


def _importance_table(trained: DataFrame, data: ModellingData, fit: int) -> DataFrame:
    rows = models.feature_importance(trained, data.features, fit, 15)
    return trained.sparkSession.createDataFrame(rows, "rank int, feature string, importance double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 15 impurity importances of the forest fitted on the whole training split."""
    data = modelling_data(spark, data_dir)
    return _importance_table(models.train(data.assembled, [models.Fit("all", models.forest())], data.exclusive), data, 0)


def boosting_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold metrics of four ensemble presets on the same five folds (20 rows).

    The leaderboard of presets by mean fold RMSE is written beside it.
    """
    data = modelling_data(spark, data_dir)
    metrics = write_table(models.cross_validate(data.assembled, models.boosting_presets(), FOLDS, data.exclusive),
                          dataset_folder(spark, data_dir, "cv_boosting"))
    summary = evaluate.cv_summary(metrics.withColumn("study", F.lit("baselines")).withColumn("trial", F.lit(1)))
    write_table(evaluate.model_leaderboard(summary), dataset_folder(spark, data_dir, "boosting_leaderboard"))
    return metrics.orderBy(evaluate.model_rank(F.col("model")), "fold")


def tune_boosted_trees(spark: SparkSession, data_dir: str, n_trials: int = 75) -> DataFrame:
    """Seeded random search over seven boosting settings, scored by five-fold RMSE.

    The trial history and the best trial are written beside the trial table.
    """
    data = modelling_data(spark, data_dir)
    trials = models.draw_trials(n_trials, SEED)
    folder = dataset_folder(spark, data_dir, "tuning_folds", _fingerprint(data.assembled))

    def batch_path(batch: list[dict]) -> str:
        return os.path.join(folder, hashlib.sha1(json.dumps(batch, sort_keys=True).encode()).hexdigest()[:16])

    # Trials are scored some at a time and written, so a rerun after a stop scores only what is missing.
    batches = [trials[k:k + TRIALS_AT_ONCE] for k in range(0, len(trials), TRIALS_AT_ONCE)]
    for batch in batches:
        if not path_exists(spark, os.path.join(batch_path(batch), "_SUCCESS")):
            settings = {str(t["trial"]): models.trial_setting(t) for t in batch}
            scored = models.cross_validate(data.assembled, settings, FOLDS, data.exclusive)
            scored.write.mode("overwrite").parquet(batch_path(batch))
    metrics = spark.read.parquet(*map(batch_path, batches))
    per_trial = metrics.groupBy("model").agg(F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("std_rmse"))
    params = spark.createDataFrame(
        [(t["trial"], t["iterations"], t["learning_rate"], t["depth"], t["subsample"], t["colsample"],
          t["l2_leaf_reg"], t["min_leaf"]) for t in trials],
        "trial int, iterations int, learning_rate double, depth int, subsample double, colsample double, "
        "l2_leaf_reg double, min_leaf int")
    table = (params.join(per_trial.withColumn("trial", F.col("model").cast("int")).drop("model"), "trial")
             .select("trial", "iterations", "learning_rate", "depth", "subsample", "colsample", "l2_leaf_reg",
                     "min_leaf", "mean_rmse", "std_rmse"))
    out = write_table(table, dataset_folder(spark, data_dir, "tuning"))
    history = evaluate.trial_history(out.withColumn("study", F.lit("search")).withColumn("model", F.lit("tuned")))
    write_table(history, dataset_folder(spark, data_dir, "tuning_history"))
    write_table(out.orderBy("mean_rmse", "trial").limit(1), dataset_folder(spark, data_dir, "tuning_best"))
    return out.orderBy("trial")


def _fingerprint(assembled: DataFrame) -> str:
    """A short tag of the training rows, labels, folds and features; a changed table gets new tuning folders."""
    h = F.xxhash64("row_id", models.LABEL, "fold", vector_to_array(models.FEATURES)).cast("decimal(38,0)")
    row = assembled.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return f"n{row['n']}-h{int(row['h'] or 0) % (1 << 64):016x}"


def _saved_models(spark: SparkSession, data_dir: str, name: str) -> str:
    """The table that names the finished models; an interrupted save never enters it."""
    return dataset_folder(spark, data_dir, "saved_models", name)


def save_model(spark: SparkSession, data_dir: str, name: str, model: PipelineModel) -> str:
    """Save a model to a new folder and record it as the newest of that name; returns the folder."""
    path = dataset_folder(spark, data_dir, "models", f"{name}-{uuid.uuid4().hex}")
    model.save(path)
    write_table(spark.createDataFrame([(path,)], "path string"), _saved_models(spark, data_dir, name))
    return path


def oof_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of the tuned preset for every training row, then the evaluation model.

    Writes the out-of-fold table and its pooled metrics, and saves the
    tuned preset refitted on all training rows with its feature order.
    """
    data = modelling_data(spark, data_dir)
    fits = models.fold_fits({"tuned": models.tuned()}, FOLDS) + [models.Fit("all", models.tuned())]
    trained = write_table(models.train(data.assembled, fits, data.exclusive), dataset_folder(spark, data_dir, "tuned_fits"))
    preds = models.left_out_predictions(trained, fits)
    oof = write_table(preds.select("row_id", "fold", F.col(models.LABEL).alias("y_true"),
                                   F.col("prediction").alias("y_pred_oof")),
                      dataset_folder(spark, data_dir, "oof"))
    pooled = evaluate.regression_metrics(oof, "y_true", "y_pred_oof")
    write_table(pooled, dataset_folder(spark, data_dir, "oof_metrics"))
    save_model(spark, data_dir, "evaluation", models.as_pipeline(trained, len(FOLDS), data.features, data.vocabularies))
    return oof


def load_or_build(spark: SparkSession, data_dir: str, name: str, build) -> PipelineModel:
    """The newest finished model of that name, built first if there is none."""
    recorded = _saved_models(spark, data_dir, name)
    if not path_exists(spark, recorded):
        build(spark, data_dir)
    return PipelineModel.load(latest_table(spark, recorded).first()["path"])


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test split with the saved evaluation model; compare with pooled OOF RMSE."""
    model = load_or_build(spark, data_dir, "evaluation", oof_final_model)
    data_test = latest_table(spark, dataset_folder(spark, data_dir, "test"))
    oof_rmse = latest_table(spark, dataset_folder(spark, data_dir, "oof_metrics")).select("rmse").scalar()
    scored = model.transform(data_test).select(F.col(vocab.LOG_TARGET).alias("y"), F.col("prediction").alias("p"))
    m = evaluate.holdout_metrics(scored, None, "y", "p")
    delta = F.col("rmse_log") - oof_rmse
    return m.select("n", "rmse_log", "mae_log", "r2_log", "rmse_price", "mae_price", "r2_price",
                    oof_rmse.alias("oof_rmse"), delta.alias("delta"), evaluate.verdict(delta).alias("verdict"))


def final_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned preset on train and test together and save the production model.

    Reloads the saved model and checks that it predicts exactly as before.
    """
    data = modelling_data(spark, data_dir)
    both = split.union_splits(data.train, data.test)
    model = models.fit_pipeline(both, vocab.LOG_TARGET, data.features, models.tuned(), data.vocabularies)
    reloaded = PipelineModel.load(save_model(spark, data_dir, "production", model))
    before = model.transform(data.test).select("row_id", F.col("prediction").alias("a"))
    after = reloaded.transform(data.test).select("row_id", F.col("prediction").alias("b"))
    mismatches = before.join(after, "row_id").filter(F.col("a") != F.col("b")).count()
    if mismatches:
        raise RuntimeError(f"reloaded production model differs on {mismatches} rows")
    counts = both.agg(F.count_if(F.col("fold").isNotNull()).alias("rows_train"),
                      F.count_if(F.col("fold").isNull()).alias("rows_test"))
    return counts.select(F.col("rows_train").cast("long"), F.col("rows_test").cast("long"),
                         (F.col("rows_train") + F.col("rows_test")).cast("long").alias("rows_total"))


def production_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved production model, fitted first if this dataset has none yet."""
    return load_or_build(spark, data_dir, "production", final_refit)


def corrected_refit(spark: SparkSession, data_dir: str) -> None:
    """Fit the tuned preset on all rows with floors and floor counts on one scale, and save it with that rule."""
    encoded, vocabularies = encode.transform_listings(cleaning.clean_listings(spark, data_dir), corrected=True)
    table = write_table(features.engineer(encoded, corrected=True).filter(F.col(vocab.LOG_TARGET).isNotNull()),
                        dataset_folder(spark, data_dir, "engineered_corrected"))
    names = models.feature_columns(table, vocab.LOG_TARGET, exclude=["row_id"])
    save_model(spark, data_dir, "production_corrected",
               models.fit_pipeline(table, vocab.LOG_TARGET, names, models.tuned(), vocabularies, corrected=True))


def corrected_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The saved model with corrected floors, fitted first if this dataset has none yet."""
    return load_or_build(spark, data_dir, "production_corrected", corrected_refit)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelling row as (row_id, label, features): every other column in table order."""
    engineered = encoding.engineer_features(spark, data_dir)
    vocabularies = encoding.saved_vocabularies(spark, data_dir)
    labelled = engineered.filter(F.col(vocab.LOG_TARGET).isNotNull())
    names = models.feature_columns(engineered, vocab.LOG_TARGET, exclude=["row_id"])
    return models.assemble(labelled, vocab.LOG_TARGET, names, keep=["row_id"], vocabularies=vocabularies)


def full_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole batch job, raw listings to saved production model, stopping at a failure.

    Returns one row per step: step, status, seconds and the rows it returned.
    """
    from kirastat.plans import reports
    steps = [
        ("null_analysis", reports.null_analysis), ("clean_listings", cleaning.clean_listings),
        ("eda_report", reports.eda_report), ("transform_listings", encoding.transform_listings),
        ("model_eda_report", reports.model_eda_report), ("engineer_features", encoding.engineer_features),
        ("split_train_test", splitting.split_train_test), ("random_forest_baseline", random_forest_baseline),
        ("boosting_baselines", boosting_baselines), ("tune_boosted_trees", tune_boosted_trees),
        ("oof_final_model", oof_final_model), ("holdout_evaluation", holdout_evaluation),
        ("final_refit", final_refit),
    ]
    log = []
    for name, job in steps:
        start = time.time()
        try:
            rows = job(spark, data_dir).count()
            log.append((name, "ok", time.time() - start, rows))
        except Exception as exc:
            log.append((name, f"failed: {type(exc).__name__}: {exc}"[:500], time.time() - start, None))
            break
    return spark.createDataFrame(log, "step string, status string, seconds double, rows long")
