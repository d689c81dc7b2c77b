"""Purchase-propensity jobs: fit, tune, evaluate, score, publish and track.

The labelled rows are the customer training set (features and spend label)
built from the sales of a data folder; the train/test split is the seeded
hash split by customer. Tuning holds out a validation slice of the training
customers and never looks at the test set.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesflow.operators import features, metrics, models, tracking, training
from salesflow.operators.quality import enforce_unique_keys
from salesflow.session import checkpointed, fresh_folder
from salesflow.sources.tables import overwrite_table, read_table, table_exists

VALIDATION_SEED = 7


def _labelled(spark: SparkSession, data_dir: str, threshold: float = 50000) -> DataFrame:
    # Materialized once: the split, every fit and the scoring then read the
    # checkpoint instead of aggregating all sales again.
    return checkpointed(training.training_set(read_table(spark, data_dir, "phone_sales"), threshold=threshold))


def _split(spark: SparkSession, data_dir: str, threshold: float = 50000, train: float = 0.8, seed: int = 42):
    return models.split(_labelled(spark, data_dir, threshold), train, seed)


def logistic_regression_fit(spark: SparkSession, data_dir: str, max_iter: int = 100) -> DataFrame:
    """Fit unregularized logistic regression on the training customers; score the test customers."""
    train, test = _split(spark, data_dir)
    model = models.fit(train, models.logistic_regression(max_iter))
    return models.score(model, test)


def fit_forest(
    spark: SparkSession, data_dir: str, num_trees: int = 100, max_depth: int = 5, seed: int = 42
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The forest fitted on the training customers, with the train and test rows."""
    train, test = _split(spark, data_dir)
    return models.fit(train, models.random_forest(num_trees, max_depth, seed)), train, test


def random_forest_fit(
    spark: SparkSession, data_dir: str, num_trees: int = 100, max_depth: int = 5, seed: int = 42
) -> DataFrame:
    """Fit a random forest on the training customers; score the test customers."""
    model, _, test = fit_forest(spark, data_dir, num_trees, max_depth, seed)
    return models.score(model, test)


def forest_grid_search(spark: SparkSession, data_dir: str, runs: str | None = None) -> DataFrame:
    """Validation AUC per forest grid point, tuned on a slice of the training customers.

    The best model is saved and tracked in the run-metrics table ``runs``, from
    where ``score_with_best_model`` can load it.
    """
    train, _ = _split(spark, data_dir)
    fit_rows, valid_rows = models.split(train, 0.75, VALIDATION_SEED)
    result = models.forest_grid_search(fit_rows, valid_rows)
    trees, depth = result.best_params
    table = _runs_table(spark, data_dir, runs)
    track_model(result.best_model, valid_rows, table, "forest_grid_search", f"numTrees={trees};maxDepth={depth}")
    return result.table


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC of logistic regression and random forest on the same split."""
    train, test = _split(spark, data_dir)
    return models.compare_models(
        train,
        test,
        {"logistic_regression": models.logistic_regression(), "random_forest": models.random_forest()},
    )


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 3) -> DataFrame:
    """Mean AUC per forest grid point over three hashed folds of customers."""
    return models.cross_validate(_labelled(spark, data_dir), folds=folds)


def _scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(
        features.customer_features(read_table(spark, data_dir, "phone_sales")).where(F.col("customer_id").isNotNull())
    )


def batch_score(spark: SparkSession, data_dir: str, model: PipelineModel | None = None) -> DataFrame:
    """Score every customer's features, labelled or not, with a fitted model.

    Without ``model`` the default forest is fitted on the training customers
    first; scoring itself never refits.
    """
    if model is None:
        model, _, _ = fit_forest(spark, data_dir)
    return models.score(model, _scoring_rows(spark, data_dir))


def gold_predictions(
    spark: SparkSession, data_dir: str, target: str | None = None, model: PipelineModel | None = None
) -> DataFrame:
    """Overwrite the gold predictions table with every scored customer and read it back."""
    target = target or fresh_folder(spark, "gold_customer_predictions")
    scored = batch_score(spark, data_dir, model)
    return overwrite_table(models.gold_predictions(scored), target)


def _runs_table(spark: SparkSession, data_dir: str, table: str | None) -> str:
    """Location of a run-metrics table; one that does not exist starts as a copy of ``model_runs``."""
    table = table or fresh_folder(spark, "run_metrics")
    if not table_exists(spark, table):
        overwrite_table(read_table(spark, data_dir, "model_runs"), table)
    return table


def record_run_metrics(
    spark: SparkSession,
    data_dir: str,
    experiment: str = "propensity/monitoring",
    run_name: str = "logged_predictions",
    table: str | None = None,
    params: str = "",
    model: PipelineModel | None = None,
) -> DataFrame:
    """Track the logged predictions as a run: append their AUC to the run-metrics table.

    The model that served them is saved with the run when it is given.
    """
    table = _runs_table(spark, data_dir, table)
    scored = read_table(spark, data_dir, "prediction_log")
    return tracking.record_run_metrics(scored, experiment, run_name, table, model=model, params=params)


def track_model(
    model: PipelineModel,
    test: DataFrame,
    table: str,
    run_name: str,
    params: str,
    experiment: str = "propensity/forest",
) -> DataFrame:
    """Save a model and append its AUC on the labelled rows ``test`` to the run-metrics table."""
    scored = models.score(model, test).join(test.select("customer_id", "purchased"), "customer_id")
    scored = scored.withColumn("_p1", F.get("probability", 1))
    return tracking.record_run_metrics(
        scored, experiment, run_name, table, score="_p1", label="purchased", model=model, params=params
    )


def track_classifier_runs(
    spark: SparkSession, data_dir: str, experiment: str = "propensity/classifiers", table: str | None = None
) -> DataFrame:
    """Fit both classifiers on the same customers and track each as a run with its saved model."""
    table = _runs_table(spark, data_dir, table)
    train, test = _split(spark, data_dir)
    logistic = models.fit(train, models.logistic_regression())
    forest = models.fit(train, models.random_forest())
    first = track_model(logistic, test, table, "Logistic_Regression", "maxIter=100;regParam=0.0", experiment)
    second = track_model(forest, test, table, "Random_Forest", "numTrees=100;maxDepth=5;seed=42", experiment)
    return first.unionByName(second)


def monthly_tuning_job(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    trees: tuple[int, ...] = (50, 100),
    depths: tuple[int, ...] = (5, 10),
) -> DataFrame:
    """Tune the forest, track the winner and score every customer with the saved model.

    Cross-validation on the training customers alone chooses the settings; the
    test customers only give the AUC that is logged.
    """
    table = _runs_table(spark, data_dir, table)
    train, test = _split(spark, data_dir)
    best = models.cross_validate(train, trees=trees, depths=depths).where("is_best").first()
    num_trees, max_depth = best["num_trees"], best["max_depth"]
    model = models.fit(train, models.random_forest(num_trees, max_depth))
    params = f"numTrees={num_trees};maxDepth={max_depth};seed=42"
    run = track_model(model, test, table, "monthly_tuning", params).first()
    scored = models.score(PipelineModel.load(run["model_path"]), _scoring_rows(spark, data_dir))
    return scored.select(
        "customer_id",
        F.lit(num_trees).cast("int").alias("num_trees"),
        F.lit(max_depth).cast("int").alias("max_depth"),
        "probability",
        "prediction",
    )


def score_with_best_model(spark: SparkSession, data_dir: str, runs: str | None = None) -> DataFrame:
    """Batch inference with the best tracked run whose saved model can be loaded.

    ``runs`` is a run-metrics table, ``model_runs`` of the data folder unless
    given. Nothing is trained; better runs without a reachable model are logged as
    a warning. Output: the scored customers with the chosen run's id.
    """
    tracked = read_table(spark, data_dir, "model_runs") if runs is None else tracking.read_runs(spark, runs)
    run_id, best = tracking.load_best_model(tracked)
    return models.score(best, _scoring_rows(spark, data_dir)).withColumn("run_id", F.lit(run_id))


def propensity_end_to_end(
    spark: SparkSession, data_dir: str, threshold: float = 50000, k: int = 10, warehouse: str | None = None
) -> DataFrame:
    """Features, label, split, forest, test AUC, gold predictions and the top ``k`` buyers.

    Writes the silver feature table, records the test AUC as a tracked run
    with its model, and overwrites the gold predictions table. Output:
    rank, customer_id, buy_probability of the top ``k``, ties to the
    smaller customer id.
    """
    warehouse = (warehouse or fresh_folder(spark, "warehouse")).rstrip("/")
    sales = read_table(spark, data_dir, "phone_sales")
    silver = overwrite_table(features.customer_features(sales), f"{warehouse}/silver_customer_features")
    enforce_unique_keys(silver)
    labelled = training.label_features(silver, threshold=threshold)
    train, test = models.split(labelled)
    model = models.fit(train, models.random_forest())
    track_model(model, test, f"{warehouse}/run_metrics", "random_forest_100x5", "numTrees=100;maxDepth=5")
    scored = models.score(model, silver.where(F.col("customer_id").isNotNull()))
    gold = overwrite_table(models.gold_predictions(scored), f"{warehouse}/gold_customer_predictions")
    return top_by_probability(gold, k)


def top_by_probability(gold: DataFrame, k: int = 10, key: str = "customer_id") -> DataFrame:
    """The ``k`` rows with the highest ``buy_probability``, ranked, ties to the smaller key."""
    order = [F.col("buy_probability").desc(), F.col(key).asc()]
    top = gold.where(F.col("buy_probability").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "buy_probability")


def weekly_retrain_job(
    spark: SparkSession, data_dir: str, threshold: float = 50000, warehouse: str | None = None
) -> DataFrame:
    """Refresh silver features, retrain and evaluate, log the run, rescore everyone, republish gold.

    Output: one report row with the run id, its test AUC, the previous best
    tracked AUC, and the row counts written to silver and gold.
    """
    warehouse = (warehouse or fresh_folder(spark, "warehouse")).rstrip("/")
    sales = read_table(spark, data_dir, "phone_sales")
    silver = overwrite_table(features.customer_features(sales), f"{warehouse}/silver_customer_features")
    enforce_unique_keys(silver)
    labelled = training.label_features(silver, threshold=threshold)
    train, test = models.split(labelled)
    model = models.fit(train, models.random_forest())
    run = track_model(model, test, f"{warehouse}/run_metrics", "weekly_retrain", "numTrees=100;maxDepth=5")
    scored = models.score(model, silver.where(F.col("customer_id").isNotNull()))
    gold = overwrite_table(models.gold_predictions(scored), f"{warehouse}/gold_customer_predictions")
    previous = metrics.best_run_per_experiment(read_table(spark, data_dir, "model_runs")).agg(F.max("auc")).first()[0]
    tracked = run.first()
    return spark.createDataFrame(
        [(tracked["run_id"], tracked["value"], tracked["model_path"], previous, silver.count(), gold.count())],
        "run_id string, test_auc double, model_path string, previous_best_auc double, "
        "silver_rows bigint, gold_rows bigint",
    )
