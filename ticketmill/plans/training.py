"""Queries that fit, tune and compare models."""

from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketmill.functions.sql import double
from ticketmill.jobs import training, wine
from ticketmill.jobs.cycle import run_daily_cycle
from ticketmill.jobs.ingest import load_into_database
from ticketmill.jobs.scoring import score_completed
from ticketmill.jobs.training import TuningReport
from ticketmill.models.boosting import fit_boosting
from ticketmill.models.forest import fit_forest
from ticketmill.models.linear import LinearModel, Moments, Penalty, fit_on_indicators
from ticketmill.models.parameters import BOOSTING, FOREST, Grid
from ticketmill.models.pool import SINGLE_FOLD, Pool
from ticketmill.models.registry import FOREST_NAME, load_forest
from ticketmill.models.runs import METRICS, evaluate_runs, search_winners
from ticketmill.models.selection import Selection
from ticketmill.operators.examples import (
    DAYS_SPEC,
    EXAMPLE_KEY,
    get_added_examples,
    examples,
)
from ticketmill.operators.splits import Split, train_test_split
from ticketmill.plans.inputs import (
    new_ticket_tags,
    create_scratch_model_home,
    store_and_landed_extracts,
)
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.session import (
    create_local_dataframe,
    materialize,
    scratch_folder,
    run_concurrently,
)
from ticketmill.sources.database import TicketDatabase
from ticketmill.sources.dataset import read_table
from ticketmill.sources.wine import WINE_FIELDS, parse_wine_samples


def _hour_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples(read_table(spark, data_dir, "ticket_store"))


def _day_split(spark: SparkSession, data_dir: str) -> Split:
    return train_test_split(
        materialize(examples(read_table(spark, data_dir, "ticket_dump"), DAYS_SPEC))
    )


def _candidate_table(
    spark: SparkSession, report: TuningReport, *metrics: str
) -> DataFrame:
    """Return one row per grid search candidate. Only the best candidate has holdout metrics."""
    best = report.search.best
    split_sizes = {
        "train_tickets": report.train_tickets,
        "test_tickets": report.test_tickets,
    }
    rows = (
        {
            **asdict(params),
            **split_sizes,
            "cv_mse": mse,
            "is_best": params == best,
            **(report.metrics if params == best else {}),
        }
        for params, mse in report.search.cv_mse.items()
    )
    schema = """max_depth int, min_leaf int, n_trees int, train_tickets bigint, test_tickets bigint,
        cv_mse double, is_best boolean"""
    return create_local_dataframe(
        spark, rows, ", ".join([schema, *(f"{metric} double" for metric in metrics)])
    )


def _coefficient_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    terms = (
        [("intercept", model.intercept), *zip(model.input_columns, model.weights)]
        if model
        else []
    )
    rows = ({"term": term, "coefficient": value} for term, value in terms)
    return create_local_dataframe(spark, rows, "term string, coefficient double")


def train_resolution_forest(
    spark: SparkSession, data_dir: str, grid: Grid = Grid()
) -> DataFrame:
    """Run the forest training job and return each candidate's CV error and the best one's holdout metrics."""
    stored_df = read_table(spark, data_dir, "ticket_store")
    report = training.train_forest(
        stored_df, create_scratch_model_home(spark), date.today(), grid
    )
    return _candidate_table(spark, report, "rmse", "mae", "r2", "baseline_rmse")


def train_resolution_boosting(
    spark: SparkSession, data_dir: str, grid: Grid = Grid()
) -> DataFrame:
    """Run the boosting experiment and return each candidate's CV error and the best one's holdout metrics."""
    raw_df = read_table(spark, data_dir, "ticket_dump")
    report = training.train_boosting(
        raw_df, create_scratch_model_home(spark), date.today(), grid
    )
    return _candidate_table(spark, report, "mse", "r2", "baseline_mse")


def train_wine_elastic_net(
    spark: SparkSession, data_dir: str, alpha: float = 0.5, l1_ratio: float = 0.5
) -> DataFrame:
    """Run the linear training job and return each sample's split and predicted quality, with the holdout metrics."""
    lines_df = read_table(spark, data_dir, "wine_lines")
    scored_df, metrics = wine.train_wine_model(
        lines_df,
        create_scratch_model_home(spark),
        date.today(),
        Penalty(alpha, l1_ratio),
    )
    metric_exprs = (
        f"{double(metrics[name])} AS {name}" for name in ("rmse", "mae", "r2")
    )
    return scored_df.selectExpr(
        "line_id", "split", "quality", "predicted", *metric_exprs
    )


def ingest_retrain_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily cycle on landed extracts and return the newly published forest's predictions."""
    with store_and_landed_extracts(spark, data_dir) as (table, landing):
        return run_daily_cycle(
            table, landing, create_scratch_model_home(spark), date.today()
        ).read()


def database_train_and_score(
    spark: SparkSession, data_dir: str, database: TicketDatabase | None = None
) -> DataFrame:
    """Score the examples in a SQL table with loose keys after each of two loads, using a forest fitted on the first.

    `database` defaults to an in-memory database, which is only accessible from a local session.
    """
    database, model_home = database or TicketDatabase.in_memory(
        spark
    ), create_scratch_model_home(spark)

    def score_load(load_no: int, split_col: Column) -> DataFrame:
        prediction_table = score_completed(
            database.read(),
            model_home.registry.versions(),
            scratch_folder(spark, "predictions"),
        )
        columns = (
            *EXAMPLE_KEY,
            *CATEGORICAL_COLUMNS,
            "duration",
            split_col.alias("split"),
            "predicted",
        )
        return prediction_table.read().select(lit(load_no).alias("load_no"), *columns)

    load_into_database(
        database, read_table(spark, data_dir, "ticket_dump"), loose_keys=True
    )
    split = train_test_split(materialize(examples(database.read())))
    training.publish_forest(split, model_home, date.today())
    first_load_df = score_load(1, split.side)
    load_into_database(database, read_table(spark, data_dir, "ticket_deltas"))
    return first_load_df.union(score_load(2, lit(None).cast("string")))


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training set and return each example's actual and predicted hours."""
    split = train_test_split(materialize(_hour_examples(spark, data_dir)))
    return fit_forest(Pool.of(split.train)).predict(split.rows)


def boosting_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training set and return each example's actual and predicted days."""
    split = _day_split(spark, data_dir)
    return fit_boosting(Pool.of(split.train, DAYS_SPEC.numbers, SINGLE_FOLD)).predict(
        split.rows
    )


def boosting_error_by_round(
    spark: SparkSession, data_dir: str, n_trees: int = 200
) -> DataFrame:
    """Return the training and holdout error after each boosting round, to help choose the number of trees."""
    split = _day_split(spark, data_dir)
    pool = Pool.of(split.rows, DAYS_SPEC.numbers, fold="IF(split = 'test', 1, 0)")
    model = fit_boosting(pool.without_fold(1), replace(BOOSTING, n_trees=n_trees))
    train_mse, test_mse = (
        model.errors_by_round(pool.fold_rows(fold)) if split.train_keys else []
        for fold in (0, 1)
    )
    best_index = min(range(len(test_mse)), key=test_mse.__getitem__, default=None)
    rows = (
        {"round_no": i + 1, "test_tickets": split.test_keys, "is_best": i == best_index}
        | {"train_mse": train_mse[i], "test_mse": test_mse[i]}
        for i in range(len(test_mse))
    )
    schema = "round_no int, test_tickets bigint, train_mse double, test_mse double, is_best boolean"
    return create_local_dataframe(spark, rows, schema)


def select_important_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's feature importance in a forest, and whether it is at least the median."""
    pool = Pool.of(materialize(_hour_examples(spark, data_dir)))
    importances_df = Selection.of(pool, fit_forest(pool).importances).table()
    return pool.vocabulary.select("feature_name", "n_examples").join(
        importances_df, "feature_name"
    )


def select_boosting_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boosted-tree feature importances, including the reopen count's, and flag those at or above the median."""
    pool = Pool.of(
        examples(read_table(spark, data_dir, "ticket_dump"), DAYS_SPEC),
        DAYS_SPEC.numbers,
        SINGLE_FOLD,
    )
    return Selection.of(pool, fit_boosting(pool).importances).table()


def refit_on_selected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each example with a forest fitted on all features and with one refitted on the selected features."""
    split = train_test_split(materialize(_hour_examples(spark, data_dir)))
    pool = Pool.of(split.train)
    full_model = fit_forest(pool)
    selection = Selection.of(pool, full_model.importances)
    refitted_model = fit_forest(pool, only=selection.keeps)
    return refitted_model.predict(
        full_model.predict(selection.with_kept_flags(split.rows), "predicted_all"),
        "predicted_selected",
    )


def elastic_net_coefficients(
    spark: SparkSession, data_dir: str, penalty: Penalty = Penalty()
) -> DataFrame:
    """Fit an elastic net on all wine samples and return its intercept and coefficients."""
    moments = Moments.of(
        parse_wine_samples(read_table(spark, data_dir, "wine_lines")), WINE_FIELDS
    )
    return _coefficient_table(spark, moments.fit(penalty) if moments else None)


def elastic_net_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validation error of nine (alpha, l1_ratio) pairs on the wine samples."""
    samples_df = parse_wine_samples(read_table(spark, data_dir, "wine_lines"))
    search = wine.tune_wine_model(
        samples_df, create_scratch_model_home(spark), date.today()
    )
    rows = (
        {
            "candidate_no": candidate_no,
            **asdict(penalty),
            "cv_mse": mse,
            "is_best": penalty == search.best,
        }
        for candidate_no, (penalty, mse) in enumerate(
            search.cv_mse.items() if search else ()
        )
    )
    return create_local_dataframe(
        spark,
        rows,
        "candidate_no int, alpha double, l1_ratio double, cv_mse double, is_best boolean",
    )


def elastic_net_ticket_hours(
    spark: SparkSession, data_dir: str, penalty: Penalty = Penalty()
) -> DataFrame:
    """Fit a sparse linear model and return the coefficient, in hours, of each tag, district and province."""
    pool = Pool.of(_hour_examples(spark, data_dir), fold=SINGLE_FOLD)
    coefficients_df = _coefficient_table(
        spark, fit_on_indicators(pool, penalty) if pool.examples else None
    )
    return (
        pool.vocabulary.selectExpr("feature_name AS term")
        .join(coefficients_df, "term", "full")
        .fillna(0.0, "coefficient")
    )


def publish_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a shallow forest, then a deep one, and score new rows with the deep one and the reloaded latest model."""
    pool = Pool.of(materialize(_hour_examples(spark, data_dir)))
    registry = create_scratch_model_home(spark).registry
    shallow_forest, deep_forest = run_concurrently(
        spark,
        lambda: fit_forest(pool, replace(FOREST, max_depth=2)),
        lambda: fit_forest(pool, FOREST),
    )
    for forest in (shallow_forest, deep_forest):
        registry.publish(FOREST_NAME, forest, date.today())
    reloaded = load_forest(registry.versions())
    tags_df = reloaded.stamp(new_ticket_tags(spark, data_dir))
    return reloaded.model.predict(deep_forest.predict(tags_df, "predicted_before"))


def backtest_model_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train four model families on the stored tickets and return their errors on the tickets added by the extracts."""
    stored_df = read_table(spark, data_dir, "ticket_store")
    extracts_df = read_table(spark, data_dir, "ticket_deltas")
    runs = training.backtest(
        examples(stored_df),
        get_added_examples(stored_df, extracts_df),
        create_scratch_model_home(spark),
        date.today(),
    )
    rows = ({"model_family": run.model_name, **run.metrics} for run in runs)
    schema = "model_family string, n_train bigint, n_test bigint, rmse double, mae double, r2 double"
    return create_local_dataframe(spark, rows, schema)


def evaluate_and_record_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each past run's error metrics to the run log and read them back."""
    run_log = create_scratch_model_home(spark).runs
    run_log.append(
        evaluate_runs(
            read_table(spark, data_dir, "model_runs"),
            read_table(spark, data_dir, "run_predictions"),
        )
    )
    count_exprs = (
        f"bigint(metrics.{name}) AS {name}" for name in ("n_pairs", "n_skipped")
    )
    return run_log.read().selectExpr(
        "run_id",
        "run_name",
        *count_exprs,
        *(f"metrics.{name} AS {name}" for name in METRICS),
    )


def best_candidate_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate with the lowest mean fold error in each past parameter search; ties go to the first."""
    return search_winners(
        read_table(spark, data_dir, "model_runs"),
        read_table(spark, data_dir, "run_predictions"),
    )
