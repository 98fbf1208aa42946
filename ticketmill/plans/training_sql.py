"""DuckDB SQL for the expected results of the queries on past training runs."""

from ticketmill.plans import common_sql as sql

_USABLE_PAIRS = (
    "(SELECT * FROM run_predictions WHERE isfinite(actual) AND isfinite(predicted))"
)

EVALUATE_AND_RECORD_RUNS = f"""
WITH metrics AS (
    SELECT run_id, count(*) AS n, avg((actual - predicted) ** 2) AS mse, avg(abs(actual - predicted)) AS mae,
        {sql.r2("actual", "predicted")} AS r2
    FROM {_USABLE_PAIRS} GROUP BY run_id)
SELECT run_id, model_name || strftime(started_at, '-%Y-%m-%d') AS run_name, coalesce(n, 0) AS n_pairs,
    (SELECT count(*) FROM run_predictions logged WHERE logged.run_id = model_runs.run_id) - n_pairs AS n_skipped,
    mse, 0 - mse AS neg_mse, sqrt(mse) AS rmse, mae, r2
FROM model_runs LEFT JOIN metrics USING (run_id)"""

BEST_CANDIDATE_PER_SEARCH = f"""
WITH folds AS (
    SELECT run_id, avg((actual - predicted) ** 2) AS mse
    FROM {_USABLE_PAIRS} WHERE fold_no IN (0, 1, 2, 3, 4) GROUP BY run_id, fold_no),
finished AS (
    SELECT *, min(cv_mse) OVER search AS lowest, count(*) OVER search AS n_finished
    FROM model_runs
    JOIN (SELECT run_id, avg(mse) AS cv_mse FROM folds GROUP BY run_id HAVING count(*) = 5) USING (run_id)
    WHERE search_id IS NOT NULL AND candidate_no IS NOT NULL
    WINDOW search AS (PARTITION BY search_id))
SELECT search_id, run_id, candidate_no, model_name, criterion, max_depth, min_samples_leaf, n_estimators, alpha,
    l1_ratio, cv_mse, n_finished
FROM finished WHERE cv_mse - lowest <= 1e-9 * lowest
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY candidate_no, run_id) = 1"""
