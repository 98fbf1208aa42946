"""The daily pipeline: ingest, rebuild the features, retrain, publish and score."""

from datetime import date

from ticketmill.jobs.features import build_features
from ticketmill.jobs.ingest import load_dump, load_extracts
from ticketmill.jobs.training import publish_forest
from ticketmill.models.home import ModelHome
from ticketmill.models.parameters import FOREST, TreeParameters
from ticketmill.models.registry import FOREST_NAME, load_forest
from ticketmill.operators.examples import EXAMPLE_KEY
from ticketmill.operators.splits import Split, train_test_split
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.sources.landing import Landing
from ticketmill.sources.tables import Table
from ticketmill.sources.ticket_table import TicketTable


def retrain(
    table: TicketTable,
    split: Split,
    model_home: ModelHome,
    run_date: date,
    params: TreeParameters = FOREST,
) -> None:
    """Train, log and publish a random forest on the split, unless one exists for the table's latest load.

    The run is keyed by the table state and hyperparameters, so a rerun adds no run record or model version.
    """
    run_key = f"{table.path} after run {table.notes.get('last_load', 0)}, {params}"
    publish_forest(split, model_home, run_date, params, run_key)


def run_daily_cycle(
    table: TicketTable,
    landing: Landing,
    model_home: ModelHome,
    run_date: date,
    params: TreeParameters = FOREST,
) -> Table:
    """Run the pipeline and return the predictions table, scored with the model reloaded from the registry."""
    load_dump(table, landing)
    load_extracts(table, landing)
    feature_table = build_features(
        table.tickets(), model_home.inputs_path(FOREST_NAME)
    ).features
    split = train_test_split(
        feature_table.read().selectExpr(*EXAMPLE_KEY, *CATEGORICAL_COLUMNS, "duration")
    )
    retrain(table, split, model_home, run_date, params)
    registered_model = load_forest(model_home.registry.versions())
    predictions_df = registered_model.model.predict(split.rows)
    return model_home.predictions(FOREST_NAME).replace(
        predictions_df, model_version=registered_model.version_no
    )
