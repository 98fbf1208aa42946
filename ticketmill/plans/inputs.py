"""Input and setup helpers shared by several queries."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.tickets import is_complete
from ticketmill.models.home import ModelHome
from ticketmill.operators.examples import explode_tags
from ticketmill.schema import CATEGORICAL_COLUMNS
from ticketmill.session import scratch_folder, run_concurrently
from ticketmill.sources.dataset import read_table
from ticketmill.sources.files import Folder, TemporaryFolder
from ticketmill.sources.landing import Landing
from ticketmill.sources.ticket_table import TicketTable


def copy_store_to_scratch(
    spark: SparkSession, data_dir: str, collate_keys: bool = False
) -> TicketTable:
    """Create a ticket table in scratch space, seeded with the stored tickets in `data_dir`."""
    table = TicketTable(spark, scratch_folder(spark, "tickets"), collate_keys)
    store_size = Folder(spark, f"{data_dir}/ticket_store.parquet").size_of()
    return table.seed(read_table(spark, data_dir, "ticket_store"), store_size)


@contextmanager
def temporary_landing(spark: SparkSession) -> Iterator[Landing]:
    """Yield an empty landing zone that is removed when the context exits."""
    with TemporaryFolder(spark, "landing") as folder:
        yield Landing(spark, folder.path)


@contextmanager
def store_and_landed_extracts(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[TicketTable, Landing]]:
    """Yield a copy of the stored tickets and a temporary landing zone with the unmodified daily extracts as CSV."""
    deltas_df = read_table(spark, data_dir, "ticket_deltas")
    with temporary_landing(spark) as landing:
        table, _ = run_concurrently(
            spark,
            lambda: copy_store_to_scratch(spark, data_dir),
            lambda: landing.land_extracts(deltas_df),
        )
        yield table, landing


def create_scratch_model_home(spark: SparkSession) -> ModelHome:
    """Create an empty model registry and run log in scratch space."""
    return ModelHome(spark, scratch_folder(spark, "models"))


def new_ticket_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag for extract rows with all three categorical features, regardless of ticket state."""
    deltas_df = read_table(spark, data_dir, "ticket_deltas").filter(
        is_complete(CATEGORICAL_COLUMNS)
    )
    return explode_tags(deltas_df).selectExpr(
        "row_id", "type_pos", *CATEGORICAL_COLUMNS
    )
