"""The model registry: a table with one row for each version of each named model."""

import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from ticketmill.models.forest import Forest
from ticketmill.models.linear import LinearModel
from ticketmill.session import create_local_dataframe
from ticketmill.sources.dataset import SCHEMAS
from ticketmill.sources.files import Folder
from ticketmill.sources.tables import Table

FOREST_NAME = "resolution_forest"
BOOSTING_NAME = "resolution_boosting"
WINE_NAME = "wine_elastic_net"

_SCHEMA = f"{SCHEMAS['model_versions']}, run_id bigint"
log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Choice:
    """Selects a model version by version number or run ID. Defaults to the latest version."""

    version_no: int | None = None
    run_id: int | None = None

    def among(self, versions_df: DataFrame) -> DataFrame:
        """Filter `versions_df` to the rows matching this selector."""
        for column, value in asdict(self).items():
            versions_df = (
                versions_df
                if value is None
                else versions_df.filter(col(column) == value)
            )
        return versions_df


LATEST = Choice()


@dataclass(frozen=True)
class Registered[Model: (Forest, LinearModel)]:
    """A model and its version number. If nothing is registered, `version_no` is None and the model is empty."""

    version_no: int | None
    model: Model

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add this model's `version_no` as a column. Returns no rows if no model is registered."""
        return df.withColumn("version_no", lit(self.version_no).cast("int")).filter(
            "version_no IS NOT NULL"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `version_no` and `predicted` columns."""
        return self.model.predict(self.stamp(df))


def get_model_versions(versions_df: DataFrame, model_name: str) -> DataFrame:
    """Return the registry rows for `model_name`."""
    return versions_df.filter(col("model_name") == model_name)


def _version(
    versions_df: DataFrame, model_name: str, selector: Choice, *columns: str
) -> dict:
    candidates_df = selector.among(
        get_model_versions(versions_df, model_name)
    ).selectExpr("version_no", "input_columns", *columns)
    if (
        latest_rows := candidates_df.orderBy(desc("version_no"))
        .limit(1)
        .toArrow()
        .to_pylist()
    ):
        return latest_rows[0]
    if selector != LATEST:
        raise LookupError(f"{model_name} has no version that fits {selector}")
    log.warning("no model is registered as %s", model_name)
    return {"version_no": None, "input_columns": []}


def load_forest(
    versions_df: DataFrame, model_name: str = FOREST_NAME, selector: Choice = LATEST
) -> Registered[Forest]:
    """Load a forest version, by default the latest. Raises LookupError for an unknown version or run."""
    row = _version(versions_df, model_name, selector, "leaves")
    leaves = [leaf for leaf in row.get("leaves") or [] if leaf]
    return Registered(row["version_no"], Forest(row["input_columns"], leaves))


def load_linear(
    versions_df: DataFrame, model_name: str = WINE_NAME, selector: Choice = LATEST
) -> Registered[LinearModel]:
    """Load a linear model version, by default the latest. Raises LookupError for an unknown version or run."""
    row = _version(versions_df, model_name, selector, "intercept", "weights")
    model = LinearModel(
        row["input_columns"], row.get("intercept"), row.get("weights") or []
    )
    return Registered(row["version_no"], model)


class Registry:
    """A model registry that jobs publish to. Each version stores the model, its encoding, signature and run ID.

    Every call re-reads storage, so a long-running job sees versions published by other jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self) -> DataFrame:
        """Return all published versions."""
        table = Table(self.spark, self.path)
        return (
            table.read()
            if table.exists
            else create_local_dataframe(self.spark, [], _SCHEMA)
        )

    def version_from(self, model_name: str, run_id: int) -> int | None:
        """Return the model's latest version number if `run_id` published it, otherwise None."""
        latest = (
            Table(self.spark, self.path).notes.get("latest", {}).get(model_name, {})
        )
        return latest["version_no"] if latest.get("run_id") == run_id else None

    def publish(
        self,
        model_name: str,
        model: Forest | LinearModel,
        run_date: date,
        run_id: int | None = None,
    ) -> int:
        """Atomically publish `model` as the next version of `model_name` and return its version number."""
        table = Table(self.spark, self.path)
        latest = table.notes.get("latest", {})
        version_no = latest.get(model_name, {}).get("version_no", 0) + 1
        model_fields = (
            ("leaves",) if isinstance(model, Forest) else ("intercept", "weights")
        )
        row = {
            "model_id": table.version.number + 1,
            "model_name": model_name,
            "version_no": version_no,
            "run_id": run_id,
            "created_at": datetime.combine(run_date, time()),
            **{
                column: getattr(model, column)
                for column in ("input_columns", *model_fields)
            },
        }
        published = {model_name: {"version_no": version_no, "run_id": run_id}}
        table.append(
            create_local_dataframe(self.spark, [row], _SCHEMA),
            latest=latest | published,
        )
        log.info("published %s version %d", model_name, version_no)
        return version_no


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read model versions from `path`, which is either a registry or a plain Parquet export of one."""
    if Folder(spark, path).last_name("_versions"):
        return Registry(spark, path).versions()
    return spark.read.schema(_SCHEMA).parquet(path)
