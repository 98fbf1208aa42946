"""Validation and cleaning of raw ticket rows before loading."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ticketmill.functions.text import split_part, null_if_missing
from ticketmill.functions.tickets import first_missing_field, first_oversized_field
from ticketmill.schema import CLEAN, TICKET_FIELDS


def validate_rows(
    df: DataFrame, required_fields: Collection[str] = TICKET_FIELDS
) -> DataFrame:
    """Add each row's `outcome` (`clean`, `incomplete` or `too_wide`) and its `first_bad_field`.

    `ticket_id` is always required. Rows already rejected by a source keep their outcome.
    """
    prior_outcome = "outcome" if "outcome" in df.columns else f"'{CLEAN}'"
    checked_df = df.selectExpr(
        "*",
        f"nullif({prior_outcome}, '{CLEAN}') AS _rejected",
        f"{first_missing_field({'ticket_id', *required_fields})} AS _missing",
        f"{first_oversized_field()} AS _wide",
    ).drop("outcome")
    return checked_df.selectExpr(
        "* EXCEPT (_rejected, _missing, _wide)",
        f"""CASE WHEN _rejected IS NOT NULL THEN _rejected
                 WHEN _missing IS NOT NULL THEN 'incomplete'
                 WHEN _wide IS NOT NULL THEN 'too_wide'
                 ELSE '{CLEAN}' END AS outcome""",
        "IF(_rejected IS NULL, coalesce(_missing, _wide), NULL) AS first_bad_field",
    )


def nullify_missing_values(df: DataFrame, fields: Collection[str]) -> DataFrame:
    """Replace missing-value tokens in `fields` with null."""
    return (
        df.withColumns({field: expr(null_if_missing(field)) for field in fields})
        if fields
        else df
    )


def with_coordinates(df: DataFrame, latitude_first: bool = False) -> DataFrame:
    """Split `coords` into `longitude` and `latitude` string columns. The feed sends the longitude first."""
    longitude_pos, latitude_pos = (2, 1) if latitude_first else (1, 2)
    return df.selectExpr(
        "*",
        f"{split_part('coords', longitude_pos)} AS longitude",
        f"{split_part('coords', latitude_pos)} AS latitude",
    )
