"""Schemas and reader for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.schema import STORED_COLUMNS, TICKET_FIELDS, string_schema

LEAF_SCHEMA = "tree_no int, ones array<string>, zeros array<string>, leaf_value double"

# Timestamps have no time zone and are interpreted as UTC.
SCHEMAS = {
    "ticket_dump": f"row_id bigint, {string_schema(TICKET_FIELDS)}",
    "ticket_deltas": f"row_id bigint, extract_date date, {string_schema(TICKET_FIELDS)}",
    "ticket_store": string_schema(STORED_COLUMNS),
    "extract_files": "file_id bigint, fetched_at timestamp_ntz, body string",
    "dump_lines": "line_id bigint, line_text string",
    "feed_responses": "response_id bigint, fetched_at timestamp_ntz, body string",
    "ingest_cursor": "last_update timestamp_ntz",
    "wine_lines": "line_id bigint, line_text string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "model_versions": f"""model_id bigint, model_name string, version_no int, created_at timestamp_ntz,
        input_columns array<string>, intercept double, weights array<double>, leaves array<struct<{LEAF_SCHEMA}>>""",
    "model_runs": """run_id bigint, search_id bigint, candidate_no int, model_name string, started_at timestamp_ntz,
        criterion string, max_depth int, min_samples_leaf int, n_estimators int, alpha double, l1_ratio double""",
    "run_predictions": "run_id bigint, fold_no int, actual double, predicted double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its schema from `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
