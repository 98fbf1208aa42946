"""Read and parse semicolon-delimited wine lab samples, stored as one `line_text` per row."""

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.sql import listed, named_columns
from ticketmill.functions.text import number
from ticketmill.operators.lookup import Lookup
from ticketmill.operators.ordinals import with_row_number
from ticketmill.schema import CLEAN

# The fields of a sample, in file order. The last one is the label.
WINE_FIELDS = (
    "alcohol",
    "chlorides",
    "citric acid",
    "density",
    "fixed acidity",
    "free sulfur dioxide",
    "pH",
    "residual sugar",
    "sulphates",
    "total sulfur dioxide",
    "volatile acidity",
    "quality",
)
WINE_FEATURES = WINE_FIELDS[:-1]
WINE_LABEL = WINE_FIELDS[-1]

# Fast path: nearly all lines are 12 short decimals, which need only one regex match and a single cast.
_NUMBER_PATTERN = r"[0-9]{1,18}+(?:\.[0-9]++)?+"
_NUMERIC_LINE_PATTERN = (
    rf"\A{_NUMBER_PATTERN}(?:;{_NUMBER_PATTERN}){{{len(WINE_FEATURES)}}}\z"
)
_IS_HEADER = """texts[0] IN ('alcohol', '"alcohol"')"""
_ALL_NUMBERS = "forall(numbers, value -> value IS NOT NULL)"
_FIELD_COLUMNS = [
    f"numbers[{position}] AS `{field}`" for position, field in enumerate(WINE_FIELDS)
]


def read_wine_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the text files under `path`, with a `line_id` ordered by file name and line position.

    If a file's header lists the 12 fields in a different order, its fields are reordered to match `WINE_FIELDS`.
    """
    sort_columns = ["file_path", "file_block_start", "position"]
    lines_df = spark.read.text(path).selectExpr(
        "value",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS position",
    )
    numbered_df, _ = with_row_number(lines_df, sort_columns, "line_id")
    expected_header = f"array({listed(map(repr, WINE_FIELDS))})"
    headers_df = (
        numbered_df.groupBy(*named_columns(key="file_path"))
        .agg(
            *named_columns(
                names=r"""split(replace(min_by(value, line_id), '"', ''), ';')"""
            )
        )
        .filter(f"sort_array(names) = sort_array({expected_header})")
    )
    reordered_line = f"array_join(transform({expected_header}, name -> texts[array_position(names, name) - 1]), ';')"
    return (
        Lookup.of(headers_df)
        .attach(
            numbered_df.selectExpr("*", "split(value, ';') AS texts"),
            "file_path",
            names="names",
        )
        .selectExpr(
            "line_id",
            f"IF(array_size(texts) = array_size(names), {reordered_line}, value) AS line_text",
        )
    )


def _parse_numeric_fields(lines_df: DataFrame) -> DataFrame:
    """Split each line into `texts` and parse them into `numbers`, which is null unless there are exactly 12 fields."""
    numbers_expr = f"""CASE WHEN line_text RLIKE r'{_NUMERIC_LINE_PATTERN}' THEN try_cast(texts AS ARRAY<DOUBLE>)
                       WHEN size(texts) = {len(WINE_FIELDS)} THEN transform(texts, text -> {number("text")}) END"""
    return lines_df.selectExpr("*", "split(line_text, ';') AS texts").selectExpr(
        "*", f"{numbers_expr} AS numbers"
    )


def validate_wine_lines(lines_df: DataFrame, allow_gaps: bool = False) -> DataFrame:
    """Parse each non-header line into 12 double columns and a validation `outcome`.

    The outcome is `clean`, `wrong_field_count` or, unless `allow_gaps` is set, `not_a_number`. Rejected lines
    keep their original text in `raw`.
    """
    outcome_expr = f"""CASE WHEN numbers IS NULL THEN 'wrong_field_count'
                       WHEN {allow_gaps} OR {_ALL_NUMBERS} THEN '{CLEAN}'
                       ELSE 'not_a_number' END"""
    return (
        _parse_numeric_fields(lines_df)
        .filter(f"({_IS_HEADER}) IS NOT TRUE")
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(
            "line_id",
            *_FIELD_COLUMNS,
            f"IF(outcome = '{CLEAN}', NULL, line_text) AS raw",
            "outcome",
        )
    )


def parse_wine_samples(lines_df: DataFrame) -> DataFrame:
    """Return `line_id` and one double column per field for the lines with exactly 12 numeric values."""
    # Drop invalid lines with explode; a filter would be pushed down and parse every line twice.
    valid_sample_expr = f"explode(IF({_ALL_NUMBERS}, array(numbers), NULL)) AS sample"
    samples_df = _parse_numeric_fields(lines_df).selectExpr(
        "line_id", valid_sample_expr
    )
    return samples_df.withColumnRenamed("sample", "numbers").selectExpr(
        "line_id", *_FIELD_COLUMNS
    )
