"""Build labelled examples from completed tickets, one per problem tag."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from ticketmill.functions.sql import all_of, any_of, listed
from ticketmill.functions.text import number, parse_tags
from ticketmill.functions.tickets import (
    ELAPSED_MICROS,
    IS_COMPLETED,
    is_complete,
    is_loadable,
)
from ticketmill.functions.times import hours, whole_days
from ticketmill.operators.latest import get_latest_per_key
from ticketmill.schema import ARRIVAL_ORDER, CATEGORICAL_COLUMNS, CLEAN, TICKET_FIELDS

EXAMPLE_KEY = ("ticket_id", "type_pos")


@dataclass(frozen=True)
class ExampleSpec:
    """The ID columns, completeness predicate, label unit and numeric features used to build examples."""

    identifiers: tuple[str, ...]
    complete: str
    unit: Callable[[str], str]
    numbers: tuple[str, ...] = ()


# For the stored table. Missing-value tokens were handled at load time, so only nulls are missing. Labelled in hours.
HOURS_SPEC = ExampleSpec(
    identifiers=("ticket_id",),
    complete=all_of(
        f"{field} IS NOT NULL" for field in TICKET_FIELDS if field != "coords"
    ),
    unit=hours,
)

# For raw exports. The reopen count is an additional feature, and the label is in whole days.
DAYS_SPEC = ExampleSpec(
    identifiers=("row_id", "ticket_id"),
    complete=is_complete(),
    unit=whole_days,
    numbers=("count_reopen",),
)

# Aggregates over labelled rows that give the row count after each cleaning stage.
STAGE_COUNTS = {
    "read": "count(*)",
    "completed": "count_if(outcome <> 'open')",
    "complete": "count_if(outcome NOT IN ('open', 'incomplete'))",
    "valid": f"count_if(outcome = '{CLEAN}')",
    "exploded": f"coalesce(sum(IF(outcome = '{CLEAN}', size({parse_tags('type')}), 0)), 0)",
}


def label_tickets(tickets: DataFrame, spec: ExampleSpec) -> DataFrame:
    """Project each row to its features, its `duration` label and a validation `outcome`.

    If a timestamp or number fails to parse, the raw text is kept in `unreadable` so the row can be repaired.
    """
    parsed = tickets.selectExpr(
        *spec.identifiers,
        *CATEGORICAL_COLUMNS,
        *(f"{number(column)} AS {column}" for column in spec.numbers),
        f"{ELAPSED_MICROS} AS _micros",
        f"struct({listed(['timestamp', 'last_activity', *spec.numbers])}) AS _text",
        f"CASE WHEN {IS_COMPLETED} IS NOT TRUE THEN 'open' WHEN NOT {spec.complete} THEN 'incomplete' END AS _unfit",
    )
    parse_error = f"""CASE WHEN _micros IS NULL THEN 'invalid_time'
                       WHEN {any_of(f"{column} IS NULL" for column in spec.numbers)} THEN 'invalid_number' END"""
    return parsed.selectExpr(
        "* EXCEPT (_micros, _text, _unfit)",
        f"{spec.unit('_micros')} AS duration",
        f"IF({parse_error} IS NULL, NULL, _text) AS unreadable",
        f"coalesce(_unfit, {parse_error}, '{CLEAN}') AS outcome",
    )


def explode_tags(df: DataFrame, only_if: str = "true") -> DataFrame:
    """Explode `type` into one row per tag, with its 0-based position in `type_pos`. Other columns are copied.

    Rows that fail `only_if` are dropped. Unlike a filter, this predicate isn't pushed down below the parsing
    it depends on, which would make that parsing run twice.
    """
    exploded = df.selectExpr(
        "*",
        f"posexplode(IF({only_if}, {parse_tags('type')}, NULL)) AS (type_pos, _tag)",
    )
    return exploded.drop("type").withColumnRenamed("_tag", "type")


def examples_from_labelled(labelled: DataFrame, spec: ExampleSpec) -> DataFrame:
    """Build examples from the output of `label_tickets`."""
    return explode_tags(labelled, only_if=f"outcome = '{CLEAN}'").selectExpr(
        spec.identifiers[0],
        "type_pos",
        *spec.identifiers[1:],
        *CATEGORICAL_COLUMNS,
        *spec.numbers,
        "duration",
    )


def examples(tickets: DataFrame, spec: ExampleSpec = HOURS_SPEC) -> DataFrame:
    """Return one example per tag of each valid completed ticket, labelled with the ticket's full duration."""
    return examples_from_labelled(
        label_tickets(tickets.filter(IS_COMPLETED), spec), spec
    )


def get_added_examples(stored: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return examples for the tickets that `extracts` would insert into `stored`. Only labelled rows are shuffled."""
    labelled = label_tickets(
        extracts.filter(is_loadable()),
        replace(HOURS_SPEC, identifiers=("ticket_id", *ARRIVAL_ORDER)),
    )
    added = get_latest_per_key(
        labelled.drop("unreadable"), "ticket_id", ARRIVAL_ORDER
    ).join(stored, "ticket_id", "left_anti")
    return examples_from_labelled(added, HOURS_SPEC)


def diff_examples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows to `insert`, `update` or `delete` to turn the `old` examples into the `new` ones."""
    value_struct = f"struct({listed([*CATEGORICAL_COLUMNS, 'duration'])})"
    before = old.selectExpr(*EXAMPLE_KEY, f"{value_struct} AS before")
    after = new.selectExpr(*EXAMPLE_KEY, f"{value_struct} AS after")
    return (
        before.join(after, list(EXAMPLE_KEY), "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            *EXAMPLE_KEY,
            "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS change",
            "coalesce(after, before) AS example",
        )
        .selectExpr(*EXAMPLE_KEY, "change", "example.*")
    )
