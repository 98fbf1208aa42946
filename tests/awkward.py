"""A small dataset of edge cases. All values, including the corrupted text, are synthetic test data."""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from tests.support import make_ticket
from ticketmill.schema import COMPLETED, TICKET_FIELDS
from ticketmill.sources.wine import WINE_FIELDS

EDGE_CASE_TEXTS = [
    *(
        'say "hi", twice',
        '"',
        '""',
        '"quoted"',
        '","',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "end\r\n",
    ),
    *("\\", '\\"', "a\\"),
    *(
        " ",
        "  padded  ",
        "\ttab",
        "Na",
        "N/A ",
        "#note",
        "it's",
        "ถนนพัง 😢",
        "﻿mark",
        "a b",
        "a\x85b",
        "${x}",
    ),
]
MISSING_VALUES = [None, "", "N/A", "null", "#N/A N/A"]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2024-04-24 03:00:00+07",
        "2024-04-23T23:59:59.999999Z",
        "2024-04-24 00:00:00",
        "2024-03-31T20:30:00-03:30",
    ),
    *(
        "2024-06-20 23:59:59.9",
        "2024-06-21 06:59:59+07",
        "2024-06-21 00:00:00Z",
        "2024-03-10 02:30:00",
    ),
    *(
        "1969-12-31 23:59:59.5",
        "1500-03-01 12:00:00",
        "9999-12-31 00:00:00",
        "0000-01-01 00:00:00",
    ),
    *(
        "2023-02-29 10:00:00",
        "2024-05-01 24:00:00",
        "2024-05-01 10:00:60",
        "2024-05-01 10:00:00.1234567",
    ),
    *(
        "2024-05-01",
        " 2024-05-01 10:00:00",
        "2024-05-01 10:00:00\n",
        "2024-05-01 10:00:00+0700",
        "pending",
    ),
    *("2024-05-01 10:00:00+07:60", "2024-05-01 10:00:00+99"),
]
EDGE_CASE_NUMBERS = [
    *("2.0", "2.5", "-1", "+3", "1e1", "1e999"),
    *(" 4 ", "5.", ".5", "๕", "1d", "0x1", "Infinity", "3000000000", "7\n"),
]
EDGE_CASE_TYPES = [
    *(
        "{}",
        "{{road,road,}}",
        "road",
        "{road} ",
        "{ road ,\tlight }",
        "{　tree\x1f, ,,}",
        "{NA}",
        "{Road}",
    ),
    *("{ｗifi,🚧}", "{café,café}", "{​road}", "{it's}", "{a\\b}", "{two words\n}"),
]
EDGE_CASE_COORDS = [
    "100.5",
    "100.5,",
    ",13.7",
    ",",
    "1,2,3",
    " 100.5 , 13.7 ",
    "13.7,100.5",
    "180,-90",
    "181,91",
    "east,north",
]
# Injection suffixes that try to escape the JSON structure wrapping a body.
JSON_INJECTIONS = [
    '],"x":[1',
    '],"closed":true} x',
    ',"closed":true} x',
    ',"x":1',
    '],"content":[[]',
]
EDGE_CASES_BY_FIELD = {
    "type": EDGE_CASE_TYPES,
    "comment": [*EDGE_CASE_TEXTS, "😢" * 10_000, "x" * 10_001],
    "organization": ["ก" * 1_000, "ก" * 1_001, *EDGE_CASE_TEXTS],
    "coords": EDGE_CASE_COORDS,
    "photo": ["😢" * 255, "p" * 256, "a.jpg", "b.jpg"],
    "district": ["north", "North ", "O'Hara", "ใต้", "type_road"],
    "timestamp": EDGE_CASE_TIMESTAMPS,
    "last_activity": EDGE_CASE_TIMESTAMPS,
    "state": ["open", "open", f"{COMPLETED} ", "เสร็จสิน"],
    "star": EDGE_CASE_NUMBERS,
    "count_reopen": EDGE_CASE_NUMBERS,
}
TICKET_IDS = [
    *(f"T-{number}" for number in range(150)),
    "t-1",
    "T-2 ",
    " T-3",
    "Ť-4",
    "Ť-5",
    "t-ｗ",
    "t-🚧",
    "T-'6",
    " ",
]


def _generate_ticket(rng, ticket_id):
    opened_at = datetime(2024, 3, 20) + timedelta(seconds=rng.randrange(95 * 86_400))
    tags = rng.sample(["road", "light", "tree", "flood"], rng.randint(1, 2))
    closed_at = opened_at + timedelta(
        hours=100 * ("flood" in tags) + rng.uniform(-2, 60)
    )
    row = make_ticket(
        ticket_id,
        type=f"{{{','.join(tags)}}}",
        district=rng.choice(["North", "North", "South", "East"]),
        province=rng.choice(["Capital", "Capital", "Capital", "Coast"]),
        timestamp=f"{opened_at}+00",
        last_activity=f"{closed_at}+00",
        count_reopen=rng.choice("00012"),
    )
    row |= {
        field: rng.choice(values)
        for field, values in EDGE_CASES_BY_FIELD.items()
        if rng.random() < 0.18
    }
    return row | {
        field: rng.choice(MISSING_VALUES)
        for field in TICKET_FIELDS
        if rng.random() < 0.02
    }


def _generate_raw_rows(rng, count):
    """Generate skewed ticket rows: about a third share one ticket id, and some are exact duplicates."""
    rows = []
    for _ in range(count):
        ticket_id = (
            "T-0" if rng.random() < 1 / 3 else rng.choice([*TICKET_IDS, "k" * 256])
        )
        rows.append(
            rng.choice(rows)
            if rows and rng.random() < 0.15
            else _generate_ticket(rng, ticket_id)
        )
    return rows


def _to_csv(rows, header=TICKET_FIELDS, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [header, *([row.get(name, "extra") for name in header] for row in rows)]
    )
    return buffer.getvalue()


def _generate_downloads(rng):
    valid_csv = _to_csv(_generate_raw_rows(rng, 40))
    ragged_csv = (
        _to_csv(_generate_raw_rows(rng, 3))
        + '\r\n\r\ntoo,few\r\n""\r\n \r\n'
        + "," * 16
        + "\r\n"
        + "," * 15
        + "\r\n"
    )
    return [
        *(
            valid_csv,
            valid_csv,
            valid_csv,
            valid_csv.rstrip("\r\n"),
            valid_csv + 'A,"cut off\r\nin quotes',
            ragged_csv,
        ),
        _to_csv(
            [
                make_ticket(f"Q-{i}", comment=text, last_activity=text)
                for i, text in enumerate(EDGE_CASE_TEXTS)
            ]
        ),
        "﻿"
        + _to_csv(
            _generate_raw_rows(rng, 30), quoting=csv.QUOTE_ALL, lineterminator="\n"
        ),
        "\n\n" + _to_csv(_generate_raw_rows(rng, 30), TICKET_FIELDS[::-1]),
        _to_csv(
            _generate_raw_rows(rng, 30), ["", *TICKET_FIELDS, "channel", "channel"]
        ),
        _to_csv([make_ticket()]) + "," * 15 + '"never closed""',
        _to_csv([make_ticket(comment='"a",\n' * 20_000)]),
        *(
            _to_csv([make_ticket()], TICKET_FIELDS[2:]),
            _to_csv([make_ticket()], [*TICKET_FIELDS, "state"]),
            _to_csv([]),
        ),
        *("<html>\n502</html>", "<html>\n502</html>", None, None, "", "﻿", "\r\n\n"),
    ]


def _generate_responses(rng):
    tickets = json.dumps(_generate_raw_rows(rng, 40))
    off_schema_rows = [
        {
            "star": 5,
            "count_reopen": -(10**20),
            "Type": "x",
            "more": {"state": "inner"},
            "comment": "",
        },
        {},
    ]
    return [
        *(
            tickets,
            tickets,
            tickets[:-1],
            tickets[:500],
            tickets + " trailing",
            tickets + "]",
            f"{tickets},{tickets}",
        ),
        json.dumps(
            [make_ticket(comment=text) for text in EDGE_CASE_TEXTS],
            indent=2,
            ensure_ascii=False,
        ),
        *(
            json.dumps(off_schema_rows),
            json.dumps(make_ticket()),
            " [ ] ",
            "[{}, 1]",
            "[{}, null]",
            "[[{}]]",
            '[{}, ""]',
            '["a"]',
        ),
        *("[{'ticket_id': 'A'}]", "null", "", None),
        *('[{"ticket_id":"A"}]' + injection for injection in JSON_INJECTIONS),
    ]


def _generate_wine_lines(rng):
    def generate_sample():
        features = [
            round(rng.gauss(10 * position, 1 + position % 4), 3)
            for position in range(11)
        ]
        return [
            *features,
            round(0.9 * features[3] - 0.4 * features[6] + rng.gauss(0, 1)),
        ]

    lines = [";".join(map(str, generate_sample())) for _ in range(83)]
    edge_case_values = ("", "NA", "NaN", "9,5", " 9", "1e999", "2E-1")
    edge_case_lines = [
        ";".join([value, *map(str, generate_sample()[1:])])
        for value in edge_case_values
    ]
    headers = [
        ";".join(WINE_FIELDS),
        ";".join(f'"{field}"' for field in WINE_FIELDS),
        "alcohol",
    ]
    return [
        *headers,
        *lines,
        *lines[:3],
        *edge_case_lines,
        None,
        "",
        "1;2;3",
        f"{lines[0]};",
        ";" * 11,
    ]


REQUEST_BODIES = [
    '{"columns": ["a", "b c"], "data": [[1, 2.5], [-3e2, 0]]}',
    '{"data": [[2, 7, 1]], "index": [0], "columns": ["b c", "extra", "a"]}',
    '{"columns": ["a", "b c"], "data": [[100000000000000000000000, 1]]}',
    '{"columns": ["a", "b c"], "data": []}',
    '{"columns": [], "data": [[]]}',
    '{"columns": ["A", "b c", "x"], "data": [[1, 2, 3]]}',
    '{"columns": ["a", "x", "x"], "data": [[1, 2, 3]]}',
    *(
        f'{{"columns": ["a", "b c"], "data": [[1, {value}]]}}'
        for value in ("null", '"2"', '"NaN"', "NaN", "1e999", "true", "[2]")
    ),
    *(
        f'{{"columns": ["a", "b c", {value}], "data": [[1, 2, 3]]}}'
        for value in ("null", "7", "true", "{}", '["x"]')
    ),
    *(
        f'{{"columns": ["a", "b c"], "data": {value}}}'
        for value in ("[[1]]", "[[1, 2, 3]]", "[null]", "[1, 2]", "null", '""')
    ),
    *(
        '{"columns": ["a", "b c"], "data": [[1, 2]]} x',
        '[{"columns": ["a", "b c"], "data": [[1, 2]]}]',
    ),
    *(
        '{"columns":["a","b c"],"data":[[1,2]]}' + injection
        for injection in JSON_INJECTIONS
    ),
    *(
        '{"columns": ["a", "b c"], "data": [[1, 2]]',
        '{"columns": "a", "data": []}',
        '{"data": []}',
        "{}",
        "",
        None,
    ),
]


def _generate_model_versions():
    def make_leaf(tree_no, ones, zeros, value):
        return {"tree_no": tree_no, "ones": ones, "zeros": zeros, "leaf_value": value}

    leaves = [
        make_leaf(0, ["type_flood"], None, 130.0),
        make_leaf(
            0, ["district_North"], ["type_flood", "type_", "province_Coast"], 25.5
        ),
        make_leaf(
            0,
            None,
            ["type_flood", "district_North", "district_East", "district_East"],
            31.25,
        ),
        make_leaf(
            1, ["type_road", "district_North", "province_Capital"], ["colour_red"], -4.0
        ),
        make_leaf(1, ["type_tree"], [], None),
        make_leaf(1, ["type_light"], ["type_light"], 1e4),
        make_leaf(1, ["type_light", "type_tree"], [], 1e4),
        make_leaf(1, ["colour_red"], [], 1e4),
        None,
    ]
    input_columns = [
        "type_flood",
        "type_road",
        "type_",
        "district_North",
        "province_Capital",
    ]
    models = [
        ("resolution_forest", 10, {"input_columns": input_columns, "leaves": leaves}),
        (
            "resolution_forest",
            9,
            {"input_columns": input_columns, "leaves": [make_leaf(0, [], [], 50.0)]},
        ),
        ("resolution_forest", 2, {"input_columns": []}),
        (
            "resolution_forest_trial",
            99,
            {"input_columns": input_columns, "leaves": [make_leaf(0, [], [], 1.0)]},
        ),
        (
            "wine_elastic_net",
            11,
            {"input_columns": ["b c", "a"], "intercept": 0.5, "weights": [2.0, -1.25]},
        ),
        (
            "wine_elastic_net",
            3,
            {"input_columns": ["a"], "intercept": 9.0, "weights": [1.0]},
        ),
    ]
    return [
        {
            "model_id": model_id,
            "model_name": name,
            "version_no": version,
            "created_at": datetime(2024, 4, 1),
            **params,
        }
        for model_id, (name, version, params) in enumerate(models)
    ]


def _generate_runs(rng):
    common_fields = {
        "model_name": "resolution_forest",
        "started_at": datetime(2024, 3, 1, 23, 59),
        "max_depth": 3,
    }
    candidate_keys = [
        (1, 0),
        (1, 2),
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, None),
        *[(None, None)] * 3,
    ]
    runs = [
        {
            "run_id": run_id,
            "search_id": search_id,
            "candidate_no": candidate_no,
            **common_fields,
        }
        for run_id, (search_id, candidate_no) in enumerate(candidate_keys)
    ]
    errors = {0: 3.0, 1: 2.0, 2: 2.0 + 1e-12, 3: 2.0, 4: 5.0, 7: 0.1, 99: 1.0}
    predictions = [
        (run_id, fold, actual, actual + error)
        for run_id, error in errors.items()
        for fold in range(5)
        for actual in map(float, rng.sample(range(50), fold + 1))
    ]
    predictions += [(5, fold, 1.0, 1.0) for fold in (0, 1, 2, 3, 5, None)] + [
        (5, 4, math.nan, 1.0),
        (8, None, 0.1, 2.0),
    ] * 3
    predictions += [
        (0, 0, None, 1.0),
        (0, 1, 1.0, math.inf),
        (9, None, -math.inf, 1.0),
        (9, None, 1.0, None),
    ]
    return runs, [
        dict(zip(("run_id", "fold_no", "actual", "predicted"), row))
        for row in predictions
    ]


def generate_tables(seed=7):
    """Generate records for every input table, keyed by table name."""
    rng = random.Random(seed)
    extract_dates = [
        date(2024, 5, 1),
        date(2024, 5, 2),
        date(2024, 5, 31),
        date(2024, 6, 1),
        date(2024, 6, 29),
    ]
    deltas = [
        {**row, "extract_date": rng.choice(extract_dates)}
        for row in _generate_raw_rows(rng, 600)
    ]
    deltas += [
        make_ticket(f"Q-{i}", comment=text, extract_date=extract_dates[0])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    deltas.append(make_ticket(star=None, extract_date=date(2024, 6, 15)))
    runs, predictions = _generate_runs(rng)
    requests = [
        {
            "request_id": i,
            "received_at": datetime(2024, 5, 1 + i % 9, 23, 30),
            "body": body,
        }
        for i, body in enumerate(REQUEST_BODIES)
    ]

    def make_fetch_records(id_column, bodies):
        timestamps = (
            datetime(2024, 5, rng.randint(1, 2), rng.randint(0, 2)) for _ in bodies
        )
        return [
            {id_column: i, "fetched_at": ts, "body": body}
            for i, (ts, body) in enumerate(zip(timestamps, bodies))
        ]

    return {
        "ticket_dump": [
            {**row, "row_id": 3 * i - 5}
            for i, row in enumerate(_generate_raw_rows(rng, 500))
        ],
        "ticket_deltas": [{**row, "row_id": 2 * i} for i, row in enumerate(deltas)],
        "ticket_store": [
            _generate_ticket(rng, "")
            | {
                "ticket_id": key,
                "latitude": rng.choice(EDGE_CASE_NUMBERS),
                "longitude": rng.choice(MISSING_VALUES),
            }
            for key in ["T-0", "T-1", "N/A", "", "s-1", "S-1", "S-1 ", *TICKET_IDS[40:]]
        ],
        "extract_files": make_fetch_records("file_id", _generate_downloads(rng)),
        "feed_responses": make_fetch_records("response_id", _generate_responses(rng)),
        "ingest_cursor": [
            {"last_update": datetime(2024, 4, 24, 1)},
            {"last_update": datetime(2024, 1, 1)},
        ],
        "wine_lines": [
            {"line_id": 2 * i, "line_text": text}
            for i, text in enumerate(_generate_wine_lines(rng))
        ],
        "score_requests": requests + requests[::3],
        "model_versions": _generate_model_versions(),
        "model_runs": runs,
        "run_predictions": predictions,
    }
