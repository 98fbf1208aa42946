"""Tests for parsing raw CSV downloads, using Python's csv module as the reference."""

import csv
import io
import math
import re
from collections import Counter
from datetime import datetime

from tests.support import (
    assert_same_rows,
    create_input_df,
    records,
    run_sql,
    make_ticket,
)
from ticketmill.functions.text import MISSING_TOKENS
from ticketmill.jobs.exports import export_download_records
from ticketmill.plans.extracts import audit_csv_files, infer_csv_types, scan_csv_text
from ticketmill.schema import TICKET_FIELDS
from ticketmill.sources.dataset import read_table
from ticketmill.sources.downloads import parse_download_records


def parse_csv_records(body):
    """Parse CSV text into records. A record with an unterminated quote is returned as None."""
    rows = []
    try:
        for row in csv.reader(
            io.StringIO((body or "").removeprefix("﻿"), newline=""), strict=True
        ):
            rows += [row] if row else []
    except csv.Error:
        rows.append(None)
    return rows


def parse_download_files(data_dir):
    files = run_sql(
        data_dir, "SELECT * FROM extract_files ORDER BY fetched_at, file_id"
    )
    for file in files:
        header, *rows = parse_csv_records(file["body"]) or [[]]
        has_valid_header = all(header.count(field) == 1 for field in TICKET_FIELDS)
        tickets = {
            record_no: {
                field: row[header.index(field)] or None for field in TICKET_FIELDS
            }
            for record_no, row in enumerate(rows, 1)
            if has_valid_header and row and len(row) == len(header)
        }
        status = "ok" if has_valid_header else "bad_header" if header else "empty"
        file |= {
            "header": header,
            "status": status,
            "tickets": tickets,
            "malformed": len(rows) - len(tickets),
        }
    return files


def is_present(value):
    return value is not None and value not in MISSING_TOKENS


def test_columns_are_mapped_by_each_files_header(spark, data_dir):
    expected = [
        {"file_id": file["file_id"], "record_no": record_no, **fields}
        for file in parse_download_files(data_dir)
        for record_no, fields in file["tickets"].items()
    ]
    assert_same_rows(scan_csv_text(spark, data_dir), expected)


def test_audit_matches_reference_parser(spark, data_dir):
    files = parse_download_files(data_dir)
    expected = []
    for file in files:
        is_ok = file["status"] == "ok"
        is_empty = file["status"] == "empty"
        original_file_id = min(
            other["file_id"] for other in files if other["body"] == file["body"]
        )
        field_order = tuple(name for name in file["header"] if name in TICKET_FIELDS)
        expected.append(
            {
                "file_id": file["file_id"],
                "status": file["status"],
                "absent_fields": (
                    None if is_empty else len(set(TICKET_FIELDS) - set(field_order))
                ),
                "reordered": field_order != TICKET_FIELDS if is_ok else None,
                "n_well_formed": len(file["tickets"]) if is_ok else None,
                "n_malformed": file["malformed"] if is_ok else None,
                "repeat_of": (
                    None
                    if is_empty or original_file_id == file["file_id"]
                    else original_file_id
                ),
            }
        )
    assert_same_rows(audit_csv_files(spark, data_dir), expected)


def inferred_type(values):
    if all(re.fullmatch(r"[+-]?[0-9]{1,18}", value or "") for value in values):
        return "integer"
    numeric_checks = (
        re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", value)
        and math.isfinite(float(value))
        for value in filter(is_present, values)
    )
    return "double" if all(numeric_checks) else "string"


def test_type_inference(spark, data_dir):
    expected = [
        {
            "file_id": file["file_id"],
            "column_name": field,
            "inferred_type": inferred_type(values),
            "n_present": sum(map(is_present, values)),
            "n_missing": len(values) - sum(map(is_present, values)),
        }
        for file in parse_download_files(data_dir)
        for field in TICKET_FIELDS
        if (values := [fields[field] for fields in file["tickets"].values()])
    ]
    assert_same_rows(infer_csv_types(spark, data_dir), expected)


def test_invalid_files_and_malformed_records_are_quarantined(
    spark, awkward_dir, tmp_path
):
    files = parse_download_files(awkward_dir)
    expected = Counter(file["status"] for file in files if file["status"] != "ok")
    expected["malformed_record"] = sum(
        file["malformed"] for file in files if file["status"] == "ok"
    )

    output = export_download_records(
        read_table(spark, awkward_dir, "extract_files"), str(tmp_path)
    )

    quarantined_rows = records(output.quarantine())
    assert Counter(row["reason"] for row in quarantined_rows) == expected
    assert {"too,few", "<html>\n502</html>"} <= {row["raw"] for row in quarantined_rows}


def test_quote_in_unquoted_field_does_not_consume_next_record(spark):
    lines = [
        TICKET_FIELDS,
        make_ticket("A", comment='a 5" hole', coords="1").values(),
        make_ticket("B", coords='"1,2"').values(),
    ]
    file = {
        "file_id": 1,
        "fetched_at": datetime(2024, 5, 1),
        "body": "\n".join(map(",".join, lines)),
    }
    rows = records(
        parse_download_records(create_input_df(spark, "extract_files", [file]))
    )
    assert [(row["ticket_id"], row["comment"]) for row in rows] == [
        ("A", 'a 5" hole'),
        ("B", "pothole"),
    ]
