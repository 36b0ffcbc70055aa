"""Tests for CSV export and import. All malformed lines are synthetic."""

import csv
import io
import math
import random
import re
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from fairlease.functions.delimiters import csv_delimiters
from fairlease.jobs.crawl import import_csv
from fairlease.plans.crawl import read_listing_csv
from fairlease.schemas import BOOLEAN, DOUBLE, INT, LISTING, LONG, TEXT, make_schema
from fairlease.sources.csv_files import MAX_UNSPLIT_BYTES_CONF, read_csv, write_csv
from fairlease.sources.tables import InputError, create_small_df
from tests.support import assert_same_rows, read_rows

MIXED_TYPES_SCHEMA = make_schema(
    id=LONG, name=TEXT, rooms=INT, rate=DOUBLE, exact=BOOLEAN
)


@pytest.fixture(params=["whole files", "splits"])
def either_reader(request, settings):
    if request.param == "splits":
        settings(
            {
                MAX_UNSPLIT_BYTES_CONF: 0,
                "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
            }
        )
        settings(
            {
                "spark.sql.files.maxPartitionBytes": 1_000,
                "spark.sql.files.maxPartitionNum": 6,
            }
        )


def split_fields(line: str) -> list[str] | None:
    """Split a CSV line into fields, or return None if its quoting is malformed."""
    fields, pending_field = [], None
    for token in line.split(","):
        pending_field = token if pending_field is None else f"{pending_field},{token}"
        if pending_field.count('"') % 2 == 0:
            fields.append(pending_field)
            pending_field = None
    quoted_fields = [field for field in fields if '"' in field]
    if pending_field is not None or any(
        field[0] + field[-1] != '""' or '"' in field[1:-1].replace('""', "")
        for field in quoted_fields
    ):
        return None
    return [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]


def cast_field(field: str, data_type):
    if data_type == TEXT or not field:
        return field or None
    if data_type == BOOLEAN:
        return bool(["false", "true"].index(field.lower()))
    if not re.fullmatch("[-+.eE0-9]+", field) or not math.isfinite(float(field)):
        raise ValueError(field)
    if data_type == DOUBLE:
        return float(field)
    number = Decimal(field)
    limit = 2**31 if data_type == INT else 2**63
    if not -limit <= number < limit or number != int(number):
        raise ValueError(field)
    return int(number)


def expected_parsed_row(line: str) -> dict:
    fields = split_fields(line)
    if fields is None or len(fields) != len(LISTING):
        return dict.fromkeys(LISTING.names) | {"status": "malformed"}
    try:
        return {
            column.name: cast_field(field, column.dataType)
            for field, column in zip(fields, LISTING)
        } | {"status": "ok"}
    except ValueError:
        return dict.fromkeys(LISTING.names) | {"status": "bad_value"}


def test_parsed_lines_match_reference_parser(spark, data_dir):
    lines_by_id = {
        row["line_id"]: row for row in read_rows(data_dir, "listing_csv_lines")
    }
    expected = [
        {"line_id": line_id, "file_name": row["file_name"]}
        | expected_parsed_row(row["line"])
        for line_id, row in lines_by_id.items()
        if row["line"] not in (None, "", ",".join(LISTING.names))
    ]
    assert_same_rows(read_listing_csv(spark, data_dir), expected)


def test_import_stores_every_line_in_exactly_one_table(spark, awkward_dir, tmp_path):
    lines_df, listings_df, quarantine_df = import_csv(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        listings_df.select("line_id").union(quarantine_df.select("line_id")),
        lines_df.select("line_id"),
    )
    assert quarantine_df.columns == [
        "line_id",
        "file_name",
        "line_no",
        "line",
        "status",
    ]
    assert {row.status for row in quarantine_df.collect()} == {"malformed", "bad_value"}


def test_round_trip_preserves_arbitrary_strings_and_numbers(
    spark, tmp_path, either_reader
):
    rng = random.Random(1)
    tokens = [
        *" \t\n\r\",\\#'\x00a\x85é☂\N{ZERO WIDTH NO-BREAK SPACE}",
        "\r\n",
        '""',
        "null",
        "NaN",
    ]
    rows = [
        (
            rng.choice([i, 2**63 - 1 - i]),
            "".join(rng.choices(tokens, k=rng.randrange(5))) or None,
            rng.choice([None, -3]),
            rng.choice([None, 1e-7, 1e21, rng.random()]),
            rng.choice([None, True, False]),
        )
        for i in range(3_000)
    ]
    df = create_small_df(spark, rows, MIXED_TYPES_SCHEMA)
    write_csv(df, f"{tmp_path}/out")
    assert_same_rows(read_csv(spark, f"{tmp_path}/out", MIXED_TYPES_SCHEMA), df)


def test_reads_csv_written_by_other_tools(spark, tmp_path, either_reader):
    (tmp_path / "in.csv").write_bytes(
        b'id,name,rooms,rate,exact\r\n75000.0,"a, b",2.0,1e2,True\r\n1,"",,,\r\n'
    )
    rows = read_csv(spark, f"{tmp_path}/in.csv", MIXED_TYPES_SCHEMA).collect()
    assert [tuple(row) for row in rows] == [
        (75_000, "a, b", 2, 100.0, True),
        (1, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,name,rooms,rate,exact\n1,a,2.5,1,true\n", "Column rooms cannot hold 2.5"),
        ("id,name,rate,rooms,exact\n1,a,2,1,true\n", "header does not conform"),
        ("id,name,rooms,rate,exact\n1,a,2\n", "MALFORMED"),
    ],
)
def test_malformed_csv_raises_error(spark, tmp_path, either_reader, content, complaint):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, f"{tmp_path}/in.csv", MIXED_TYPES_SCHEMA).collect()


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, either_reader):
    lines = [
        '\N{BYTE ORDER MARK}id,"name",rooms,rate,exact',
        '1,5" pipe,,,',
        "",
        '2,"a,""\n""",,,',
        '3,b"",,,',
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    actual_df = read_csv(spark, f"{tmp_path}/in.csv", MIXED_TYPES_SCHEMA).select(
        "id", "name"
    )
    assert sorted(actual_df.collect()) == [(1, '5" pipe'), (2, 'a,"\n"'), (3, 'b""')]


def test_record_delimiter_count_matches_python_csv_reader():
    rng = random.Random(2)
    for _ in range(5_000):
        text = "".join(rng.choices('"",\na', k=rng.randrange(25))) + "a"
        n_records = len(list(csv.reader(io.StringIO(text))))
        assert (
            len(csv_delimiters(np.frombuffer(text.encode(), np.uint8), False).places)
            == n_records - 1
        ), text


def test_large_multiline_csv_is_split_across_tasks_and_preserves_order(
    spark, tmp_path, settings
):
    # Each record has a quoted multiline field containing a line that looks like a separate record.
    rows = [(i, f'"\n{i},x,1,1.0,true\n', 1, 1.0, True) for i in range(6_010)]
    for file_name, file_rows in (("a.csv", rows[:10]), ("b.csv", rows[10:])):
        with (tmp_path / file_name).open("w", newline="") as file:
            csv.writer(file).writerows([MIXED_TYPES_SCHEMA.names, *file_rows])
    settings(
        {MAX_UNSPLIT_BYTES_CONF: 30_000, "spark.sql.files.maxPartitionBytes": 30_000}
    )
    with_position_df = read_csv(
        spark, str(tmp_path), MIXED_TYPES_SCHEMA, "_place as place"
    )
    actual = with_position_df.withColumn("task", spark_partition_id()).collect()
    assert [row[:5] for row in sorted(actual, key=lambda row: row.place)] == rows
    assert max(Counter(row.task for row in actual).values()) < 1_000

    (tmp_path / "b.csv").write_bytes((tmp_path / "b.csv").read_bytes() + b'7,"cut off')
    with pytest.raises(InputError, match="b.csv: a quote is never closed"):
        read_csv(spark, str(tmp_path), MIXED_TYPES_SCHEMA)


def test_missing_csv_error_includes_path(spark, tmp_path):
    with pytest.raises(InputError, match="nowhere is missing"):
        read_csv(spark, f"{tmp_path}/nowhere", MIXED_TYPES_SCHEMA)
