"""Tests for reading and writing CSV. The edge-case fields and files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
import re
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    session_settings,
    collect_tuples,
    create_typed_shop,
)
from tillworks.functions.text import NULL_TOKENS
from tillworks.model import CSV_UPLOADS_SCHEMA, CUSTOMERS, ORDERS, TABLES
from tillworks.operators import skew
from tillworks.queries.loading import read_raw_csv, refuse_broken_export
from tillworks.sources.csv_files import (
    read_written_export,
    write_csv_export,
    write_csv_table,
)
from tillworks.sources.csv_reader import BrokenExport, read_csv_table
from tillworks.sources.csv_uploads import (
    validate_uploads,
    parse_uploads,
    read_upload_folder,
)

BOM = "\ufeff"
COLUMNS = {table.name: table.columns for table in TABLES}
CSV_FRAGMENTS = [
    "a",
    "é岚",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "NA",
    "#",
    "'",
    " ",
]


def random_csv_field(rng: random.Random) -> str:
    return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(4)))


def parse_with_python(uploads: list[tuple]) -> list[tuple]:
    rows = []
    for file_id, _, table, content in uploads:
        text = io.StringIO((content or "").removeprefix(BOM), newline="")
        header, *records = list(filter(None, csv.reader(text))) or [[]]
        for record in records:
            is_malformed = len(record) > len(header)
            values_by_column = {} if is_malformed else dict(zip(header, record))
            fields = [
                values_by_column.get(name) for name in (COLUMNS[table] + [None])[:6]
            ]
            fields = [None if field in NULL_TOKENS else field for field in fields]
            rows.append((file_id, table, is_malformed, *fields))
    return rows


def validate_with_python(table: str, content: str | None) -> tuple:
    # Append a sentinel line, which parses as a separate record only if all quotes are closed.
    text = re.sub("\r(?!\n)", "?", (content or "").removeprefix(BOM)) + "\nEND"
    *records, last_record = filter(None, csv.reader(io.StringIO(text, newline="")))
    if last_record != ["END"] or not records:
        return "empty" if last_record == ["END"] else "unclosed_quote", None, None
    header, *records = records
    malformed_count = sum(len(record) > len(header) for record in records)
    errors = {
        "missing_column": set(COLUMNS[table]) - set(header),
        "unexpected_column": sorted(header) != sorted(COLUMNS[table]),
        "too_many_fields": malformed_count,
    }
    return next(filter(errors.get, errors), "ok"), len(records), malformed_count


def generate_fuzzed_order_files(count: int) -> list[str]:
    """Generate orders CSV contents with mostly valid headers and random bodies."""
    rng, cols = random.Random(3), ORDERS.columns
    headers = [cols] * 6 + [
        cols[::-1],
        cols[1:],
        [*cols, "status"],
        ['"order_"id', *cols[1:]],
    ]
    fragments = [*CSV_FRAGMENTS, "1,2,3,4,5\n", ",,", ',"', '\n"']
    return [
        rng.choice(["", BOM, "\r\n"])
        + ",".join(rng.choice(headers))
        + rng.choice(["\n", "\r\n"])
        + "".join(rng.choices(fragments, k=rng.randrange(14))).rstrip("\r")
        for _ in range(count)
    ] + ["", "\n", '"order_id']


def read_with_python(folder) -> list[list[list[str]]]:
    texts = (file.read_bytes().decode("utf-8") for file in sorted(folder.glob("*.csv")))
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]


def random_upload(rng: random.Random, file_id: int) -> tuple:
    table = rng.choice(list(COLUMNS))
    header = rng.sample([*COLUMNS[table], "till", " status"], rng.randint(1, 7))
    newline = rng.choice(["\n", "\r\n"])

    def format_record(fields: list[str]) -> str:
        quote_flags = (
            rng.random() < 0.3 or set(field) & set(',"\r\n') for field in fields
        )
        quoted = ('"' + field.replace('"', '""') + '"' for field in fields)
        return ",".join(
            q if flag else field for field, q, flag in zip(fields, quoted, quote_flags)
        )

    widths = (
        len(header) + rng.choice([0, 0, 0, -1, 1]) for _ in range(rng.randrange(6))
    )
    records = [
        header,
        *([random_csv_field(rng) for _ in range(width)] for width in widths),
    ]
    body = rng.choice([newline, newline * 2]).join(map(format_record, records))
    content = (
        rng.choice(["", BOM])
        + rng.choice(["", newline])
        + body
        + rng.choice(["", newline])
    )
    return file_id, f"{table}.csv", table, content


def test_sample_upload_parsing_matches_python(spark, sample_dir):
    _, uploads = run_sql(sample_dir, "FROM csv_uploads")
    assert_same_rows(read_raw_csv(spark, sample_dir), parse_with_python(uploads))


def test_random_upload_parsing_matches_python(spark):
    rng = random.Random(2)
    uploads = [random_upload(rng, file_id) for file_id in range(1500)]
    uploads += [
        (-1, "orders.csv", "orders", content) for content in (None, "", BOM, "\r\n\n")
    ]
    assert_same_rows(
        parse_uploads(create_df(spark, uploads, CSV_UPLOADS_SCHEMA)),
        parse_with_python(uploads),
    )


def test_sample_upload_validation_matches_python(spark, sample_dir):
    _, uploads = run_sql(sample_dir, "FROM csv_uploads")
    expected = [
        (file_id, table, *validate_with_python(table, text))
        for file_id, _, table, text in uploads
    ]
    assert_same_rows(refuse_broken_export(spark, sample_dir), expected)


def test_fuzzed_upload_validation_matches_python(spark):
    contents = [*generate_fuzzed_order_files(3000), None]
    uploads = [
        (file_id, "a.csv", "orders", content)
        for file_id, content in enumerate(contents)
    ]
    expected = [(*upload[:3], *validate_with_python(*upload[2:])) for upload in uploads]
    assert len({row[3] for row in expected}) == 6
    assert_same_rows(
        validate_uploads(create_df(spark, uploads, CSV_UPLOADS_SCHEMA)), expected
    )


def test_read_csv_table_matches_upload_validation_and_parsing(spark, tmp_path):
    contents = {
        f"{file_id}.csv": content
        for file_id, content in enumerate(generate_fuzzed_order_files(150))
    }
    verdicts = {
        name: validate_with_python("orders", content)[0]
        for name, content in contents.items()
    }
    rejected = {}
    while True:
        folder = tmp_path / str(len(rejected)) / "orders.csv"
        folder.mkdir(parents=True)
        for name in contents.keys() - rejected.keys():
            (folder / name).write_bytes(contents[name].encode())
        try:
            df = read_csv_table(spark, str(folder.parent), ORDERS)
            break
        except BrokenExport as exc:
            rejected |= {
                path.split("/")[-1]: error for path, error in exc.faults.items()
            }
    assert rejected == {
        name: verdict for name, verdict in verdicts.items() if verdict != "ok"
    }
    valid_uploads = [
        (0, name, "orders", contents[name])
        for name in contents.keys() - rejected.keys()
    ]
    expected = [
        row[3:8]
        for row in collect_tuples(
            parse_uploads(create_df(spark, valid_uploads, CSV_UPLOADS_SCHEMA))
        )
    ]
    assert_same_rows(df.replace("NA", None), expected)


def test_preserves_large_fields_and_bare_carriage_returns(spark):
    name = 'a"\n,' * 200_000
    escaped_name = name.replace('"', '""')
    content = f'customer_name,email\r\n"{escaped_name}",12" x\ry\r\n'
    parsed_df = parse_uploads(
        create_df(spark, [(1, "c.csv", "customers", content)], CSV_UPLOADS_SCHEMA)
    )
    assert collect_tuples(parsed_df.select("field_2", "field_3")) == [
        (name, '12" x\ry')
    ]


def test_reads_uploads_from_folder(spark, tmp_path):
    (tmp_path / "branch 1").mkdir()
    (tmp_path / "branch 1" / "orders.csv").write_text(
        "status,order_id\r\nÉ,1\r\n", "utf-8-sig"
    )
    (tmp_path / "order_items-2.csv").write_text("item_id\n5\n")
    (tmp_path / "notes.csv").write_text("order_id\n9\n")
    (tmp_path / "products.csv").touch()
    uploads_df = read_upload_folder(spark, str(tmp_path))
    assert_same_rows(
        validate_uploads(uploads_df).select("table_name", "verdict"),
        [
            ("orders", "missing_column"),
            ("order_items", "missing_column"),
            ("products", "empty"),
        ],
    )
    assert_same_rows(
        parse_uploads(uploads_df).select("table_name", "field_1", "field_4"),
        [("orders", "1", "É"), ("order_items", "5", None)],
    )


def test_text_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        tuple(random_csv_field(rng) or None for _ in CUSTOMERS.columns)
        for _ in range(3000)
    ]
    customers_df = create_df(spark, rows, CUSTOMERS.text_schema).repartition(3)
    write_csv_export(
        create_typed_shop(spark)._replace(customers=customers_df.limit(5)),
        str(tmp_path),
    )
    write_csv_table(customers_df, str(tmp_path), CUSTOMERS)

    assert_same_rows(read_csv_table(spark, str(tmp_path), CUSTOMERS), rows)
    assert_same_rows(read_written_export(spark, str(tmp_path)).customers, rows)
    files = read_with_python(tmp_path / "customers.csv")
    assert [header for header, *_ in files] == [CUSTOMERS.columns] * len(files)
    assert_same_rows(
        [[field or None for field in row] for file in files for row in file[1:]], rows
    )


def test_typed_values_are_serialized_as_plain_text(spark, tmp_path):
    shop = create_typed_shop(
        spark,
        orders=[(1, None, datetime(2024, 3, 10, 2, 30, 0, 5), "PLACED", None)],
        order_items=[(1, 1, None, -2, Decimal("1000000000"), Decimal(0))],
    )
    write_csv_export(shop, str(tmp_path))

    def read_records(table: str) -> list[list[str]]:
        return [
            row
            for file in read_with_python(tmp_path / f"{table}.csv")
            for row in file[1:]
        ]

    assert read_records("orders") == [
        ["1", "UNKNOWN", "2024-03-10 02:30:00", "PLACED", ""]
    ]
    assert read_records("order_items") == [
        ["1", "1", "", "-2", "1000000000.00", "0.00"]
    ]
    assert read_with_python(tmp_path / "customers.csv") == [[CUSTOMERS.columns]]


def test_columns_are_mapped_by_each_file_header(spark, tmp_path):
    folder = tmp_path / "orders.csv"
    folder.mkdir()
    other_columns = "customer_id,order_date,region_code"
    plain_csv = f'"status",order_id,{other_columns}\r\nA,1,,,N\r\n\r\nB,\r\n'
    (folder / "a [1].csv").write_text(plain_csv, "utf-8-sig")
    multiline_csv = f'\norder_id,status,{other_columns}\n2,"C\nD"\n3\n'
    (folder / "b%20.csv.gz").write_bytes(gzip.compress(multiline_csv.encode()))
    assert_same_rows(
        read_csv_table(spark, str(tmp_path), ORDERS).select(
            "order_id", "status", "region_code"
        ),
        [("1", "A", "N"), (None, "B", None), ("2", "C\nD", None), ("3", None, None)],
    )


@pytest.mark.parametrize("status", ['a,"b', 'a\n\n1,2,3,4,5,6\n""\n,"\n'])
def test_large_file_is_split_across_partitions(spark, tmp_path, monkeypatch, status):
    monkeypatch.setattr(skew, "MIN_HOT_GROUP_ROWS", 100)
    records = [(str(order_id), "1", "2", status, "3") for order_id in range(500)]
    with (tmp_path / "orders.csv").open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows([ORDERS.columns, *records])

    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, small_partition_conf):
        df = read_csv_table(spark, str(tmp_path), ORDERS)
        assert_same_rows(df, records)
        assert (
            max(
                count
                for _, count in collect_tuples(df.groupBy(spark_partition_id()).count())
            )
            < 150
        )


@pytest.mark.parametrize("content", ["order_id;status\n1;PLACED\n", "1,2,3\n"])
def test_rejects_wrong_delimiter_or_missing_header(spark, tmp_path, content):
    (tmp_path / "orders.csv").write_text(content)
    with pytest.raises(BrokenExport, match="orders.csv: missing_column"):
        read_csv_table(spark, str(tmp_path), ORDERS)
