"""Tests for JSON and CSV ingestion from files and delivery tables. Malformed lines and records are synthetic."""

import csv
import io
import json
from random import Random

import pytest

from starmart.sources import files
from starmart.sources.business_lines import business_json_ingest, parse_business_lines
from starmart.sources.schemas import TIP_COLUMNS
from starmart.sources.tip_files import FILE_FIELDS, tip_csv_ingest
from tests.comparing import assert_same_rows
from tests.rows import ts, business, make_df, line, read_rows, write_tables

HEADER = ",".join(FILE_FIELDS)


def random_text(rng):
    fragments = [
        "",
        " ",
        "a",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r\n",
        "😀",
        "2019-03-10 02:30:00",
    ]
    return "".join(rng.choices(fragments, k=rng.choice([1, 3])))


def test_business_json_tolerates_capitalised_days_and_malformed_lines(spark, tmp_path):
    records = [
        business("a", hours={"Monday": "9:0-17:0"}, extra=[1]),
        business("b", hours=None),
    ]
    path = tmp_path / "businesses.json"
    path.write_text("\n".join([*map(json.dumps, records), "not json"]))
    df = files.read_business_json(spark, str(path)).rows.selectExpr(
        "business_id", "hours.monday", "isnull(hours)"
    )
    assert_same_rows(df, [("a", "9:0-17:0", False), ("b", None, True)])


def test_tip_csv_maps_columns_by_header_and_preserves_quotes(spark, tmp_path):
    path = tmp_path / "tips.csv"
    path.write_text(
        'TEXT,user_id,business_id,date,compliment_count\n"a\n""b"", c\\",u,b,,1\n"",,b,x, 2\n'
    )
    expected = [("b", "u", "1", None, 'a\n"b", c\\'), ("b", None, " 2", "x", "")]
    assert_same_rows(files.read_tip_csv(spark, str(path)).rows, expected)


@pytest.mark.parametrize(
    ("ending", "block_bytes"),
    [("\n", 10**6), ("\r\n", 10**6), ("\n", 2000), ("\r\n", 1777)],
)
def test_tip_csv_round_trips_arbitrary_text(
    spark, tmp_path, configured, ending, block_bytes
):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
        }
    )

    def format_csv_field(value):
        if value is None:
            return ""
        return (
            value
            if value.strip(" ").isalnum()
            else '"' + value.replace('"', '""') + '"'
        )

    rng = Random(23)
    tips = [
        tuple(rng.choice([None, random_text(rng)]) for _ in TIP_COLUMNS)
        for _ in range(3000)
    ]
    path = tmp_path / "tips.csv"
    path.write_bytes(
        ending.join(
            ",".join(map(format_csv_field, row)) for row in [TIP_COLUMNS, *tips]
        ).encode()
    )
    valid_df, rejected_df = files.read_tip_csv(spark, str(path))
    assert_same_rows(valid_df, tips)
    assert (
        rejected_df.isEmpty()
        and len(valid_df.inputFiles()) >= path.stat().st_size // block_bytes
    )


def test_quoted_field_can_span_blocks_and_mid_field_quote_is_literal(
    spark, tmp_path, configured
):
    configured({"spark.sql.files.maxPartitionBytes": 100})
    long_text = "b,1,d,looks like a record,u\n" * 30
    (tmp_path / "tips.csv").write_text(
        f'{HEADER}\nb,1,d,a 12" pie,u\nb,1,d,"{long_text}",u\nb,1,d,last,u\n'
    )
    assert_same_rows(
        files.read_tip_csv(spark, str(tmp_path)).rows.select("text"),
        [('a 12" pie',), (long_text,), ("last",)],
    )


def test_accepts_mixed_line_endings_and_rejects_malformed_records(spark, tmp_path):
    (tmp_path / "lf.csv").write_bytes(
        f'{HEADER}\nb,1,d,t,u\r\n\nb,1\nb,1,d,t,"open'.encode()
    )
    (tmp_path / "crlf.csv").write_bytes(
        f"{HEADER.upper()}\r\nb,1,d,good, cheap,u\r\nb,1,d,t,v\r\n".encode("utf-8-sig")
    )
    valid_df, rejected_df = files.read_tip_csv(spark, str(tmp_path))
    assert_same_rows(valid_df.select("user_id"), [("u",), ("v",)])
    expected = [
        ("field_count", "b,1"),
        ("field_count", "b,1,d,good, cheap,u"),
        ("open_quote", 'b,1,d,t,"open'),
    ]
    assert_same_rows(rejected_df.drop("file"), expected)


def test_rejects_tip_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text(f"{HEADER}\nb,1,d,t,u\n")
    (tmp_path / "two.csv").write_text(f"{','.join(reversed(FILE_FIELDS))}\nu,t,d,1,b\n")
    with pytest.raises(ValueError, match="need one header"):
        files.read_tip_csv(spark, str(tmp_path))


def parse_lines(spark, texts):
    lines_df = make_df(
        spark,
        "business_lines",
        [line(line_id, text) for line_id, text in enumerate(texts)],
    )
    return parse_business_lines(lines_df).orderBy("line_id").collect()


@pytest.mark.parametrize(
    ("status", "texts"),
    [
        ("blank", [None, "", " \t\r\n"]),
        (
            "malformed",
            [
                "x",
                "1",
                "null",
                '{"business_id": "b"',
                '[{"business_id": "b"}]',
                "{'a': 1}",
            ],
        ),
        (
            "malformed",
            [
                f'{{"business_id": "b"}}{suffix}'
                for suffix in ("}", "]", ",", " x", "{}", ', "x"')
            ],
        ),
        ("no_id", ["{}", '{"business_id": null, "name": "n"}', '{"Business_Id": "b"}']),
        (
            "ok",
            [
                '\t{ "business_id" :"" } ',
                '{"x": {"business_id": null}, "business\\u005fid": "b"}',
            ],
        ),
    ],
)
def test_assigns_parse_status_to_each_line(spark, status, texts):
    rows = parse_lines(spark, texts)
    assert [row.status for row in rows] == [status] * len(texts)
    assert all(
        (row.business_id is not None) == (status == "ok") and row.name is None
        for row in rows
    )


@pytest.mark.parametrize("field", ["stars", "review_count", "hours"])
def test_type_mismatch_nulls_only_the_affected_field(spark, field):
    invalid = ["4", "many", "", "NaN", True, [], [{"name": "inner"}]]
    rows = parse_lines(
        spark,
        [
            json.dumps({"business_id": "b", field: value, "name": " é "})
            for value in invalid
        ],
    )
    assert [(row.status, row[field], row.name) for row in rows] == [
        ("ok", None, " é ")
    ] * len(invalid)


def test_every_line_is_either_stored_or_quarantined(spark, tmp_path, warehouse):
    lines = [line(1, json.dumps(business("b"))), line(2, '{"cut'), line(3, None)]
    business_json_ingest(
        spark,
        write_tables(tmp_path / "sources", business_lines=lines),
        warehouse.folder,
    )
    assert_same_rows(
        warehouse.read("delivered_businesses").select("line_id", "stars"), [(1, 4.0)]
    )
    quarantined_df = warehouse.read("quarantined_business_lines").select(
        "line_id", "status", "line"
    )
    assert_same_rows(quarantined_df, [(2, "malformed", '{"cut'), (3, "blank", None)])


def read_with_python(contents):
    """Parse file contents with Python's CSV reader and return the typed tips and the rejected record count."""
    records = [
        row
        for text in contents
        for row in list(csv.reader(io.StringIO(text, newline="")))[1:]
    ]
    valid = [
        [field or None for field in record]
        for record in records
        if len(record) == len(FILE_FIELDS)
    ]
    tips = [
        (business_id, user_id, count, parse_strict_timestamp(date), text)
        for business_id, count, date, text, user_id in valid
    ]
    return tips, len(records) - len(valid)


def parse_strict_timestamp(text):
    try:
        return ts(text) if f"{ts(text):%Y-%m-%d %H:%M:%S}" == text else None
    except (TypeError, ValueError):
        return None


def random_csv_content(rng):
    buffer = io.StringIO(newline="")
    ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerow(FILE_FIELDS)
    for num_fields in rng.choices([5, 5, 5, 4, 6], k=rng.randrange(12)):
        writer.writerow([random_text(rng) for _ in range(num_fields)])
    return buffer.getvalue().removesuffix(rng.choice([ending, ""]))


def ingest(spark, tmp_path, warehouse, contents):
    source_dir = write_tables(tmp_path / "sources", tip_files=list(enumerate(contents)))
    return tip_csv_ingest(spark, source_dir, warehouse.folder)


def test_ingested_tips_match_python_csv_reader(spark, tmp_path, warehouse, sample_dir):
    rng = Random(17)
    contents = [row["content"] for row in read_rows(sample_dir, "tip_files")]
    contents += [random_csv_content(rng) for _ in range(200)] + [
        "",
        f'{HEADER}\nb,1,d,"' + 'x""' * 40_000 + '",u',
    ]
    tips, rejected_count = read_with_python(contents)
    assert_same_rows(ingest(spark, tmp_path, warehouse, contents), tips)
    assert warehouse.read("quarantined_tip_records").count() == rejected_count


def test_malformed_file_does_not_affect_other_files(spark, tmp_path, warehouse):
    contents = [
        f'{HEADER}\nb,1,d,"never closed,u\nb,1,d,t,u\n',
        f'{HEADER}\r\nok,1,d,t,u\r\nshort,"a\nb"\r\n',
    ]
    tips_df = ingest(spark, tmp_path, warehouse, contents)
    assert_same_rows(
        tips_df.filter("business_id = 'ok'"), [("ok", "u", "1", None, "t")]
    )
    rejected_df = warehouse.read("quarantined_tip_records").filter("file_id = 1")
    assert_same_rows(rejected_df.select("field_count", "record"), [(2, 'short,"a\nb"')])
