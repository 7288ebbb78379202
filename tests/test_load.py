"""Tests for the CLI and the batch load from file and database sources to directory and database sinks."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from starmart import catalog, cli
from starmart.plans import load
from starmart.plans.calendars import derive_calendar
from starmart.plans.dimensions import validated_calendar_dimension
from starmart.plans.load import load_warehouse
from starmart.settings import LoadSettings
from starmart.sources.intake import QUARANTINE_TABLE
from starmart.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import business, make_df, read_rows

PROJECT_ROOT = Path(__file__).parents[1]
EXAMPLE_SETTINGS = PROJECT_ROOT / "examples" / "load.toml"


def write_source_files(source_dir: str, output_dir: Path) -> dict[str, str]:
    """Write four source tables as JSON or CSV without Spark and return their paths keyed by setting name."""
    for name, table in {
        "business_json": "businesses",
        "checkin_json": "checkins",
    }.items():
        (output_dir / name).write_text(
            "\n".join(map(json.dumps, read_rows(source_dir, table)))
        )
    for name, table in {"tip_csv": "tips", "calendar_csv": "calendar_days"}.items():
        rows = read_rows(source_dir, table)
        with (output_dir / name).open("w", newline="", encoding="utf-8") as file:
            file.write(",".join(rows[0]).upper() + "\r\n")
            csv.DictWriter(file, rows[0], quoting=csv.QUOTE_NOTNULL).writerows(rows)
    return {path.name: str(path) for path in output_dir.iterdir()}


@pytest.fixture(scope="module")
def source_files(awkward_dir, tmp_path_factory):
    return write_source_files(awkward_dir, tmp_path_factory.mktemp("files"))


def test_load_respects_prefix_length_and_quarantines_invalid_records(
    spark, source_files, empty_dir, warehouse, tmp_path
):
    # The invalid records are synthetic.
    contents = {
        "business_json": json.dumps(business("b")) + '\n{"cut',
        "checkin_json": '{"business_id": "b", "date": "x,y"}\n{"date": "x"}',
        "tip_csv": "business_id,compliment_count,date,text,user_id\nb,1,d,good, cheap,u\nb,1,d,t,u\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_text(content)
    paths = source_files | {name: str(tmp_path / name) for name in contents}
    load_warehouse(
        spark,
        LoadSettings(
            **paths,
            table_dir=empty_dir,
            warehouse_dir=warehouse.folder,
            checkin_prefix_length=0,
        ),
    )
    assert_same_rows(
        warehouse.read("fact_business").select("total_checkin", "total_tips"), [(2, 1)]
    )
    assert_same_rows(
        warehouse.read(QUARANTINE_TABLE).drop("file"),
        [
            ("businesses", "malformed", '{"cut'),
            ("checkins", "no_id", '{"date": "x"}'),
            ("tips", "field_count", "b,1,d,good, cheap,u"),
        ],
    )


def test_calendar_rejects_conflicting_rows_for_same_date(spark):
    days = [{"a_date": "2019-03-04", "is_holiday": flag} for flag in "YN"]
    with pytest.raises(ValueError, match="dim_calendar has more than one row"):
        validated_calendar_dimension(make_df(spark, "calendar_days", days))


def test_derived_calendar_matches_source_calendar(spark, sample_dir):
    source_df = validated_calendar_dimension(
        read_table(spark, sample_dir, "calendar_days")
    ).dropna()
    derived_df = derive_calendar(source_df.select("a_date"))
    assert_same_rows(derived_df, source_df.select(*derived_df.columns))


def test_cli_lists_and_runs_jobs(awkward_dir, warehouse, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog.discover_jobs()
    )
    cli.main(
        [
            "run",
            "dim_elite",
            "--source-dir",
            awkward_dir,
            "--warehouse-dir",
            warehouse.folder,
        ]
    )
    assert_matches_sql(
        warehouse.read("dim_elite"), catalog.discover_jobs()["dim_elite"], awkward_dir
    )
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "top_categories",
                "--source-dir",
                awkward_dir,
                "--warehouse-dir",
                warehouse.folder,
            ]
        )


def test_readme_lists_every_job():
    readme = (PROJECT_ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name in (*catalog.discover_jobs(), *cli.STREAMS)
        if f"- `{name}`: " not in readme
    ] == []
