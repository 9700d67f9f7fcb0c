"""Tests for the command-line interface."""

import pytest

from skyledger.cli import main
from skyledger.plans.catalog import discover_queries
from skyledger.sources.table import Table
from tests.comparison import assert_matches_sql


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(discover_queries())


def test_query_writes_parquet_output(spark, sample, tmp_path):
    main(
        f"query wind_rose --tables {sample.folder} --output {tmp_path}/out".split(),
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), "wind_rose", sample.folder
    )


@pytest.mark.parametrize(
    "command", ["ingest-messages --load monday", "ingest-table-stream --once"]
)
def test_ingestion_is_idempotent(spark, sample, tmp_path, command):
    sample.messages().write.parquet(f"{tmp_path}/inbox")
    path_args = f"--messages {tmp_path}/inbox --target {tmp_path}/good --quarantine {tmp_path}/bad"
    path_args += f" --sensor-fields {sample.folder}/sensor_fields.parquet"
    if "stream" in command:
        path_args += f" --checkpoint {tmp_path}/progress"
    for _ in range(2):
        main(f"{command} {path_args}".split(), spark)
    stored_df = Table(spark, f"{tmp_path}/good").read().drop("utc_date")
    assert_matches_sql(stored_df, "ingest_observations", sample.folder)


def test_error_lists_missing_options(capsys):
    with pytest.raises(SystemExit):
        main(["harvest-images", "--pages", "somewhere"])
    assert "--replies, --store, --reports" in capsys.readouterr().err
