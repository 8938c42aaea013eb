"""End-to-end CLI tests, from landing directory ingestion to fare quotes."""

import pytest

from farelane import cli
from farelane.schemas import GREEN
from tests.builders import generate_priced_trips, write_parquet, write_trip_file


def test_end_to_end_from_ingestion_to_quotes(spark, tmp_path, capsys):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    model_path = tmp_path / "model.json"
    for year in (2023, 2024, 2025):
        write_trip_file(
            landing_dir,
            f"yellow_tripdata_{year}-01.parquet",
            generate_priced_trips(120, seed=year),
        )
    (landing_dir / "taxi_zone_lookup.csv").write_text(
        "id,borough,zone,area\n1,North,Quay,Core\n"
    )

    def run_command(command, *args):
        namespace_args = [
            "--raw-namespace",
            "cli_raw",
            "--analytics-namespace",
            "cli_analytics",
        ]
        output_dir = tmp_path / f"output of {command}"
        cli.main(
            [
                command,
                str(warehouse_dir),
                *map(str, args),
                *namespace_args,
                "--output",
                str(output_dir),
            ]
        )
        return spark.read.parquet(str(output_dir))

    assert (
        run_command("refresh", landing_dir)
        .filter("partition_year IS NULL")
        .first()
        .rows_written
        == 360
    )
    assert (
        run_command(
            "train",
            tmp_path / "cache",
            "--save-model",
            model_path,
            "--sgd-max-epochs",
            5,
        )
        .first()
        .r2
        > 0.9
    )
    assert (
        run_command("quote", model_path, "--years", "2024-2025")
        .filter("predicted_total > 0")
        .count()
        == 240
    )
    write_parquet(
        tmp_path / "feed" / "green" / "first.parquet",
        generate_priced_trips(5),
        GREEN.raw_schema,
    )
    stream_output_df = run_command(
        "stream",
        tmp_path / "feed",
        tmp_path / "live",
        "quotes",
        "--services",
        "green",
        "--model",
        model_path,
    )
    assert stream_output_df.count() == 5
    assert run_command("months", "--drop", "2025-01").count() == 2

    cli.main(
        [
            "price",
            *map(
                str,
                (
                    model_path,
                    landing_dir,
                    landing_dir / "taxi_zone_lookup.csv",
                    "--output",
                    tmp_path / "prices",
                ),
            ),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "prices"))
        .filter("predicted_total > 0")
        .count()
        == 360
    )

    cli.main(["plan", "raw_period_counts", str(warehouse_dir / "cli_raw")])
    assert capsys.readouterr().out.count("120|") == 6


def test_parses_and_validates_number_ranges():
    assert cli.numbers("1-3,7") == [1, 2, 3, 7]
    with pytest.raises(SystemExit):
        cli.main(["build", "somewhere", "--months", "9-2"])
