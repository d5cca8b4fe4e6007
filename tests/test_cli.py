"""End-to-end tests for the CLI."""

from __future__ import annotations

import pytest

from clickstrata.cli import main
from clickstrata.jobs import all_jobs
from clickstrata.medallion.chain import Medallion
from tests.support import (
    change,
    make_event_line,
    write_landing_file,
    collect_sorted_tuples,
    user,
    write_data,
)


def test_pipeline_backup_rollback_and_recovery_end_to_end(
    warehouse, landing, tmp_path, capsys
):
    root = warehouse.root
    pipeline = Medallion(warehouse)

    def count_events_by_layer() -> tuple[int, ...]:
        gold_event_count = (
            pipeline.user_days.metrics().groupBy().sum("total_events").first()[0]
        )
        return (
            pipeline.bronze.read().count(),
            pipeline.silver.read().count(),
            gold_event_count,
        )

    def write_landing_batch(batch_id: int, invalid_count: int) -> None:
        valid_lines = [
            make_event_line(f"{batch_id}-{index}", user_id=f"USR_{index % 1000}")
            for index in range(2000)
        ]
        write_landing_file(
            landing / f"batch_{batch_id}.json" / "part-0.json",
            *valid_lines,
            *[make_event_line("bad", quantity="-5")] * invalid_count,
        )

    data_dir = write_data(
        tmp_path / "data", dim_users=[user(f"USR_{index}") for index in range(1000)]
    )
    main(["users", root, f"{data_dir}/dim_users.parquet"])
    for batch_id in range(5):
        write_landing_batch(batch_id, invalid_count=2 * (batch_id % 2))
    main(["chain", root, str(landing)])
    assert count_events_by_layer() == (10_004, 10_000, 10_000)
    write_landing_batch(5, invalid_count=1)
    main(["ingest", root, str(landing)])
    assert count_events_by_layer() == (12_005, 10_000, 10_000)
    main(["chain", root, str(landing)])
    assert count_events_by_layer() == (12_005, 12_000, 12_000)

    main(["backup", root, "run"])
    main(["rollback", root, "silver.silver_events", "--version", "0"])
    assert pipeline.silver.read().count() == 12_000
    main(["rollback", root, "silver.silver_events", "--version", "0", "--approve"])
    assert pipeline.silver.read().count() == 10_000
    main(["backup", root, "restore", "--only", "silver_events"])
    assert pipeline.silver.read().count() == 12_000
    main(["recover", root])
    main(["run", "silver_quarantine", root, "--warehouse", root])
    main(["replay", root])
    main(["compact", root, "silver.silver_events", "--min-runs", "2"])
    assert count_events_by_layer() == (12_005, 12_000, 12_000)

    capsys.readouterr()
    main(["history", root, "silver.silver_events"])
    main(["sql", root, "SELECT email FROM bronze_dim_users WHERE user_id = 'USR_7'"])
    main(
        [
            "sql",
            root,
            "SELECT user_id FROM silver.silver_clickstream;",
            "--measure",
            "all_users",
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("RESTORE") == 3 and "OPTIMIZE" in stdout
    assert "an***@shop.example" in stdout and "|all_users|12000 " in stdout


def test_job_accepts_cli_parameters(spark, tmp_path):
    data_dir = write_data(
        tmp_path / "data", dim_users=[user()], user_changes=[change("delete", 3)]
    )
    command = ["run", "users_time_travel", data_dir]
    output_path = str(tmp_path / "result")
    main(
        [
            *command,
            "--set",
            "version=2",
            "--set",
            "time=2025-02-01",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "target_kind", "user_id"
    ) == [("version", "u")]
    with pytest.raises(SystemExit, match="no parameter"):
        main([*command, "--set", "colour=blue"])


def test_every_job_is_listed(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
