import pytest

from galewatch.cli import get_commands, main
from galewatch.functions.rules import RuleThresholds
from galewatch.plans.labels import rule_hit_counts
from galewatch.storage.model_store import ModelStore
from tests.comparing import assert_same_rows
from tests.making import format_slot_time


def test_every_command_has_help(capsys):
    for arguments in ([], *([name] for name in get_commands())):
        with pytest.raises(SystemExit, match="0"):
            main([*arguments, "--help"])
    assert "--training-epochs" in capsys.readouterr().out


def test_passes_options_to_job(spark, data_dir, output):
    main(
        ["rule_hit_counts", data_dir, "--limits-deviation", "-100", "--result", output]
    )
    assert_same_rows(
        spark.read.parquet(output),
        rule_hit_counts(spark, data_dir, RuleThresholds(deviation=-100)),
    )


def test_end_to_end_from_csv_to_scored_requests(
    spark, data_dir, tmp_path, output, capsys
):
    # Synthetic export for a single turbine.
    lines = ["Date/Time,Active Power (kW),Wind Speed m/s,Theoretical_Power_Curve KWh"]
    lines += [
        f"{format_slot_time(slot)},{slot * 37 % 2000},{slot % 9},900"
        for slot in range(120)
    ]
    export_path = tmp_path / "export.csv"
    store_path = f"{output}/models"
    export_path.write_text("\n".join(lines))

    path_options = [
        "--output",
        output,
        "--header-aliases",
        f"{data_dir}/header_aliases.parquet",
    ]
    main(
        [
            "run_batch",
            str(export_path),
            *path_options,
            "--forest-n-trees",
            "7",
            "--training-epochs",
            "1",
        ]
    )
    assert {"IF_evaluation", "LSTM_AE_evaluation"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )
    main(["promote_model", store_path, "forest", "1"])
    assert len(ModelStore(spark, store_path).registry().load_forest().trees) == 7
    main(["score_requests", data_dir, "--model-store", store_path, "--output", output])
    assert not spark.read.parquet(f"{output}/responses").isEmpty()
