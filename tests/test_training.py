"""End-to-end tests for the training job and its CLI."""

import json
import shutil
from dataclasses import replace

import pytest

from reelrank import cli
from reelrank.settings import PRESETS, FactorParams, Settings, TreeParams
from reelrank.sources.scratch import checkpoint
from reelrank.sources.tables import read_table

QUICK_TRAINING_SETTINGS = Settings(
    rating_grid=(FactorParams(4, 0.05, sweeps=2),),
    retrieval_grid=(FactorParams(4, 0.05, alpha=10.0, sweeps=2),),
    ranker_grid=(TreeParams(trees=6, max_depth=2),),
)


def test_train_fails_fast_on_missing_input_or_database_config(spark, tmp_path, capsys):
    args = [
        "train",
        "--ratings",
        str(tmp_path / "gone.csv"),
        "--movies",
        "x",
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(args, spark) == 1 and "gone.csv" in capsys.readouterr().err
    assert (
        cli.main([*args, "--export"], spark) == 1
        and "incomplete database" in capsys.readouterr().err
    )
    assert not (tmp_path / "out").exists()


def test_jobs_command_prints_one_line_per_job(capsys):
    assert cli.main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.jobs())


def test_presets_have_increasing_hyperparameter_grid_sizes():
    grid_sizes = {
        name: (len(s.rating_grid), len(s.retrieval_grid), len(s.ranker_grid))
        for name, s in PRESETS.items()
    }
    assert grid_sizes == {
        "fast": (1, 1, 1),
        "balanced": (4, 4, 2),
        "full": (40, 36, 16),
    }
