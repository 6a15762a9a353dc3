"""Tests for the CLI, using synthetic export files."""

import os
import shutil
import subprocess
import sys
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import ratemart
from ratemart.feeds import DAMAGE, VOLUME
from ratemart.plans.incremental import read_mart
from tests.export_builders import (
    csv_bytes,
    damage_record,
    decode,
    drop,
    volume_record,
    xlsx_bytes,
)
from tests.helpers import parse_date, to_tuples

DATES = ["2024-03-01", "2024-03-02"]


@pytest.fixture
def folder(tmp_path):
    files = {
        "破损.xlsx": xlsx_bytes(DAMAGE.headers, *map(damage_record, DATES)),
        "下车.csv": csv_bytes(VOLUME.headers, *map(volume_record, DATES)),
    }
    return drop(tmp_path / "drop", files)


@pytest.fixture
def process(tmp_path):
    """Return a function that runs a CLI command in a subprocess with the C locale, as cron would."""

    def run_cli(*args):
        common_args = [
            "--warehouse",
            "damage",
            "--conf",
            f"spark.checkpoint.dir={tmp_path / 'shared'}",
        ]
        env = {
            **os.environ,
            "LC_ALL": "C",
            "PYTHONPATH": str(Path(ratemart.__file__).parents[1]),
        }
        command = [sys.executable, "-m", "ratemart", *args, *common_args]
        return subprocess.run(
            command, cwd=tmp_path, env=env, capture_output=True, text=True, check=True
        ).stdout

    return run_cli


def test_tables_persist_and_checkpoints_are_removed_after_exit(
    process, folder, tmp_path
):
    process("refresh", folder, "--start", DATES[0], "--end", DATES[1])
    assert "|center_report|1|2|2000|" in process("status").replace(" ", "")
    assert not list((tmp_path / "shared").glob("ratemart-*"))


def test_watch_handles_chinese_filenames_in_c_locale(process, folder, tmp_path):
    process("watch", folder, "--checkpoint", "progress")
    assert pq.read_table(
        tmp_path / "spark-warehouse/damage.db/raw_damage"
    ).num_rows == len(DATES)
