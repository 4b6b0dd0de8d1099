"""Fixtures. TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
import re
from pathlib import Path

import pytest

from footfall.folders import OwnFolder
from footfall.session import build_session
from tests.awkward_data import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "footfall tests",
        {
            "spark.master": "local[*]",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "10",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(temp_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["tiny_dir", "awkward_dir"])
def data_dir(request) -> str:
    """Run the test against both the regular and the edge-case dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def shuffled_rows(spark, monkeypatch, capsys):
    """Record the shuffle stage row counts for every intermediate table the test writes."""
    row_counts, original_save = [], OwnFolder.save

    def save_with_shuffle_stats(folder, df):
        df.collect()
        df.explain("formatted")
        stage_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+)", capsys.readouterr().out
        )
        row_counts.extend(map(float, stage_counts))
        return original_save(folder, df)

    monkeypatch.setattr(OwnFolder, "save", save_with_shuffle_stats)
    return row_counts
