import os

import pytest

from tests.hostile import write_adversarial_snapshot
from tests.support import HEADER, write_snapshot
from tillhouse import Lake, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "300",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    return inbox_dir


@pytest.fixture
def deliver(inbox):
    """Provide a function that writes a CSV file with the standard header to the inbox and returns its path."""

    def write_csv(name, lines):
        (inbox / name).write_text("\n".join([HEADER, *lines]) + "\n")
        return str(inbox / name)

    return write_csv


@pytest.fixture(scope="session")
def small_snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_snapshot(tmp_path_factory):
    return write_adversarial_snapshot(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"))
