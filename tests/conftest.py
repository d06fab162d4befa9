import os

import pytest

from tenorline.operators import influence, joins
from tenorline.runtime import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that whole jobs run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tenorline-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            # Lets the suite's many streaming queries share compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Force small inputs through the large-input code paths: disable broadcasts and salt hot keys."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 3)
    monkeypatch.setattr(influence, "_MIN_LINKS_PER_TASK", 1)
