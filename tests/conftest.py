import os

import pytest

from flagfall.operators import lookup, ordering, tally
from flagfall.runtime.session import build_session
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_data_dir(
        tmp_path_factory.mktemp("awkward"), **samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory):
    return samples.write_data_dir(
        tmp_path_factory.mktemp("uniform"), **samples.make_zero_variance_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_KEY_AND_TASK", 20)
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 7)
    monkeypatch.setattr(ordering, "INDEX_BLOCK_BITS", 3)
    monkeypatch.setattr(tally, "ROWS_FOR_ONE_TASK", 0)


@pytest.fixture(params=["small_scale", "large_scale"])
def either_scale(request):
    if request.param == "large_scale":
        request.getfixturevalue("large_scale")
