import os

import pytest

from telltale.plans import limits
from telltale.session import get_local_session
from tests.helpers import settings

# Thresholds low enough that small test inputs trigger the execution plans for very large datasets.
LARGE_DATA_LIMITS = {
    limits.LOCAL_ROWS: 3,
    limits.BROADCAST_ROWS: 0,
    limits.PANEL_SETS: 4,
    limits.BLOCK_SET_BYTES: 150,
    limits.TASK_OCCURRENCES: 0,
    limits.TABLE_BITS: 3,
    limits.FEW_CELLS: 2,
    limits.SMALL_CELL_BASKETS: 3,
    limits.PIECE_FEATURES: 3,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark():
    session = get_local_session(cores=4, memory="4g", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["small-data plans", "large-data plans"])
def either_plan(request, spark):
    """Run a test with the default limits, then with limits that force persistence, shuffles and batching."""
    with settings(
        spark, LARGE_DATA_LIMITS if request.param == "large-data plans" else {}
    ):
        yield
