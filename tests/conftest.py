import os
import tempfile

import pytest

from crmscope.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="crmscope-test-")
    s = build_session("local[4]", "crmscope-tests", 8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
        "spark.crmscope.output.dir": os.path.join(scratch, "out"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "wh"),
        "spark.driver.memory": "4g",
    })
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
