import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

DATA = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    from valuecast.session import get_session
    extra = {}
    if not os.environ.get("SPARK_CHECKPOINT_DIR"):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="run-",
                                                         dir="/tmp")
    s = get_session("local[4]", "valuecast-tests", shuffle_partitions=8,
                    extra=extra)
    s.sparkContext.setLogLevel("ERROR")
    yield s
