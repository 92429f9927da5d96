import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from biomecast.session import build_session

    # Tests run in local mode, so a local checkpoint folder is right here.
    ckpt = tempfile.mkdtemp(prefix="biomecast-test-")
    yield build_session(master="local[4]", shuffle_partitions=8, extra={"spark.checkpoint.dir": ckpt})


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="biomecast-out-")
