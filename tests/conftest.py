import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from wardstats.session import build_session
    session = build_session("local[4]", 4, app_name="wardstats-tests",
                            extra={"spark.sql.session.timeZone": "UTC",
                                   "spark.sql.warehouse.dir":
                                       str(tmp_path_factory.mktemp("warehouse"))})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
