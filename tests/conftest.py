from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.made_up import generate_edge_case_tables, write_tables
from weektwo.session import LOCAL_JVM_OPTIONS, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    jvm_options = f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1"
    config = {
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.system.home={tmp_dir}",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Use a time zone with a DST gap on 2024-03-10 to expose time-zone-dependent code.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    return create_local_session(8, config)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def larger_dir(sample_dir: str) -> str:
    """Return the path to a dataset large enough for model accuracy bounds to hold."""
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
