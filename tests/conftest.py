import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from tickloom.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a half-hour offset and DST; results must not depend on the time zone."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # Thousands of small queries generate more code than the default JVM code cache can hold.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    """Return a directory of input tables: the standard dataset, or edge cases with nulls, ties and duplicates."""
    if request.param == "awkward":
        return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    return str(data_root / request.param)
