import os
from pathlib import Path

import pytest

from kerbside.session import build_session
from kerbside.sources.lake import Lake
from tests.awkward import generate_edge_case_tables, write_export

# Without Hadoop's native library, every file write spawns a subprocess.
JAVA_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        # Skip checksum files, since the tests write thousands of tiny files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # The test state stores are tiny, so don't preallocate disk space for them.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with DST and a half-hour offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("kerbside-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session", params=["export", "awkward_export"])
def any_export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
