import pytest

from cartlens.session import build_session

pytest.register_assert_rewrite(
    "tests.support", "tests.expectations", "tests.stored_outputs"
)

# Lower the thresholds so that small test datasets exercise the code paths meant for large inputs.
TINY_LIMITS = {
    "cartlens.models.encoded_components.MAX_LOCAL_FEATURES": 0,
    "cartlens.models.sarima.forecasting.STRETCH_STEPS": 16,
    "cartlens.models.sarima.segments.MAX_WHOLE_POINTS": 100,
    "cartlens.models.sarima.segments.SEGMENT_POINTS": 36,
    "cartlens.models.tasks.FAN_IN": 3,
    "cartlens.operators.joins.MAX_BROADCAST_BYTES": 0,
    "cartlens.operators.ordering.BLOCK_BITS": 3,
    "cartlens.operators.ordering.BLOCK_SECONDS": 1800,
    "cartlens.operators.selection.BUCKET_BITS": 4,
    "cartlens.operators.selection.MAX_RANKED_ROWS": 4,
    "cartlens.sources.store.PARTS_PER_MERGE": 2,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a half-hour UTC offset and an April DST transition to catch time zone dependencies."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests inspect the checkpoint directory, so disable automatic cleanup.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "false",
        # The suite runs thousands of jobs that are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="class")
def tiny_limits():
    with pytest.MonkeyPatch.context() as monkeypatch:
        for name, value in TINY_LIMITS.items():
            monkeypatch.setattr(name, value)
        yield
