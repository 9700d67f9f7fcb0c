import os
from pathlib import Path

import pytest

from skyledger.limits import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from skyledger.session import build_session
from skyledger.sources.feeds import Network
from tests import networks


@pytest.fixture(scope="session")
def spark():
    """Create a small local session in a time zone with DST, to expose any reliance on UTC."""
    conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("skyledger tests", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def static_plans(spark):
    """Disable adaptive query execution for tests that inspect plans and partitions."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def as_if_huge(spark):
    """Yield a function that lowers size limits so small tables take the large-table code paths."""
    conf_keys = (
        MAX_TASK_ROWS,
        MAX_BROADCAST_BYTES,
        "spark.sql.autoBroadcastJoinThreshold",
    )

    def lower_limits(task_rows=5):
        for key, value in zip(conf_keys, (task_rows, 0, -1)):
            spark.conf.set(key, value)

    yield lower_limits
    for key in conf_keys:
        spark.conf.unset(key)


@pytest.fixture
def stages(spark):
    """Return a function that lists the metrics of the stages run since its previous call."""
    jvm_context = spark.sparkContext._jsc.sc()
    seen_stage_ids = set()

    def get_new_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        all_stages = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        all_stages = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
            all_stages
        )
        new_stages = [
            stage for stage in all_stages if stage.stageId() not in seen_stage_ids
        ]
        seen_stage_ids.update(stage.stageId() for stage in new_stages)
        return new_stages

    return get_new_stages


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: spark.createDataFrame(
        networks.to_arrow_table(rows, schema), schema
    )


@pytest.fixture(scope="session")
def sample(spark) -> Network:
    return Network(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.001")


@pytest.fixture(scope="session")
def larger_sample(spark) -> Network:
    return Network(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Network:
    return Network(
        spark,
        networks.write(
            tmp_path_factory.mktemp("awkward"), networks.generate_edge_case_network()
        ),
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Network:
    return Network(spark, networks.write(tmp_path_factory.mktemp("empty"), {}))
