"""Physical plan properties that determine how the jobs perform on a large cluster."""

import re
from collections import Counter

from skyledger import schemas
from skyledger.jobs.loggers import distinct_outcomes
from skyledger.operators import (
    coverage,
    links,
    messages,
    pressure,
    quality,
    responses,
    rollups,
)
from skyledger.operators.joins import asof_join, prepare_for_skew_join
from skyledger.scratch import materialize
from skyledger.sources.feeds import read_feed, collect_valid_ranges

# The JVM interprets larger methods instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_table(network, table, schema):
    return read_feed(network.spark, f"{network.folder}/{table}.parquet", schema)


def test_ingestion_decodes_once_without_shuffle_or_python_udfs(sample):
    plan = get_executed_plan(
        messages.to_observations(
            scan_table(sample, "station_messages", schemas.MESSAGES_SCHEMA)
        )
    )
    assert not re.search("Exchange|Python", plan)
    assert plan.count("tryValidateUTF8String") == 1


def test_responses_are_parsed_once_without_shuffle(sample):
    validated_df = responses.validate_responses(
        scan_table(sample, "logger_responses", schemas.RESPONSES_SCHEMA)
    )
    plan = get_executed_plan(responses.to_record_rows(validated_df))
    assert not re.search("Exchange|Python", plan)
    assert plan.count("parseJson") == 1


def test_record_deduplication_shuffles_once(sample):
    plan = get_executed_plan(
        distinct_outcomes(
            scan_table(sample, "logger_responses", schemas.RESPONSES_SCHEMA)
        )
    )
    assert (plan.count("Exchange"), plan.count("parseJson")) == (1, 1)


def test_maintenance_report_scans_archive_once(sample, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr("skyledger.operators.medians.materialize", materialize_spy)
    plans.append(get_executed_plan(quality.maintenance_report(sample.archive())))
    assert "".join(plans).count("FileScan") == 1


def test_link_extraction_drops_html_before_single_shuffle_and_avoids_python_udfs(
    sample,
):
    plan = get_executed_plan(links.harvest_links(sample.pages()))
    after_shuffle, _ = plan.split("Exchange")
    assert "html" not in after_shuffle
    assert "Python" not in plan


def test_html_entity_table_is_not_inlined_in_plan_or_copied_into_rows(sample):
    plan = get_executed_plan(links.harvest_links(sample.pages()))
    assert "eacute" not in plan and "_entities" not in plan


def test_rollup_prunes_columns_and_partially_aggregates_before_single_shuffle(sample):
    _, before_shuffle = get_executed_plan(
        rollups.hourly_rollup(sample.archive())
    ).split("Exchange")
    assert "partial_avg" in before_shuffle
    assert "batt_v" not in before_shuffle


def test_asof_join_partitions_by_block_without_join_operator(sample):
    plan = get_executed_plan(pressure.pressure_tendency(sample.archive()))
    assert "Join" not in plan
    assert re.search(r"hashpartitioning\(station_id#\w+, _block", plan)


def test_both_levels_of_blocked_window_share_one_scan(sample):
    df = coverage.resample(sample.archive(), "temperature")
    df.collect()
    final_plan = get_executed_plan(df).split("Initial Plan")[0]
    assert final_plan.count("FileScan") == 1


def test_aqe_splits_skewed_join_with_prepared_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(200_000).selectExpr("id", "if(id < 1000, id, 0) AS key")
    joined_df = df.join(
        prepare_for_skew_join(df.groupBy("key").count()), "key"
    ).selectExpr("sum(id * count)")
    joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_wide_projections_stay_within_jit_method_size_limit(
    spark, sample, static_plans
):
    ranges = collect_valid_ranges(sample.sensor_fields())
    debug = spark._jvm.org.apache.spark.sql.execution.debug.package
    for df in (
        messages.to_observations(sample.messages()),
        quality.find_implausible_readings(sample.archive(), ranges),
        quality.nullify_implausible_readings(
            sample.archive(), ranges
        ).sortWithinPartitions("timestamp_utc"),
    ):
        stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
        method_sizes = [
            stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size())
        ]
        assert max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_asof_join_shuffles_once_and_scales_partitions_with_row_count(spark):
    session = spark.newSession()
    session.conf.set("spark.skyledger.maxSortRows", "1000")
    for count in (2000, 8000):
        df = session.range(count).selectExpr(
            "id",
            "1 AS key",
            "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-03-01') AS time",
        )
        time_kwargs = {"left_time": df.time, "right_time": "time", "tolerance_s": 60}
        joined_df = asof_join(
            df, df, ["key"], **time_kwargs, prefer=df.id, nearest=True
        )
        assert get_executed_plan(joined_df).count("Exchange") == 1
        rows = joined_df.selectExpr(
            "id", "match.id AS partner", "spark_partition_id()"
        ).collect()
        assert sorted(row[:2] for row in rows) == [(n, n) for n in range(count)]
        assert max(Counter(row[2] for row in rows).values()) <= 1000
