"""Tests for the physical plan properties that throughput depends on."""

import re

import pytest
from pyspark.sql.functions import lit, xxhash64

from scanlane.operators.codec import decode_messages, encode_messages
from scanlane.operators.outcomes import classify_deliveries
from scanlane.operators.records import compute_upserts
from scanlane.operators.skew import HOT_KEY_SETTING
from scanlane.operators.validation import split_valid, validate_requests
from scanlane.plans.flow import run_flow
from scanlane.plans.worker import run_worker
from scanlane.queries.catalog import all_queries
from scanlane.queries.dataset import load, get_input_path
from scanlane.schemas import MERGED_STORE
from scanlane.session import spread
from scanlane.sources import scratch
from scanlane.sources.tables import Table, conform_to_schema


@pytest.fixture
def plan(capsys, setting):
    setting("spark.sql.adaptive.enabled", False)
    setting("spark.sql.maxMetadataStringLength", 1_000)

    def capture_plan(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_publishing_parses_json_once_without_shuffle_or_python_udf(
    spark, awkward_dir, plan
):
    valid_df, _ = split_valid(
        validate_requests(load(spark, awkward_dir, "requests"), strict_dates=True)
    )
    plan_text = plan(encode_messages(valid_df, keep_event_id=True))
    assert plan_text.count("from_json(") == 1
    assert not re.search("Exchange|Python|Arrow", plan_text)


def test_codegen_methods_stay_under_jit_size_limit(spark, awkward_dir, plan):
    validated_df = validate_requests(
        load(spark, awkward_dir, "requests"), strict_dates=True
    )
    for df in (
        validated_df,
        *split_valid(validated_df),
        decode_messages(load(spark, awkward_dir, "messages")),
    ):
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))))
            < 8_000
        )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames that a job stages and those that it appends to tables."""
    staged = []
    appended = []
    original_write = scratch._write
    original_append = Table.append
    monkeypatch.setattr(
        scratch,
        "_write",
        lambda df, folder: staged.append(df) or original_write(df, folder),
    )
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df, **kwargs: appended.append(df)
        or original_append(table, df, **kwargs),
    )
    return staged, appended


def test_regular_delivery_is_shuffled_once_even_with_ledger(spark, awkward_dir, plan):
    deliveries, ledger = (
        load(spark, awkward_dir, table) for table in ("deliveries", "ledger")
    )
    shuffles = re.findall(
        "- Exchange .*", plan(classify_deliveries(deliveries, ledger=ledger))
    )
    shuffle_with_id, shuffle_without_id = shuffles
    assert (
        re.search(r"\(event_id#\d+, \d+\)", shuffle_with_id)
        and "message_id" in shuffle_without_id
    )


def test_payloads_are_staged_once_and_not_serialized_to_python(
    spark, awkward_dir, output, plan, written
):
    run_worker(
        spark, get_input_path(awkward_dir, "deliveries"), output, store=True, audit=True
    )
    staged, appended = written
    arrow_nodes = [
        line
        for df in staged + appended
        for line in re.findall("MapInArrow .*", plan(df))
    ]
    assert arrow_nodes and not re.search("data#|patient_id#", " ".join(arrow_nodes))
    assert sum("data" in df.columns for df in staged) == 1


def test_deduplication_does_not_shuffle_payloads(
    spark, awkward_dir, output, plan, monkeypatch
):
    plans, original_write = [], Table._write
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: plans.append(plan(df)) or original_write(table, df),
    )
    run_worker(spark, get_input_path(awkward_dir, "deliveries"), output, store=True)
    # The only shuffle, which groups rows by day before writing, is planned only when AQE is enabled.
    assert len(plans) == 2 and not re.search("- Exchange|Aggregate", "".join(plans))


def test_flow_without_caller_ids_skips_staging_and_deduplication(
    spark, awkward_dir, output, plan, written
):
    run_flow(spark, get_input_path(awkward_dir, "requests"), output)
    staged, appended = written
    assert not staged and len(appended) == 7
    assert not any(
        re.search("hashpartitioning|Arrow", plan(df)) for df in staged + appended
    )


def test_small_upsert_does_not_shuffle_unaffected_records(
    spark, awkward_dir, plan, setting
):
    stored_df = conform_to_schema(
        load(spark, awkward_dir, "imaging_records"), MERGED_STORE
    )
    plan_text = plan(compute_upserts(stored_df, scratch.stage(stored_df.limit(1))))
    pre_shuffle_plan = plan_text[: plan_text.index("imaging_records")].rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert (
        re.search("BroadcastHashJoin .*LeftSemi", pre_shuffle_plan)
        and "patient_id" not in pre_shuffle_plan
    )


def test_hot_device_without_dominant_modality_is_salted(
    spark, sample_dir, plan, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting(HOT_KEY_SETTING, 500)
    gateway_hash = spark.range(1).select(xxhash64(lit("GATEWAY-A"))).first()[0]
    mismatches = all_queries()["device_modality_mismatches"](spark, sample_dir)
    assert mismatches.filter("device_id = 'GATEWAY-A'").isEmpty()
    assert (
        re.search(
            r"SortMergeJoin \[device_id#\d+, _salt", plan_text := plan(mismatches)
        )
        and str(gateway_hash) in plan_text
    )


def test_spread_repartitions_only_inputs_too_small_to_use_all_cores(spark):
    small_df = spark.range(100_000, numPartitions=1)
    large_df = spark.range(10**12)
    assert spread(small_df).rdd.getNumPartitions() == min(
        3, spark.sparkContext.defaultParallelism
    )
    assert spread(large_df) is large_df


@pytest.mark.parametrize("name", ["trace_requests", "device_silences"])
def test_reports_prune_unused_payload_columns(spark, awkward_dir, plan, name):
    schemas = re.findall(
        "ReadSchema: (.*)", plan(all_queries()[name](spark, awkward_dir))
    )
    assert schemas and not re.search("body|data|patient_id", " ".join(schemas))


def test_thickness_profile_scans_store_once(spark, awkward_dir, plan):
    assert (
        plan(all_queries()["thickness_profile"](spark, awkward_dir)).count("FileScan")
        == 1
    )
