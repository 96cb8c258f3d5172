"""Test the physical plan properties that jobs need in order to scale."""

from __future__ import annotations

import re

import pytest

from leadlake import MESSAGES
from leadlake.analytics import entities
from leadlake.jobs import audits, customers, marketing
from leadlake.operators import skew
from leadlake.operators.merge import deduplicate_new_records
from leadlake.plans.ingest import landed_rows
from leadlake.quality.records import find_duplicate_keys
from leadlake.sources.archive import Archive
from tests.comparison import get_physical_plan, count_rows_by_value
from tests.made_up import create_deliveries_df, write_landing_csv

REPORTS = (
    audits.column_profile,
    audits.duplicate_key_audit,
    audits.orphan_references,
    customers.conversation_sessions,
    customers.first_response_time,
    customers.lead_profile,
    customers.messages_before_booking,
    marketing.campaign_funnel,
    marketing.daily_summary_attributed,
    marketing.revenue_attribution,
    marketing.rolling_cost_per_lead,
    marketing.top_campaigns_per_week,
)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, small_archive, job
):
    plan = get_physical_plan(job(spark, small_archive))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_load_uses_one_shuffle_with_map_side_deduplication(lake):
    write_landing_csv(lake, MESSAGES, "a.csv")
    plan = get_physical_plan(landed_rows(lake, MESSAGES))
    assert count_shuffles(plan) == 1
    assert re.search("WindowGroupLimit.*Partial", plan.partition("Exchange")[2])


def test_sessionization_without_skew_uses_one_shuffle(spark, small_archive):
    assert (
        count_shuffles(
            get_physical_plan(customers.conversation_sessions(spark, small_archive))
        )
        == 1
    )


def test_duplicate_key_audit_without_skew_uses_one_shuffle_per_feed(
    spark, small_archive
):
    assert (
        count_shuffles(
            get_physical_plan(audits.duplicate_key_audit(spark, small_archive))
        )
        == 4
    )


def test_partition_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "TASK_INPUT_BYTES", 4 << 10)

    def get_max_partition_size(num_rows: int) -> int:
        path = str(tmp_path / str(num_rows))
        spark.range(num_rows, numPartitions=1).write.parquet(path)
        partitioned_df = skew.apply_per_key(
            spark.read.parquet(path), "id", [], lambda df, _: df
        )
        return max(
            count_rows_by_value(
                partitioned_df.selectExpr("spark_partition_id() AS task")
            ).values()
        )

    assert get_max_partition_size(50_000) < 1.5 * get_max_partition_size(10_000)


def test_duplicate_key_audit_filters_out_unique_keys_before_aggregation(spark):
    plan = get_physical_plan(
        find_duplicate_keys(
            create_deliveries_df(spark, MESSAGES, [("m", "L1")]), MESSAGES
        )
    )
    assert re.search(r"Filter .* > 1", plan.rpartition("Aggregate")[2])


def test_messages_before_booking_uses_no_join(spark, small_archive):
    plan = get_physical_plan(customers.messages_before_booking(spark, small_archive))
    assert "Join" not in plan and count_shuffles(plan) == 3


def test_large_load_finds_new_keys_in_one_shuffle(
    spark, small_archive, nothing_is_small
):
    messages_df = Archive(spark, small_archive).messages
    plan = get_physical_plan(
        deduplicate_new_records(messages_df, messages_df, MESSAGES.key)
    )
    assert "Join" not in plan and count_shuffles(plan) == 1
    assert re.search("WindowGroupLimit.*Partial", plan.partition("Exchange")[2])


def test_scan_prunes_unused_columns(spark, small_archive):
    plan = get_physical_plan(
        entities.get_lead_ids(Archive(spark, small_archive).messages)
    )
    assert "ReadSchema: struct<lead_id:string>" in plan
