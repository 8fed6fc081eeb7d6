"""Physical-plan properties: pushdown, pruning, broadcast lookups and no Python row UDFs."""

import pytest

from parcelframe.plans import assembly, property_prep, property_profile, shoppers
from parcelframe.operators import quantiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_entities_push_filters_and_broadcast_lookups(spark, sf_dir):
    plan = _plan(assembly.build_entities(spark, sf_dir))
    assert "IsNotNull(latitude)" in plan and "IsNotNull(longitude)" in plan
    assert plan.count("BroadcastHashJoin") >= 7
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sales_are_aggregated_before_the_join(spark, sf_dir):
    plan = _plan(assembly.assemble_transactions_table(spark, sf_dir))
    assert "HashAggregate" in plan
    assert "partial_max" in plan


def test_text_selection_reads_only_its_columns(spark, sf_dir):
    plan = property_prep.select_text_columns(spark, sf_dir)._jdf.queryExecution() \
        .sparkPlan().toString()
    assert "latitude" not in plan and "taxvaluedollarcnt" not in plan


@pytest.mark.parametrize("job", [property_profile.describe_by_group, property_profile.sort_rows,
                                 property_profile.value_counts, shoppers.density_by_group,
                                 property_prep.split_exact])
def test_profiles_stay_in_the_jvm(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_quantile_ranks_have_no_global_single_partition_sort(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/estimate_errors.parquet")
    plan = _plan(quantiles.exact_quantiles(df, "logerror", [0.5], ["parcelid"]))
    assert "SinglePartition" not in plan
    assert "Window" in plan
