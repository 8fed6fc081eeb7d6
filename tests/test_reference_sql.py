"""Each job with reference SQL must return the same rows as DuckDB over the same tables."""

import pytest
from conftest import assert_same_rows, duck, spark_rows

from parcelframe.plans import assembly, property_prep, property_profile, shoppers, specimens

CASES = [
    (assembly.latest_transaction_table, assembly.LATEST_TRANSACTION_SQL),
    (assembly.assemble_transactions_table, assembly.ASSEMBLE_TRANSACTIONS_SQL),
    (property_prep.filter_single_unit_homes, property_prep.FILTER_SINGLE_UNIT_HOMES_SQL),
    (property_prep.recode_county, property_prep.RECODE_COUNTY_SQL),
    (property_prep.derive_home_age, property_prep.DERIVE_HOME_AGE_SQL),
    (property_prep.cast_integers, property_prep.CAST_INTEGERS_SQL),
    (property_prep.select_text_columns, property_prep.SELECT_TEXT_COLUMNS_SQL),
    (property_prep.drop_incomplete_rows, property_prep.DROP_INCOMPLETE_ROWS_SQL),
    (property_prep.quantile_bins, property_prep.QUANTILE_BINS_SQL),
    (property_profile.column_quantiles, property_profile.COLUMN_QUANTILES_SQL),
    (property_profile.describe_by_group, property_profile.DESCRIBE_BY_GROUP_SQL),
    (property_profile.value_counts, property_profile.VALUE_COUNTS_SQL),
    (property_profile.distinct_values, property_profile.DISTINCT_VALUES_SQL),
    (property_profile.crosstab, property_profile.CROSSTAB_SQL),
    (property_profile.sort_rows, property_profile.SORT_ROWS_SQL),
    (property_profile.head_rows, property_profile.HEAD_ROWS_SQL),
    (property_profile.histogram, property_profile.HISTOGRAM_SQL),
    (property_profile.box_summary, property_profile.BOX_SUMMARY_SQL),
    (property_profile.rate_by_class, property_profile.RATE_BY_CLASS_SQL),
    (property_profile.error_by_sale_month, property_profile.ERROR_BY_SALE_MONTH_SQL),
    (shoppers.iqr_bounds, shoppers.IQR_BOUNDS_SQL),
    (shoppers.iqr_filter_upper, shoppers.IQR_FILTER_UPPER_SQL),
    (shoppers.frequency_table, shoppers.FREQUENCY_TABLE_SQL),
    (shoppers.group_means, shoppers.GROUP_MEANS_SQL),
    (shoppers.chi_square_cells, shoppers.CHI_SQUARE_CELLS_SQL),
    (shoppers.scatter_bins, shoppers.SCATTER_BINS_SQL),
    (specimens.unpivot_measures, specimens.UNPIVOT_MEASURES_SQL),
    (specimens.standardize, specimens.STANDARDIZE_SQL),
    (specimens.correlation_matrix, specimens.CORRELATION_MATRIX_SQL),
    (specimens.pairwise_regression, specimens.PAIRWISE_REGRESSION_SQL),
    (specimens.kmeans_assign, specimens.KMEANS_ASSIGN_SQL),
    (specimens.kmeans_inertia, specimens.KMEANS_INERTIA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    expected = duck(sql, base)
    actual = spark_rows(job(spark, base))
    assert_same_rows(actual, expected, rel=1e-9, abs_=1e-9)
