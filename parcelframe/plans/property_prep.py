"""Property-record preparation jobs: filters, recodes, casts, fills, sparse drops, outlier
removal, quartile labels, splits and the full cleaning recipe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.missing import missing_flag, present_double
from parcelframe.operators import encode, missing, outliers, split
from parcelframe.operators.assemble import assemble_entities
from parcelframe.operators.columns import drop_columns, select_by_type
from parcelframe.operators.funnel import count_steps
from parcelframe.operators.scale import fit_standard
from parcelframe.session import materialize
from parcelframe.sources.tables import read_lookups, read_table

# Land-use codes of single-unit homes kept by the cleaning recipe.
SINGLE_USE_CODES = [261, 262, 263, 264, 266, 268, 273, 276, 279]
# County codes recoded to 0 and 1; every other value, missing included, becomes 2.
COUNTY_CODES = {6037: 0, 6059: 1}
# Whole-number measures stored as doubles and converted to 64-bit integers.
INTEGER_MEASURES = ["fips", "buildingqualitytypeid", "bedroomcnt", "roomcnt", "yearbuilt",
                    "assessmentyear", "regionidcounty", "regionidzip", "unitcnt"]
# Fixed fill values for the cleaning recipe.
FILL_CONSTANTS = {"unitcnt": 1.0, "lotsizesquarefeet": 7314.0, "buildingqualitytypeid": 6.0,
                  "propertyzoningdesc": "None"}
# Core measures that must all be present.
CORE_MEASURES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "fips", "latitude",
                 "longitude", "lotsizesquarefeet", "yearbuilt", "taxvaluedollarcnt"]
# Measures cleaned of outliers, in order, by refitted two-sided fences.
OUTLIER_MEASURES = ["bedroomcnt", "bathroomcnt", "calculatedfinishedsquarefeet",
                    "taxvaluedollarcnt"]
# The sixteen measures standardized with train statistics.
STANDARDIZED_MEASURES = [
    "bathroomcnt", "calculatedfinishedsquarefeet", "latitude", "longitude", "lotsizesquarefeet",
    "rawcensustractandblock", "regionidcity", "roomcnt", "bedroomcnt", "home_age", "yearbuilt",
    "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "assessmentyear", "landtaxvaluedollarcnt",
    "taxamount",
]
# Columns removed by the cleaning recipe (when still present after the sparse drop).
CLEANING_DROPS = ["id", "calculatedbathnbr", "finishedsquarefeet12", "fullbathcnt",
                  "heatingorsystemtypeid", "propertycountylandusecode", "propertylandusetypeid",
                  "propertyzoningdesc", "censustractandblock", "propertylandusedesc"]
# Columns that the recipe fills or removes, so that gaps in them drop no row.
MAY_BE_MISSING = [*CLEANING_DROPS, "unitcnt", "heatingorsystemdesc", "lotsizesquarefeet", "buildingqualitytypeid"]
# Columns that no later analysis reads.
UNUSED_COLUMNS = ["id", "calculatedbathnbr", "finishedsquarefeet12", "fullbathcnt", "heatingorsystemtypeid",
                  "propertycountylandusecode", "propertylandusetypeid", "propertyzoningdesc", "censustractandblock"]
HOME_VALUE_CAP = 5_000_000
AS_OF_YEAR = 2021


def _props(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "property_records")


def single_unit_homes(df: DataFrame) -> DataFrame:
    """Single-use land types with bedrooms, bathrooms, > 350 sq ft and at most one unit.

    Missing bedroom, bathroom or area values fail their test; a missing unit count passes.
    """
    return df.where(_is_single_use() & _is_livable(df))


def _is_single_use() -> Column:
    return F.col("propertylandusetypeid").isin(SINGLE_USE_CODES)


def _is_livable(df: DataFrame) -> Column:
    units = present_double(df, "unitcnt")
    return ((present_double(df, "bedroomcnt") > 0)
            & (present_double(df, "bathroomcnt") > 0)
            & (present_double(df, "calculatedfinishedsquarefeet") > 350)
            & (units.isNull() | (units <= 1)))


def filter_single_unit_homes(spark: SparkSession, base_dir: str) -> DataFrame:
    return single_unit_homes(_props(spark, base_dir))


def recode_county(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _props(spark, base_dir)
    return df.select("parcelid", "id", "fips",
                     encode.recode_values(present_double(df, "fips"), COUNTY_CODES, 2)
                     .cast("int").alias("county"))


def derive_home_age(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _props(spark, base_dir)
    return df.select("parcelid", "id", "yearbuilt",
                     encode.derive_age(df, "yearbuilt", AS_OF_YEAR).alias("home_age"))


def cast_integers(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _props(spark, base_dir).select("parcelid", "id", *INTEGER_MEASURES)
    return encode.cast_integers(df, INTEGER_MEASURES)


def select_text_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_by_type(_props(spark, base_dir), "string", keep=["parcelid", "id"])


def fill_constants(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.fill_constants(_props(spark, base_dir), FILL_CONSTANTS)


def fill_median(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _props(spark, base_dir)
    return missing.fill_median(df, ["lotsizesquarefeet", "buildingqualitytypeid"]).select(
        *df.columns)


def drop_incomplete_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.drop_incomplete_rows(_props(spark, base_dir), CORE_MEASURES)


def _kept_listing(kept: DataFrame) -> DataFrame:
    names = [c for c in kept.columns]
    return kept.select("parcelid", "id", F.array(*[F.lit(c) for c in names])
                       .alias("kept_columns"))


def drop_sparse_allowed(spark: SparkSession, base_dir: str) -> DataFrame:
    return _kept_listing(missing.drop_sparse_allowed(_props(spark, base_dir), 0.5, 0.7))


def drop_sparse_required(spark: SparkSession, base_dir: str) -> DataFrame:
    return _kept_listing(missing.drop_sparse_required(_props(spark, base_dir), 0.5, 0.7))


def iqr_filter_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.filter_iqr_columns(_props(spark, base_dir), OUTLIER_MEASURES, 1.5)


def quantile_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    est = read_table(spark, base_dir, "estimate_errors").select("id", "logerror")
    return encode.quantile_bins(est, "logerror", "zerror_qrtls", q=4)


def split_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    est = read_table(spark, base_dir, "estimate_errors").select("id")
    return split.exact_split(est, key=["id"], seed=3210)


def split_seeded(spark: SparkSession, base_dir: str) -> DataFrame:
    est = read_table(spark, base_dir, "estimate_errors").select("id")
    return split.seeded_split(est, key=["id"], seed=123)


def clean_entity_table(entities: DataFrame) -> DataFrame:
    """The property cleaning recipe applied to assembled entities (see ``clean_entities``)."""
    # Two passes follow, one to find the sparse columns; the joins behind the rows run once.
    df = materialize(single_unit_homes(entities), "homes")
    df = missing.drop_sparse_allowed(df, 0.5, 0.7, keys=["parcelid"])
    df = df.withColumn("county", encode.recode_values(present_double(df, "fips"), COUNTY_CODES, 2)
                       .cast("int"))
    df = df.drop(*[c for c in CLEANING_DROPS if c in df.columns])
    fills = {"unitcnt": 1.0, "heatingorsystemdesc": "None", "lotsizesquarefeet": 7314.0,
             "buildingqualitytypeid": 6.0}
    df = missing.fill_constants(df, {c: v for c, v in fills.items() if c in df.columns})
    df = df.where(present_double(df, "taxvaluedollarcnt") < HOME_VALUE_CAP)
    df = missing.drop_incomplete_rows(df)
    df = df.withColumn("home_age", F.lit(float(AS_OF_YEAR)) - F.col("yearbuilt"))
    casts = [c for c in ["fips", "buildingqualitytypeid", "bedroomcnt", "roomcnt", "home_age",
                         "yearbuilt", "assessmentyear", "regionidcounty", "regionidzip",
                         "unitcnt"] if c in df.columns]
    df = encode.cast_integers(df, casts)
    df = df.withColumnsRenamed({"bathroomcnt": "bathrooms", "bedroomcnt": "bedrooms",
                                "taxvaluedollarcnt": "home_value"})
    df = materialize(df)
    return encode.quantile_bins(df, "zestimateerror", "zerror_qrtls", q=4)


def clean_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assemble 2017-sold entities, then filter, drop sparse columns and rows, recode the
    county, fill, cap the value, drop incomplete rows, derive the age, cast, rename and label
    the error quartile."""
    entities = assemble_entities(
        _props(spark, base_dir), read_table(spark, base_dir, "estimate_errors"),
        read_table(spark, base_dir, "unique_parcels"), read_lookups(spark, base_dir),
    )
    return clean_entity_table(entities)


def drop_unused_columns(spark: SparkSession, base_dir: str, columns: list[str] = UNUSED_COLUMNS) -> DataFrame:
    """Property records without the named columns; fails if the table lacks one of them."""
    return drop_columns(_props(spark, base_dir), list(columns))


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left after each step of the cleaning recipe (see ``clean_entities``).

    The assembled rows are written once; one pass over them finds the sparse columns, and one
    more counts all steps.
    """
    df = materialize(assemble_entities(
        _props(spark, base_dir), read_table(spark, base_dir, "estimate_errors"),
        read_table(spark, base_dir, "unique_parcels"), read_lookups(spark, base_dir)), "entities")
    kept, least_present = missing.dense_columns(single_unit_homes(df), 0.5, 0.7, keys=["parcelid"])
    required = [c for c in kept if c not in MAY_BE_MISSING]
    has_all = F.lit(True)
    for c in required:
        has_all = has_all & ~missing_flag(df, c)
    value = present_double(df, "taxvaluedollarcnt") < HOME_VALUE_CAP if "taxvaluedollarcnt" in kept else F.lit(True)
    return count_steps(df, [
        ("assembled", F.lit(True)), ("single_use", _is_single_use()), ("livable", _is_livable(df)),
        ("sparse", missing.present_columns(df, kept) >= least_present), ("value_cap", value), ("complete", has_all)])


def split_and_standardize(spark: SparkSession, base_dir: str, seed: int = 123) -> DataFrame:
    """Split complete records 56/24/20 by exact counts and z-score sixteen measures
    with train mean and population deviation."""
    df = _props(spark, base_dir)
    df = df.withColumn("home_age", encode.derive_age(df, "yearbuilt", AS_OF_YEAR))
    df = missing.drop_incomplete_rows(df, STANDARDIZED_MEASURES)
    df = df.select("id", "parcelid", *STANDARDIZED_MEASURES)
    parted = split.exact_split(df, seed=seed)
    parted = materialize(parted.drop("parcelid"))
    model = fit_standard(parted.where(F.col("split") == "train"), STANDARDIZED_MEASURES)
    scaled = model.transform(parted, suffix="_scaled")
    return scaled.select("id", "split", *STANDARDIZED_MEASURES,
                         *[f"{c}_scaled" for c in STANDARDIZED_MEASURES])


# Reference SQL for the row-level property jobs.
FILTER_SINGLE_UNIT_HOMES_SQL = """
SELECT * FROM property_records
WHERE propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276, 279)
  AND bedroomcnt > 0 AND bathroomcnt > 0
  AND calculatedfinishedsquarefeet > 350 AND NOT isnan(calculatedfinishedsquarefeet)
  AND (unitcnt IS NULL OR isnan(unitcnt) OR unitcnt <= 1)
"""

RECODE_COUNTY_SQL = """
SELECT parcelid, id, fips,
       CAST(CASE WHEN fips = 6037 THEN 0 WHEN fips = 6059 THEN 1 ELSE 2 END AS INTEGER) AS county
FROM property_records
"""

DERIVE_HOME_AGE_SQL = """
SELECT parcelid, id, yearbuilt,
       CASE WHEN yearbuilt IS NULL OR isnan(yearbuilt) THEN NULL ELSE 2021 - yearbuilt END
         AS home_age
FROM property_records
"""

CAST_INTEGERS_SQL = "SELECT parcelid, id, " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE CAST(trunc({c}) AS BIGINT) END AS {c}"
    for c in INTEGER_MEASURES) + " FROM property_records"

SELECT_TEXT_COLUMNS_SQL = """
SELECT parcelid, id, propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag
FROM property_records
"""

DROP_INCOMPLETE_ROWS_SQL = "SELECT * FROM property_records WHERE " + " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c not in ("bathroomcnt", "bedroomcnt") else "")
    for c in CORE_MEASURES)

QUANTILE_BINS_SQL = """
WITH e AS (SELECT quantile_cont(logerror, 0.25) AS e1, quantile_cont(logerror, 0.5) AS e2,
                  quantile_cont(logerror, 0.75) AS e3 FROM estimate_errors)
SELECT id, logerror,
       CASE WHEN logerror <= e1 THEN 'q1' WHEN logerror <= e2 THEN 'q2'
            WHEN logerror <= e3 THEN 'q3' ELSE 'q4' END AS zerror_qrtls
FROM estimate_errors, e
"""
