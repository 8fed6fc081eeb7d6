"""What the value-estimate error depends on: group tests and a linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.missing import present_double
from parcelframe.operators.assemble import assemble_entities
from parcelframe.operators.encode import derive_age
from parcelframe.operators.regression import LinearModel, fit_linear
from parcelframe.operators.split import exact_split
from parcelframe.operators.stats import welch_tests
from parcelframe.plans.property_prep import AS_OF_YEAR, HOME_VALUE_CAP, single_unit_homes
from parcelframe.session import job_dir, materialize, source_tag
from parcelframe.sources.tables import read_table

# Home measures that the error is predicted from; the age is derived from the year built.
ERROR_MEASURES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet", "home_age",
                  "taxvaluedollarcnt", "landtaxvaluedollarcnt"]
USUAL_LOT_SIZE = 7314.0


def _sold_homes(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    """Each 2017-sold property record once, with its parcel's greatest estimate error."""
    sold = assemble_entities(read_table(spark, base_dir, "property_records"), read_table(spark, base_dir, "estimate_errors"),
                             read_table(spark, base_dir, "unique_parcels"), [])
    return sold.select("id", "parcelid", *columns, F.col("zestimateerror").alias("estimate_error")).dropDuplicates(["id"])


def error_group_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Does the mean estimate error differ between counties, delinquent and other, or old and new homes?"""
    df = _sold_homes(spark, base_dir, ["fips", "taxdelinquencyflag", "yearbuilt"])
    county, year = present_double(df, "fips"), present_double(df, "yearbuilt")
    late = F.col("taxdelinquencyflag").eqNullSafe("Y")
    return welch_tests(df, "estimate_error", {
        "county_6037_6059": (county == 6037, county == 6059),
        "county_6037_6111": (county == 6037, county == 6111),
        "tax_delinquent": (late, ~late),
        "built_before_1960_after_2000": (year < 1960, year > 2000),
    })


def fit_estimate_error(spark: SparkSession, base_dir: str) -> tuple[DataFrame, LinearModel]:
    """Split the single-unit homes by parcel and fit the error on the train homes' measures."""
    needed = ["propertylandusetypeid", "unitcnt", "yearbuilt", *[m for m in ERROR_MEASURES if m != "home_age"]]
    df = single_unit_homes(_sold_homes(spark, base_dir, needed))
    df = df.withColumn("home_age", derive_age(df, "yearbuilt", AS_OF_YEAR))
    measures = [present_double(df, m).alias(m) for m in ERROR_MEASURES]
    homes = df.select("id", "parcelid", "estimate_error", *measures).fillna({"lotsizesquarefeet": USUAL_LOT_SIZE}).dropna(
        subset=ERROR_MEASURES).where(F.col("taxvaluedollarcnt") < HOME_VALUE_CAP)
    homes = materialize(homes, "homes")
    # A parcel's records stay together, so that no test home was seen in training.
    parcels = exact_split(homes.select("parcelid").distinct(), key=["parcelid"])
    parted = materialize(homes.join(parcels, "parcelid"), "split-homes")
    return parted, fit_linear(parted.where("split = 'train'"), ERROR_MEASURES, "estimate_error")


def error_report(predicted: DataFrame) -> DataFrame:
    """(split, num_rows, rmse, baseline_rmse): how far predictions and the plain mean are off."""
    def rmse(column: str):
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("estimate_error"), 2)))

    return predicted.groupBy("split").agg(
        F.count("*").alias("num_rows"), rmse("predicted").alias("rmse"), rmse("baseline").alias("baseline_rmse"))


def predict_estimate_error(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict each home's estimate error, beside the mean error of the train homes.

    The coefficients and the errors per split are saved as the tables ``coefficients`` and
    ``errors`` under ``out_dir``, by default in the shared checkpoint folder; a rerun replaces them.
    """
    parted, model = fit_estimate_error(spark, base_dir)
    predicted = parted.select("id", "parcelid", "split", "estimate_error", model.predict().alias("predicted"),
                              F.lit(model.target_mean).alias("baseline"))
    out_dir = out_dir or job_dir(spark, "estimate-error-model", source_tag(base_dir))
    model.table(parted).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    error_report(predicted).write.mode("overwrite").parquet(f"{out_dir}/errors")
    return predicted
