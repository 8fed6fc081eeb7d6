"""Named tables of a dataset folder and their declared schemas.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``).  The
declared schemas below are what the property jobs expect; ingestion checks raw input
against them before anything is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Property assessment records: column names and Spark types, in table order.
PROPERTY_COLUMNS: list[tuple[str, str]] = [
    ("parcelid", "bigint"), ("id", "bigint"), ("airconditioningtypeid", "bigint"),
    ("architecturalstyletypeid", "bigint"), ("basementsqft", "double"),
    ("bathroomcnt", "double"), ("bedroomcnt", "double"), ("buildingclasstypeid", "bigint"),
    ("buildingqualitytypeid", "double"), ("calculatedbathnbr", "double"),
    ("decktypeid", "double"), ("finishedfloor1squarefeet", "double"),
    ("calculatedfinishedsquarefeet", "double"), ("finishedsquarefeet12", "double"),
    ("fips", "double"), ("fireplacecnt", "double"), ("fullbathcnt", "double"),
    ("garagecarcnt", "double"), ("garagetotalsqft", "double"), ("hashottuborspa", "double"),
    ("heatingorsystemtypeid", "bigint"), ("latitude", "double"), ("longitude", "double"),
    ("lotsizesquarefeet", "double"), ("poolcnt", "double"),
    ("propertycountylandusecode", "string"), ("propertylandusetypeid", "bigint"),
    ("propertyzoningdesc", "string"), ("rawcensustractandblock", "double"),
    ("regionidcity", "double"), ("regionidcounty", "double"),
    ("regionidneighborhood", "double"), ("regionidzip", "double"), ("roomcnt", "double"),
    ("storytypeid", "bigint"), ("threequarterbathnbr", "double"),
    ("typeconstructiontypeid", "bigint"), ("unitcnt", "double"),
    ("yardbuildingsqft17", "double"), ("yearbuilt", "double"), ("numberofstories", "double"),
    ("structuretaxvaluedollarcnt", "double"), ("taxvaluedollarcnt", "double"),
    ("assessmentyear", "double"), ("landtaxvaluedollarcnt", "double"), ("taxamount", "double"),
    ("taxdelinquencyflag", "string"), ("taxdelinquencyyear", "double"),
    ("censustractandblock", "double"),
]

# Sale-time estimate errors as delivered: the sale date is still text.
ESTIMATE_COLUMNS: list[tuple[str, str]] = [
    ("id", "bigint"), ("parcelid", "bigint"), ("logerror", "double"),
    ("transactiondate", "string"),
]

SHOPPER_COLUMNS: list[tuple[str, str]] = [
    ("customer_id", "bigint"), ("gender", "string"), ("age", "bigint"),
    ("annual_income", "bigint"), ("spending_score", "bigint"),
]

SPECIMEN_MEASURES: list[str] = ["sepal_length", "sepal_width", "petal_length", "petal_width"]

# The seven code lookups: table name, code column, description column.
LOOKUPS: list[tuple[str, str, str]] = [
    ("aircon_types", "airconditioningtypeid", "airconditioningdesc"),
    ("arch_style_types", "architecturalstyletypeid", "architecturalstyledesc"),
    ("building_class_types", "buildingclasstypeid", "buildingclassdesc"),
    ("heating_types", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("land_use_types", "propertylandusetypeid", "propertylandusedesc"),
    ("story_types", "storytypeid", "storydesc"),
    ("construction_types", "typeconstructiontypeid", "typeconstructiondesc"),
]

_TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
          "int": T.IntegerType(), "date": T.DateType()}


def schema_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


PROPERTY_SCHEMA = schema_of(PROPERTY_COLUMNS)
ESTIMATE_SCHEMA = schema_of(ESTIMATE_COLUMNS)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load one named table of a dataset folder."""
    return spark.read.parquet(table_path(base_dir, name))


def read_lookups(spark: SparkSession, base_dir: str) -> list[tuple[DataFrame, str, str]]:
    """The seven code lookups as (table, code column, description column)."""
    return [(read_table(spark, base_dir, t), code, desc) for t, code, desc in LOOKUPS]
