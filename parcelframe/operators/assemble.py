"""Entity assembly: per-parcel sale summaries joined onto property records.

The transaction table is aggregated before it meets the entities, so the join sees one row
per parcel (or per parcel and error) however many sales a hot parcel has; partial
aggregation runs map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelframe.functions.dates import parse_sale_date
from parcelframe.operators.joins import decode_lookups, restrict_to_keys


def with_sale_date(estimates: DataFrame, column: str = "transactiondate") -> DataFrame:
    """Replace the sale-date text by the calendar date it spells (NULL when unreadable)."""
    return estimates.withColumn(column, parse_sale_date(column))


def parcel_maxima(estimates: DataFrame, key: str = "parcelid") -> DataFrame:
    """Per parcel: maximum error and latest sale date, each taken on its own.

    The two maxima may come from different rows.  Input must carry a parsed date.
    """
    return estimates.groupBy(key).agg(
        F.max("logerror").alias("zestimateerror"),
        F.max("transactiondate").alias("transactiondate"),
    )


def latest_per_key(estimates: DataFrame, key: str = "parcelid") -> DataFrame:
    """The whole most recent sale row per parcel: date, estimate id and error together.

    Ties on the latest date go to the highest estimate id, so the pick is deterministic.
    Rows without a date are ignored.
    """
    latest = (
        estimates.where(F.col("transactiondate").isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct("transactiondate", "id", "logerror")).alias("_last"))
    )
    return latest.select(
        key,
        F.col("_last.id").alias("estimate_id"),
        F.col("_last.logerror").alias("logerror"),
        F.col("_last.transactiondate").alias("transactiondate"),
    )


def latest_per_error(estimates: DataFrame, key: str = "parcelid") -> DataFrame:
    """One row per distinct (parcel, error) with its latest sale date (NULL if none)."""
    return estimates.groupBy(key, "logerror").agg(
        F.max("transactiondate").alias("transactiondate")
    )


def assemble_entities(
    properties: DataFrame,
    estimates: DataFrame,
    key_list: DataFrame,
    lookups: list[tuple[DataFrame, str, str]],
    sale_year: int = 2017,
) -> DataFrame:
    """Property records of parcels last sold in ``sale_year``, with sale maxima and decoded codes.

    The year filter applies to the per-parcel latest date, so it stays above the aggregate.
    Repeated property rows stay repeated.
    """
    maxima = parcel_maxima(with_sale_date(estimates)).where(
        (F.col("transactiondate") >= F.make_date(F.lit(sale_year), F.lit(1), F.lit(1)))
        & (F.col("transactiondate") < F.make_date(F.lit(sale_year + 1), F.lit(1), F.lit(1)))
    )
    located = properties.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    joined = restrict_to_keys(located.join(maxima, on="parcelid", how="inner"), key_list,
                              "parcelid")
    decoded = decode_lookups(joined, lookups)
    return decoded.select(
        *properties.columns, "zestimateerror", "transactiondate", *[d for _, _, d in lookups]
    )


def assemble_transactions(
    properties: DataFrame,
    estimates: DataFrame,
    lookups: list[tuple[DataFrame, str, str]],
) -> DataFrame:
    """Property records paired with every distinct (parcel, error) sale group, codes decoded.

    Transaction grain: a parcel sold with two different errors gives two rows per property
    row; duplicate submissions collapse into one group.
    """
    groups = latest_per_error(with_sale_date(estimates))
    located = properties.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    joined = located.join(groups, on="parcelid", how="inner")
    decoded = decode_lookups(joined, lookups)
    return decoded.select(
        *properties.columns, "logerror", "transactiondate", *[d for _, _, d in lookups]
    )
