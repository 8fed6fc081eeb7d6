"""Assembly jobs: property records with their sale summaries and decoded lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.operators import assemble
from parcelframe.operators.joins import audit_keys
from parcelframe.session import job_dir, source_tag
from parcelframe.sources.snapshots import write_parquet_snapshot
from parcelframe.sources.tables import LOOKUPS, read_lookups, read_table

# Every key that the assembly joins on: child table, key column, parent table.
JOINED_KEYS = [("estimate_errors", "parcelid", "property_records"), ("property_records", "parcelid", "unique_parcels"),
               *[("property_records", code, table) for table, code, _ in LOOKUPS]]

# DuckDB text of the sale-date rule: the three accepted spellings, else NULL.
SALE_DATE_SQL = (
    "CASE WHEN regexp_matches(transactiondate, '^\\d{4}-\\d{2}-\\d{2}( 00:00:00)?$') "
    "OR regexp_matches(transactiondate, '^\\d{4}/\\d{2}/\\d{2}$') "
    "THEN CAST(try_strptime(replace(substr(transactiondate, 1, 10), '/', '-'), '%Y-%m-%d') "
    "AS DATE) END"
)

_DESCS = ("airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc, "
          "propertylandusedesc, storydesc, typeconstructiondesc")

_LOOKUP_JOINS = """
LEFT JOIN aircon_types a USING (airconditioningtypeid)
LEFT JOIN arch_style_types s USING (architecturalstyletypeid)
LEFT JOIN building_class_types b USING (buildingclasstypeid)
LEFT JOIN heating_types h USING (heatingorsystemtypeid)
LEFT JOIN land_use_types l USING (propertylandusetypeid)
LEFT JOIN story_types st USING (storytypeid)
LEFT JOIN construction_types c USING (typeconstructiontypeid)
"""

# Reference SQL: property rows of parcels whose latest sale fell in 2017.
ASSEMBLE_ENTITIES_SQL = f"""
SELECT p.*, m.zestimateerror, m.transactiondate, {_DESCS}
FROM property_records p
JOIN (SELECT parcelid, max(logerror) AS zestimateerror, max({SALE_DATE_SQL}) AS transactiondate
      FROM estimate_errors GROUP BY parcelid) m USING (parcelid)
{_LOOKUP_JOINS}
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
  AND m.transactiondate >= DATE '2017-01-01' AND m.transactiondate < DATE '2018-01-01'
  AND p.parcelid IN (SELECT parcelid FROM unique_parcels)
"""

# Reference SQL: property rows at transaction grain, one per distinct (parcel, error).
ASSEMBLE_TRANSACTIONS_SQL = f"""
SELECT p.*, g.logerror, g.transactiondate, {_DESCS}
FROM property_records p
JOIN (SELECT parcelid, logerror, max({SALE_DATE_SQL}) AS transactiondate
      FROM estimate_errors GROUP BY parcelid, logerror) g USING (parcelid)
{_LOOKUP_JOINS}
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
"""

# Reference SQL: latest sale row per parcel, ties to the highest estimate id.
LATEST_TRANSACTION_SQL = f"""
SELECT parcelid, arg_max(id, struct_pack(d := d, id := id)) AS estimate_id,
       arg_max(logerror, struct_pack(d := d, id := id)) AS logerror, max(d) AS transactiondate
FROM (SELECT *, {SALE_DATE_SQL} AS d FROM estimate_errors) WHERE d IS NOT NULL
GROUP BY parcelid
"""

# Reference SQL: rows and keys without a partner, per joined key.
AUDIT_JOIN_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child, '{key}' AS key_column, '{parent}' AS parent, count(*) AS num_rows,
       count(*) FILTER ({key} IS NULL) AS null_rows,
       count(*) FILTER ({key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent})) AS unmatched_rows,
       count(DISTINCT {key}) FILTER ({key} NOT IN (SELECT {key} FROM {parent})) AS unmatched_keys
FROM {child}""" for child, key, parent in JOINED_KEYS)


def build_entities(spark: SparkSession, base_dir: str, sale_year: int = 2017) -> DataFrame:
    """The assembled entity table as a lazy plan (nothing written)."""
    return assemble.assemble_entities(
        read_table(spark, base_dir, "property_records"),
        read_table(spark, base_dir, "estimate_errors"),
        read_table(spark, base_dir, "unique_parcels"),
        read_lookups(spark, base_dir),
        sale_year=sale_year,
    )


def assemble_entities_snapshot(
    spark: SparkSession, base_dir: str, out_path: str | None = None
) -> DataFrame:
    """Assemble 2017-sold entities and write them as a snapshot table, replaced on rerun."""
    path = out_path or job_dir(spark, "entities", source_tag(base_dir))
    return write_parquet_snapshot(build_entities(spark, base_dir), path)


def assemble_transactions_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Property records at transaction grain with decoded lookups."""
    return assemble.assemble_transactions(
        read_table(spark, base_dir, "property_records"),
        read_table(spark, base_dir, "estimate_errors"),
        read_lookups(spark, base_dir),
    )


def audit_join_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that the assembly's joins drop or leave without a description, per key."""
    names = ["property_records", "estimate_errors", "unique_parcels", *[t for t, _, _ in LOOKUPS]]
    return audit_keys({t: read_table(spark, base_dir, t) for t in names}, JOINED_KEYS)


def latest_transaction_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parcel's most recent sale row."""
    estimates = assemble.with_sale_date(read_table(spark, base_dir, "estimate_errors"))
    return assemble.latest_per_key(estimates)
