from conftest import assert_same_rows, duck, spark_rows

from parcelframe.plans import assembly, property_prep


def test_entities_match_sql(spark, sf_dir, tmp_path):
    out = assembly.assemble_entities_snapshot(spark, sf_dir, str(tmp_path / "entities"))
    expected = duck(assembly.ASSEMBLE_ENTITIES_SQL, sf_dir)
    assert len(expected) > 0
    assert_same_rows(spark_rows(out), expected)


def test_entities_rerun_replaces_snapshot(spark, small_dir, tmp_path):
    path = str(tmp_path / "entities")
    first = assembly.assemble_entities_snapshot(spark, small_dir, path).count()
    second = assembly.assemble_entities_snapshot(spark, small_dir, path).count()
    assert first == second > 0


def test_transactions_match_sql(spark, odd_dir):
    out = assembly.assemble_transactions_table(spark, odd_dir)
    assert_same_rows(spark_rows(out), duck(assembly.ASSEMBLE_TRANSACTIONS_SQL, odd_dir))


def test_latest_transaction_match_sql(spark, odd_dir):
    out = assembly.latest_transaction_table(spark, odd_dir)
    assert_same_rows(spark_rows(out), duck(assembly.LATEST_TRANSACTION_SQL, odd_dir))


def test_cleaning_computes_the_entities_once(spark, small_dir, tmp_path):
    entities = assembly.assemble_entities_snapshot(spark, small_dir, str(tmp_path / "entities"))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    property_prep.clean_entity_table(entities.mapInArrow(counted, entities.schema)).count()
    assert seen.value == entities.count() > 0
