"""Test skewed joins where one key has a third of the rows, with adaptive execution and broadcast joins disabled."""

import pytest

from counterweight.operators import relational
from counterweight.operators.relational import proportional_salted_join


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    for name, value in {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 16,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, -1, nullif(id % 1000, 7)) AS key"
    )


def count_by_key(df):
    return (
        df.groupBy("key")
        .count()
        .selectExpr("key", "count AS key_rows", "2 * key AS label")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("known", ["key % 5 != 0", "key > 0", "false"])
def test_salted_join_matches_unsalted_join(rows, how, known):
    key_counts_df = count_by_key(rows).filter(known)
    actual_df = proportional_salted_join(rows, key_counts_df, "key", "id", how)
    expected_df = rows.join(key_counts_df.drop("key_rows"), "key", how)
    assert actual_df.columns == expected_df.columns
    assert actual_df.orderBy("id").collect() == expected_df.orderBy("id").collect()


def test_salted_join_spreads_hot_key_across_partitions(rows):
    joined_df = proportional_salted_join(rows, count_by_key(rows), "key", "id")
    partition_sizes = dict(
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(partition_sizes.values()) < 2 * 6000 / 16
