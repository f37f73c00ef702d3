import pytest
from pyspark.sql import functions as F

from galewatch.operators.evaluation import evaluate
from galewatch.operators.lookups import join_lookup
from galewatch.session import session_setting
from galewatch.storage.workspace import BROADCAST_ROWS_SETTING, create_local_dataframe
from tests.comparing import assert_same_rows


@pytest.fixture
def plain_session(spark):
    """Disable broadcast joins and adaptive query execution so they cannot mask data skew."""
    with (
        session_setting(spark, BROADCAST_ROWS_SETTING, 0),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield spark


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_salted_join_matches_unsalted_join(plain_session, how, hot_key):
    df = plain_session.range(900).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 40) AS key"
    )
    lookup_df = create_local_dataframe(
        plain_session, zip([None, 7, 7, 8, 99], "abcde"), "key long, x string"
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert_same_rows(join_lookup(df, lookup_df, ["key"], ["id"], how), expected_df)


def test_hot_key_is_spread_across_partitions(plain_session):
    skewed_df = plain_session.range(60_000).selectExpr(
        "id", "if(id % 10 < 7, 0, id % 1000) AS key"
    )
    joined_df = join_lookup(
        skewed_df, plain_session.range(1000).toDF("key"), ["key"], ["id"]
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 20_000
    )


def test_per_turbine_evaluation_partitions_by_chunk_and_salt(plain_session):
    df = plain_session.range(500).selectExpr(
        "id div 450 AS turbine_id", "id AS step", "int(id % 7 = 0) AS label"
    )
    report_df = evaluate(
        df.withColumn("score", F.sin("step")), ["turbine_id"], series=()
    )
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert any("_chunk" in line for line in exchanges) and any(
        "_lookup_salt" in line for line in exchanges
    )
