import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from galewatch.functions.frames import rolling_count, rolling_mean
from galewatch.operators.blocks import MAX_SERIES_ROWS_SETTING
from galewatch.operators.ordering import OrderedRows
from galewatch.operators.steps import find_runs, look_back, explode_run_steps
from galewatch.session import session_setting
from galewatch.storage.workspace import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.making import NAN


@pytest.fixture(scope="module")
def rows(spark):
    """Return long and short series, one with a null name, whose sort key has nulls, NaN, signed zeros and ties."""
    rng = random.Random(3)
    data = [
        (
            rng.choice(("a", "a", "a", "ä", None)),
            rng.choice((None, NAN, 0.0, -0.0, rng.random())),
            row_id,
            row_id % 7,
        )
        for row_id in range(900)
    ]
    data += [("b", 1.0, -1, None), ("z", None, -2, 3)]
    return create_local_dataframe(
        spark,
        data + data[:100] + [data[5]] * 300,
        "name string, key double, id long, value long",
    )


@pytest.mark.parametrize("series", [["name"], []], ids=["keyed", "single"])
@pytest.mark.parametrize("max_rows", [4, 100, 10_000])
def test_results_are_independent_of_block_boundaries(spark, rows, series, max_rows):
    def build_window_columns(window):
        return {"ids": F.collect_list("id").over(window.rowsBetween(-9, 0))}

    value = F.col("value")
    with session_setting(spark, MAX_SERIES_ROWS_SETTING, max_rows):
        ordered = OrderedRows.of(rows, series, ["key", "id"])
    actual_df = (
        ordered.look_back(9, build_window_columns)
        .accumulate({"sum": value}, {"max": value}, {"total": value})
        .rows
    )

    window = Window.partitionBy(*series).orderBy("key", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    aggregates = {
        "sum": F.coalesce(F.sum(value).over(preceding_window), F.lit(0)),
        "max": F.max(value).over(preceding_window),
        "total": F.coalesce(F.sum(value).over(Window.partitionBy(*series)), F.lit(0)),
    }
    assert bool(ordered.blocks.cuts) == (max_rows < 10_000)
    assert_same_rows(
        actual_df,
        rows.dropDuplicates(["id"]).withColumns(
            build_window_columns(window) | aggregates
        ),
    )


@pytest.mark.parametrize("hot_key", ["id", "0L"], ids=["one_series", "one_row_copied"])
def test_skewed_input_does_not_create_oversized_partition(spark, hot_key):
    n_rows = 900_000
    skewed_df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, -1, id % 997) name", f"if(id % 3 = 0, {hot_key}, id) key"
    )
    with session_setting(spark, MAX_SERIES_ROWS_SETTING, 100_000):
        ordered = OrderedRows.of(skewed_df, ["name"], ["key"])
    assert ordered.blocks.has_hot_key == (hot_key == "0L")
    actual_df = (
        ordered.look_back(1, lambda window: {"previous": F.lag("key").over(window)})
        .numbered("step")
        .rows
    )
    assert (
        actual_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < n_rows / 4
    )

    window = Window.partitionBy("name").orderBy("key")
    expected_df = skewed_df.distinct().select(
        "*", F.lag("key").over(window), F.row_number().over(window) - 1
    )
    assert (
        actual_df.count() == expected_df.count()
        and actual_df.exceptAll(expected_df).isEmpty()
    )


@pytest.mark.parametrize("rows_back", [0, 1, 8, 15, 144])
def test_rolling_aggregates_match_builtin_window_functions(spark, rows_back):
    value_expr = "CASE WHEN id = 101 THEN 1e18 WHEN id = 52 THEN 'NaN'::DOUBLE WHEN id % 5 > 0 THEN id END"
    df = spark.range(500).selectExpr("id % 2 AS name", "id", f"{value_expr} AS x")
    window = Window.partitionBy("name").orderBy("id")
    frame = window.rowsBetween(-rows_back, 0)
    actual_df = df.select(
        "id",
        rolling_mean("x", rows_back, window),
        rolling_count(F.isnull("x"), rows_back, window),
    )
    expected_df = df.select(
        "id", F.avg("x").over(frame), F.count_if(F.isnull("x")).over(frame)
    )
    assert_same_rows(
        actual_df.toDF("id", "mean", "count"), expected_df.toDF("id", "mean", "count")
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.booleans(), max_size=25), min_size=4, max_size=12),
    st.integers(1, 7),
)
def test_runs_are_merged_across_chunks(spark, series, chunk_rows):
    # Series n starts at step n, so that series begin at different offsets within a chunk.
    data = [
        (name, step, active)
        for name, flags in enumerate(series)
        for step, active in enumerate(flags, name)
    ]
    expected = []
    for (name, active), run in groupby(data, lambda row: (row[0], row[2])):
        steps = [step for _, step, _ in run]
        end = steps[-1] + 1
        closed = end < name + len(series[name])
        if active:
            bounds = {
                "name": name,
                "start_step": steps[0],
                "end_step": end,
                "closed": closed,
            }
            expected.append(
                bounds | {"sum": sum(steps), "closer": end if closed else None}
            )

    df = create_local_dataframe(spark, data, "name long, step long, active boolean")
    step = F.col("step")
    runs_df = find_runs(
        df,
        ["name"],
        F.col("active"),
        {"sum": (F.sum, step)},
        {"closer": step},
        chunk_rows,
    )
    assert_same_rows(runs_df, expected)
    assert_same_rows(
        explode_run_steps(runs_df, ["name"], chunk_rows),
        df.where("active").drop("active"),
    )


@pytest.mark.parametrize("chunk_rows", [1, 3, 100])
def test_window_frames_include_rows_from_preceding_chunks(spark, chunk_rows):
    steps_df = spark.range(20).toDF("step")
    lagged_df = look_back(
        steps_df,
        [],
        5,
        lambda window: {"back": F.lag("step", 5).over(window)},
        chunk_rows,
    )
    assert_same_rows(
        lagged_df,
        [{"step": step, "back": step - 5 if step >= 5 else None} for step in range(20)],
    )
