import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from galewatch.plans import registry
from galewatch.session import session_setting
from galewatch.storage import files
from galewatch.storage.keyed_table import KeyedTable
from galewatch.storage.model_store import (
    AUTOENCODER,
    FOREST,
    ModelNotFoundError,
    ModelStore,
    ModelRegistry,
)
from galewatch.storage.run_log import RunLog
from galewatch.storage.workspace import (
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    create_local_dataframe,
    new_staging_path,
    scratch,
    get_checkpoint_dir,
    stage,
)
from tests.comparing import assert_same_rows

KEY_VALUE_SCHEMA = "key string, value int"


def read_sorted_rows(table):
    return sorted(map(tuple, table.read().collect()), key=str)


def test_merge_upserts_and_deletes_rows(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    assert read_sorted_rows(table) == [] and not table.exists()
    table.replace(
        create_local_dataframe(
            spark, [("a", 1), ("b", 1), ("c", 1), (None, 1)], KEY_VALUE_SCHEMA
        )
    )
    changes_df = create_local_dataframe(
        spark, [("a", 2), ("b", None), ("d", 2), (None, 2)], KEY_VALUE_SCHEMA
    )
    for _ in range(2):
        table.merge(changes_df, deleted=F.isnull("value"))
    table.merge_rows([("d", 3), ("d", 4)])
    expected = [("a", 2), ("c", 1), ("d", 3), ("d", 4), (None, 2)]
    assert read_sorted_rows(table) == expected
    table.compact()
    assert read_sorted_rows(table) == expected
    assert {
        Path(path).parent.name.split("-")[1] for path in table.read().inputFiles()
    } == {"snapshot"}


def test_change_set_limit_triggers_compaction(spark, output, monkeypatch):
    monkeypatch.setattr("galewatch.storage.keyed_table._MAX_CHANGE_SETS", 3)
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    for i in range(7):
        table.merge_rows([("ab"[i % 2], i)])
    assert read_sorted_rows(table) == [("a", 6), ("b", 5)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2


def test_small_merge_does_not_rewrite_large_table(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    for n_rows in (20_000, 1):
        table.merge(
            spark.range(0, n_rows, 1, 1).selectExpr(
                "string(id) AS key", f"{n_rows} AS value"
            )
        )
        table.compact_if_outgrown()
    assert (
        len(list(Path(output).glob("*-snapshot-*"))) == 1
        and table.read().where("value = 1").count() == 1
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch(spark) as materialise:
        (path,) = materialise(spark.range(0, 3, 1, 1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path) and files.exists(
        spark, get_checkpoint_dir(spark)
    )


def test_failed_commit_is_not_visible_to_readers(spark, output):
    table = KeyedTable(spark, output, KEY_VALUE_SCHEMA, ["key"])
    table.merge_rows([("a", 1)])
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "'a' AS key", "if(id < 7, 2, raise_error('on purpose')) AS value"
    )
    with pytest.raises(Exception, match="on purpose"):
        table.merge(failing_df)
    assert read_sorted_rows(table) == [("a", 1)]
    table.merge_rows([("b", 2)])
    assert read_sorted_rows(table) == [("a", 1), ("b", 2)]


def test_logging_run_again_overwrites_only_that_run(spark, output):
    log = RunLog(spark, output)
    log.record_losses({"süd": [3.0, 2.0, 1.0], "Süd": [math.nan, math.inf, None]})
    log.record_losses({"süd": [5.0]})
    assert [tuple(row) for row in log.metrics("süd").collect()] == [
        ("süd", "train_loss", 0, 5.0)
    ]
    assert (
        str([row.value for row in log.metrics("Süd").orderBy("step").collect()])
        == "[nan, inf, None]"
    )


def test_copying_models_preserves_existing_versions(spark, data_dir, output):
    source = ModelRegistry.from_tables(spark, data_dir)
    store = ModelStore(spark, output)
    store.start_from(source, FOREST)
    store.register(FOREST, source.load_forest(), "own")
    for name in (AUTOENCODER, FOREST):
        store.start_from(source, name)
    target = store.registry()
    assert (
        target.versions.select("model_id").distinct().count()
        == source.versions.count() + 1
    )
    copied_df = target.with_sizes(target.versions.where("run_id IS NULL"))
    assert_same_rows(
        copied_df.drop("model_id"), source.with_sizes(source.versions).drop("model_id")
    )


def test_missing_model_raises_descriptive_error(spark, data_dir):
    models = ModelRegistry.from_tables(spark, data_dir)
    with pytest.raises(
        ModelNotFoundError, match="'autoencoder' has no version in stage 'production'"
    ):
        models.load_autoencoder(stage="production")
    with pytest.raises(ModelNotFoundError, match="is not a forest"):
        models.load_forest(AUTOENCODER)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    staged_df = stage(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - before and staged_df.count() == 3
    assert new_staging_path(spark, "job").startswith(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_only_small_tables_are_broadcast(spark):
    with session_setting(spark, BROADCAST_ROWS_SETTING, 10):
        small, large = (
            broadcast_if_small(spark.range(size))._jdf.queryExecution().analyzed()
            for size in (10, 11)
        )
    assert "broadcast" in small.toString() and "broadcast" not in large.toString()


def test_oversized_model_is_not_collected(spark, data_dir, monkeypatch):
    monkeypatch.setattr("galewatch.storage.model_store._MAX_MODEL_ELEMENTS", 1000)
    with pytest.raises(ValueError, match="58,784 weights"):
        ModelRegistry.from_tables(spark, data_dir).load_autoencoder()
