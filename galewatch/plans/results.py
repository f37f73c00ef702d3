"""Declaring what a job returns."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from galewatch.storage.workspace import as_schema, create_local_dataframe

Job = Callable[..., DataFrame]
ExceptionTypes = type[Exception] | tuple[type[Exception], ...]

_log = logging.getLogger(__name__)


def output_schema(schema: str, empty_on: ExceptionTypes = ()) -> Callable[[Job], Job]:
    """Declare a job's result columns.

    ``empty_on`` names the errors that mean there is nothing to do yet, such as a missing model. The job
    then logs a warning and returns no rows.
    """

    def declare(job: Job) -> Job:
        @functools.wraps(job)
        def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
            with skipping(job.__name__, empty_on):
                return job(spark, *args, **kwargs).select(as_schema(schema).names)
            return create_local_dataframe(spark, [], schema)

        run.result_schema = schema
        return run

    return declare


@contextmanager
def skipping(work: str, errors: ExceptionTypes) -> Iterator[None]:
    """Leave the block with a warning, instead of failing, if it raises one of the given errors."""
    try:
        yield
    except errors as reason:
        _log.warning("skipping %s: %s", work, reason)
