"""SparkSession setup and checkpoint storage for intermediate results that must survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, Self

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)

# The current thread's innermost active `Intermediates` scope.
_ACTIVE_INTERMEDIATES: ContextVar["Intermediates | None"] = ContextVar(
    "intermediates", default=None
)


def build_session(
    app_name: str = "furrow", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource settings come from `conf` or spark-submit."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every column would make plan construction several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(conf or {})})
        .getOrCreate()
    )


def get_jvm_class(spark: SparkSession, class_name: str) -> Any:
    """Look up a class in the session's JVM, for APIs that PySpark does not expose."""
    return getattr(spark._jvm, class_name)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="furrow-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/furrow-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate lineage by writing `rows` to the checkpoint directory, where they survive executor loss.

    The files are deleted when the enclosing `Intermediates` scope exits, or kept indefinitely if there is none.
    """
    spark = rows.sparkSession
    path = new_checkpoint_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    if scope := _ACTIVE_INTERMEDIATES.get():
        scope._paths[materialized_df] = path
    return materialized_df


class Intermediates:
    """Context manager that tracks DataFrames materialized on the current thread and deletes their files on exit.

    It accepts DataFrames rather than paths, so it can only delete directories created by `materialize`.
    """

    def __enter__(self) -> Self:
        self._paths: dict[DataFrame, str] = {}
        self._outer = _ACTIVE_INTERMEDIATES.get()
        _ACTIVE_INTERMEDIATES.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _ACTIVE_INTERMEDIATES.set(self._outer)
        self._release(list(self._paths))

    def supersede(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, then delete this scope's previous intermediates. Call once per loop iteration."""
        previous_dfs = list(self._paths)
        materialized_df = materialize(rows)
        self._release(previous_dfs)
        return materialized_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Exclude a materialized DataFrame from this scope's cleanup. Ownership passes to the outer scope, if any."""
        path = self._paths.pop(df)
        if self._outer:
            self._outer._paths[df] = path
        return df

    def _release(self, dfs: Sequence[DataFrame]) -> None:
        for df in dfs:
            spark, path = df.sparkSession, self._paths.pop(df)
            try:
                hadoop_path = get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
                hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                    hadoop_path, True
                )
            except Py4JError:
                # Cleanup is best-effort: it must not fail completed work or mask the original exception.
                _log.warning(
                    "could not delete the intermediate table %s", path, exc_info=True
                )


def with_intermediate_cleanup(func: Callable[..., object]) -> Callable[..., None]:
    """Wrap `func`, such as a micro-batch handler, to delete its intermediates. It must write its own results."""

    def wrapper(*args: object) -> None:
        with Intermediates():
            func(*args)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for config keys that the session has not set, and unset them on exit."""
    applied_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
