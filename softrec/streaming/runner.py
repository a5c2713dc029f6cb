"""Run streaming queries that write to tables with exactly-once semantics across restarts.

Spark checkpoints offsets and state under the job's output directory. Writes are idempotent: each micro-batch
writes the table version for its batch ID, and a replayed micro-batch finds that version already committed.

No job uses a watermark, so late data is never dropped. State is therefore stored off-heap in RocksDB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from softrec.runtime import task_count

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Trigger:
    """Micro-batch schedule: run every ``interval`` indefinitely or, by default, process the available files and stop.

    A stream with a data-dependent plan checks whether that plan is outdated every ``review_seconds``.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    review_seconds: int = 3600


AVAILABLE_NOW = Trigger()


def run_stream(
    rows: DataFrame,
    mode: str,
    write_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger: Trigger,
    is_outdated: Callable[[], bool] = lambda: False,
) -> bool:
    """Start or resume a streaming query. Return True if it completes, or False if ``is_outdated`` stops it early."""
    spark = rows.sparkSession
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(**trigger_options)
    )
    with _temporary_conf_defaults(
        spark,
        {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(task_count(spark))},
    ):
        query = writer.option("checkpointLocation", f"{output}/checkpoint").start()
    try:
        while not query.awaitTermination(trigger.review_seconds):
            if is_outdated():
                return False
        return True
    finally:
        query.stop()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies the session config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
