"""The change feed applied as a stream.

Each micro-batch applies its requests, in seq order, to the tables left by
the previous batch (the stored tables for the first one) with the rules of
:func:`innkeep.operators.change_feed.apply_change_requests`, then writes

* its outcomes to ``outcomes/batch=<id>``;
* the four changed tables to ``state/batch=<id>/<table>.parquet``.

Requests whose seq an earlier batch decided are skipped, so replayed input
is not applied twice; a re-run batch rewrites exactly its own folders from
the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from innkeep.operators.change_feed import OUTCOME_DDL, apply_change_requests
from innkeep.sources.tables import Lodging, read_table
from innkeep.streaming.feeds import all_batches, earlier_batches, path_exists, write_batch

STATE_TABLES = ("customers", "hotels", "rooms", "employees")


def _finished_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of batches whose state folder is complete."""
    state = f"{root}/state"
    if not path_exists(spark, state):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(state)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and path_exists(spark, f"{state}/{name}/_DONE"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _state_before(spark: SparkSession, db: Lodging, root: str, batch_id: int) -> Lodging:
    done = [k for k in _finished_batches(spark, root) if k < batch_id]
    if not done:
        return db
    folder = f"{root}/state/batch={done[-1]}"
    return db.replace(**{t: read_table(spark, folder, t) for t in STATE_TABLES})


def start_change_feed(db: Lodging, requests: DataFrame, root: str, checkpoint: str, as_of) -> StreamingQuery:
    spark = db.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = earlier_batches(spark, f"{root}/outcomes", batch_id, OUTCOME_DDL).select("seq")
        fresh = batch.join(seen, "seq", "left_anti")
        state = _state_before(spark, db, root, batch_id)
        outcomes, new_db = apply_change_requests(state, fresh, as_of)
        write_batch(outcomes, f"{root}/outcomes", batch_id)
        folder = f"{root}/state/batch={batch_id}"
        for t in STATE_TABLES:
            new_db.table(t).write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
        spark.createDataFrame([(batch_id,)], "batch bigint").write.mode("overwrite").parquet(f"{folder}/_DONE")

    return (
        requests.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def change_feed_results(spark: SparkSession, db: Lodging, root: str):
    """``(outcomes, tables)`` after the batches written so far."""
    outcomes = all_batches(spark, f"{root}/outcomes", OUTCOME_DDL)
    done = _finished_batches(spark, root)
    return outcomes, _state_before(spark, db, root, done[-1] + 1 if done else 0)


__all__ = ["start_change_feed", "change_feed_results"]
