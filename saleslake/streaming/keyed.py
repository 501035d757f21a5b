"""A table with one row per key, kept current from the batches of a stream.

Every batch is added as it comes, at the cost of its own size. After some batches they are merged into the
buckets of their keys, and only buckets with a changed key are written anew. So what a reader has to open is
bounded by the table and those few batches, however long the stream has run.

A state of the table names its folders: one for each bucket, and the batches not merged yet. It is switched in
one step, so readers never see half a batch. A batch replayed after a failure holds the same rows and changes
nothing.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from saleslake.sources.versions import Versions

#: States that stay readable while a run removes the folders it has replaced itself.
READABLE = 3


class KeyedTable:
    """A table in the folder ``root`` whose rows are told apart by ``keys``.

    ``buckets`` counts for a new table: one bucket is merged by one task. ``merge_after`` is the number of
    batches that may wait to be merged; with 1 the stored table has one row per key after every batch.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 16, merge_after: int = 1):
        self.spark, self.root, self.keys, self.buckets, self.merge_after = spark, root.rstrip("/"), keys, buckets, merge_after
        self.versions = Versions(spark, f"{self.root}/versions")
        self._written: set[str] = set()
        self._recent: list[set[str]] = []

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Put ``rows`` (one per key) in place of the rows with their keys; fits ``foreachBatch``."""
        version, state = self._state()
        if not version:
            state = {"schema": rows.schema.jsonValue(), "buckets": self.buckets, "merged": {}, "waiting": []}
        batch = self._new_folder()
        rows.write.parquet(f"{self.root}/{batch}")
        state["waiting"].append(batch)
        if len(state["waiting"]) >= self.merge_after:
            state = self._merged(state)
        self.versions.switch(version + 1, json.dumps(state))
        self._remove_replaced(state)

    def read(self) -> DataFrame:
        """The current row of every key."""
        version, state = self._state()
        if not version:
            raise FileNotFoundError(f"no batch has been written to {self.root}")
        merged = self._load(state, state["merged"].values())
        return self._latest(state, merged) if state["waiting"] else merged

    def _state(self) -> tuple[int, dict]:
        version = self.versions.latest()
        return version, json.loads(self.versions.content(version)) if version else {}

    def _new_folder(self) -> str:
        name = f"data/{uuid.uuid4().hex}"
        self._written.add(name)
        return name

    def _load(self, state: dict, folders) -> DataFrame:
        schema, paths = T.StructType.fromJson(state["schema"]), [f"{self.root}/{f}" for f in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _latest(self, state: dict, merged: DataFrame) -> DataFrame:
        """The rows of ``merged`` and of the waiting batches, of each key only that of the last batch."""
        batches = [merged] + [self._load(state, [f]) for f in state["waiting"]]
        rows = reduce(DataFrame.union, [b.select(F.struct("*").alias("row"), F.lit(i).alias("batch")) for i, b in enumerate(batches)])
        return rows.groupBy(*[F.col("row")[k].alias(f"key_{k}") for k in self.keys]).agg(F.max_by("row", "batch").alias("row")).select("row.*")

    def _merged(self, state: dict) -> dict:
        """The state with all waiting batches merged into their buckets."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(state["buckets"])).cast("int")
        changed = [str(r[0]) for r in self._load(state, state["waiting"]).select(bucket).distinct().collect()]  # at most all buckets
        merged = dict(state["merged"])
        if changed:
            rows = self._latest(state, self._load(state, [merged[b] for b in changed if b in merged]))
            folder = self._new_folder()
            rows.withColumn("bucket", bucket).repartition(len(changed), "bucket").write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
            merged |= {b: f"{folder}/bucket={b}" for b in changed}
        return {**state, "merged": merged, "waiting": []}

    def _remove_replaced(self, state: dict) -> None:
        """Remove the folders that this object wrote and that none of the last states names."""
        named = [*state["merged"].values(), *state["waiting"]]
        self._recent = [*self._recent, {"/".join(f.split("/")[:2]) for f in named}][-READABLE:]
        if len(self._recent) == READABLE:
            for folder in self._written - set().union(*self._recent):
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._written.discard(folder)


def start_upserts(changes: DataFrame, table: str, keys: list[str], checkpoint: str, available_now: bool) -> StreamingQuery:
    """Keep a table current with a stream of changed rows, one per key and batch.

    A run over what is present merges every batch at once; one that goes on lets 16 of them wait.
    """
    target = KeyedTable(changes.sparkSession, table, keys, merge_after=1 if available_now else 16)
    w = changes.writeStream.outputMode("update").foreachBatch(target.upsert).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")).start()
