"""Idempotent per-batch outputs for foreachBatch sinks.

Each micro-batch writes its outputs to a fresh attempt folder and then an
empty commit marker. If a batch is run again after a failure (Spark replays
uncommitted batches with the same input), the new attempt writes its own
folder; readers take one committed attempt per batch id, so nothing is
counted twice and nothing already written is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flatstar.sources.delimited import _fs, _touch


class BatchSink:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/batch={batch_id:012d}/attempt={attempt}")
        _touch(self.spark, f"{self.root}/{name}/_commits/{batch_id:012d}/{attempt}")

    def committed(self, name: str) -> dict[int, str]:
        """Batch id -> the chosen committed attempt folder."""
        fs, hpath, _ = _fs(self.spark, f"{self.root}/{name}/_commits")
        if not fs.exists(hpath):
            return {}
        out = {}
        for batch in fs.listStatus(hpath):
            bid = batch.getPath().getName()
            attempts = sorted(a.getPath().getName() for a in fs.listStatus(batch.getPath()))
            if attempts:
                out[int(bid)] = f"{self.root}/{name}/batch={bid}/attempt={attempts[0]}"
        return out

    def read(self, name: str, schema: str, upto: int | None = None) -> DataFrame:
        paths = [p for b, p in sorted(self.committed(name).items()) if upto is None or b <= upto]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, name: str, schema: str, before: int) -> DataFrame:
        """The committed output of the newest batch id below `before` (empty when none)."""
        ids = [b for b in self.committed(name) if b < before]
        if not ids:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.committed(name)[max(ids)])
