"""State kept by streaming jobs between micro-batches, next to their checkpoints.

Stateful ``foreachBatch`` jobs write each batch's state as a new folder named after the
batch id (``batch=<id>-<token>``); a batch reads the newest complete state of an
earlier batch. A batch that is replayed after a failure therefore recomputes the same
state from the same predecessor, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickflow.functions.hashing import fresh_seed


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def persistent_seed(spark: SparkSession, path: str, seed: int | None = None) -> str:
    """The seed stored at ``path``, created on first use (``seed`` or a fresh secret one).

    A restarted stream reads the same seed back, so replayed rows draw the same values.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        stream = fs.open(hpath)
        try:
            data = bytearray()
            while True:
                b = stream.read()
                if b < 0:
                    break
                data.append(b)
        finally:
            stream.close()
        return data.decode("utf-8").strip()
    value = str(fresh_seed() if seed is None else seed)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(value.encode("utf-8")))
    finally:
        out.close()
    return value


class Retained:
    """State folders written by one run of a query, pruned to the newest ``keep``.

    Only folders this object recorded - written by the same run - are ever removed, so
    a long-running stream does not accumulate one state folder per batch, while earlier
    runs' folders and everything else stay untouched.
    """

    def __init__(self, spark: SparkSession, keep: int = 2):
        self.spark, self.keep, self.paths = spark, keep, []

    def add(self, path: str) -> None:
        self.paths.append(path)
        while len(self.paths) > self.keep:
            old = self.paths.pop(0)
            fs, hpath = _fs(self.spark, old)
            fs.delete(hpath, True)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:020d}-{uuid.uuid4().hex[:8]}"


def latest_state(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Newest complete state folder below ``root`` (optionally of a batch before ``before``)."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return None
    best = None
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        bid = int(name[len("batch="):].split("-")[0])
        if before is not None and bid >= before:
            continue
        if not fs.exists(status.getPath().suffix("/_SUCCESS")):
            continue
        if best is None or bid > best[0]:
            best = (bid, status.getPath().toString())
    return best[1] if best else None


def read_latest(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    path = latest_state(spark, root, before)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def all_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of the outputs of all complete batches, one folder per batch id.

    A batch written twice (a replay after a failure) is read once: the first complete
    folder of each batch id.
    """
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return spark.createDataFrame([], schema)
    chosen: dict[int, str] = {}
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            bid = int(name[len("batch="):].split("-")[0])
            path = status.getPath().toString()
            chosen[bid] = min(path, chosen.get(bid, path))
    if not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[chosen[b] for b in sorted(chosen)])
