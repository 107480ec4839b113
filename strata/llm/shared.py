"""Helpers the operators share: scratch tables, files that every executor sees,
rows picked by such files, and sums of vectors."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.scratch import checkpoint_folder

DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def scratch_folder(spark: SparkSession) -> str:
    """A new folder name below the session's checkpoint folder, which the driver
    and all executors share."""
    return f"{checkpoint_folder(spark)}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it. Spark drops
    the shuffle files of the write at once, as nothing reads them again."""
    path = scratch_folder(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(DROP_SHUFFLES, None)
    conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(DROP_SHUFFLES) if before is None else conf.set(DROP_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Have jobs run in this block send Python workers rows in batches of about ``size``.
    Spark and the worker both hold a batch, which matters where single rows are large."""
    before = spark.conf.get(BATCH_BYTES, None)
    spark.conf.set(BATCH_BYTES, size)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES) if before is None else spark.conf.set(BATCH_BYTES, before)


def _filesystem(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri) if urlparse(uri).scheme else (pafs.LocalFileSystem(), uri)


def write_shared(uri: str, parts: Iterator[bytes]) -> None:
    """Write a file of the shared folder from a task. The file appears whole under
    its name, so a task that is run again replaces it by the same content."""
    fs, path = _filesystem(uri)
    fs.create_dir(os.path.dirname(path), recursive=True)
    attempt = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(attempt) as out:
        for part in parts:
            out.write(part)
    fs.move(attempt, path)


def map_shared(uri: str, dtype: np.dtype | str) -> np.ndarray:
    """Memory-map a file of the shared folder. Where the folder is no mounted file
    system, the file is first copied into an unnamed temporary file, which
    vanishes with the worker."""
    fs, path = _filesystem(uri)
    if fs.get_file_info(path).size == 0:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    import shutil
    import tempfile

    with tempfile.TemporaryFile() as copy, fs.open_input_stream(path) as source:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return np.memmap(copy, dtype, "r")


def sorted_ids(docs: DataFrame) -> list[tuple[int, int, str]]:
    """Write the distinct ids to shared files, each a sorted range of them. Returns the
    least id, the largest id and the file of each range."""
    folder = scratch_folder(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.concatenate([np.empty(0, "<i8"), *(batch["doc_id"].to_numpy() for batch in batches)]).astype("<i8")
        if len(ids):
            path = f"{folder}/ids-{ids[0]}"
            write_shared(path, iter([ids.tobytes()]))
            yield pa.RecordBatch.from_pydict({"least": [int(ids[0])], "largest": [int(ids[-1])], "path": [path]})

    ids = docs.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    ranges = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, "least long, largest long, path string")
    return sorted(tuple(r) for r in ranges.collect())


def among(ids: pa.Array, ranges: list[tuple[int, int, str]], files: dict[str, np.ndarray]) -> np.ndarray:
    """Which ids lie in the ranges' files. ``files`` keeps those mapped so far."""
    found = ids.is_valid().to_numpy(zero_copy_only=False)
    values = ids.fill_null(0).to_numpy()
    at = np.searchsorted(np.array([r[0] for r in ranges], np.int64), values, "right") - 1
    found &= at >= 0
    for k in np.unique(at[found]):
        path, rows = ranges[k][2], np.flatnonzero(found & (at == k))
        if path not in files:
            files[path] = map_shared(path, "<i8")
        place = np.minimum(np.searchsorted(files[path], values[rows]), len(files[path]) - 1)
        found[rows] = files[path][place] == values[rows]
    return found


def rows_among(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id ``wanted`` has as well. They are picked where they
    lie: only the wanted ids are sorted and shared, so other texts are never shuffled."""
    ranges = sorted_ids(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[str, np.ndarray] = {}
        for batch in batches:
            yield batch.filter(pa.array(among(batch["doc_id"], ranges, files)))

    return docs.mapInArrow(pick, docs.schema)


def sum_vectors(parts: DataFrame, dtype: str = "<f8") -> DataFrame:
    """Add up vectors given as (chunk INT, values BINARY), one sum per chunk.

    Each reducer adds the vectors as they stream in, so it holds one vector per
    chunk however many tasks sent one."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, values in zip(batch["chunk"], batch["values"]):
                vector = np.frombuffer(values, dtype)
                sums[chunk] = sums[chunk] + vector if chunk in sums else vector
        yield pd.DataFrame({"chunk": list(sums), "values": [v.tobytes() for v in sums.values()]})

    return parts.repartition("chunk").mapInPandas(add, "chunk int, values binary")


def collect_vector(parts: DataFrame, dtype: str = "<f8") -> np.ndarray:
    """The summed chunks of ``sum_vectors`` as one array. Its size is fixed by the
    caller's number of buckets, not by the data."""
    rows = sorted(sum_vectors(parts, dtype).collect(), key=lambda r: r["chunk"])
    return np.concatenate([np.frombuffer(r["values"], dtype) for r in rows]) if rows else np.empty(0, dtype)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def learns_from(doc_id: str, folds: int, held_out: int) -> Column:
    """True where a row belongs to the training folds: the CRC-32 of the id as text,
    modulo ``folds``, is not ``held_out``. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds != held_out


def ranked(df: DataFrame, key: str, order: list[str], name: str, rows_per_part: int = 500_000) -> DataFrame:
    """Number the rows of each ``key`` from 0, in an order that reruns repeat.

    Rows are spread by a hash of ``order`` over parts of bounded size; each part is
    numbered alone and moved up by the sizes of the parts before it, so a key that
    holds most rows is still shared out. ``df`` is read several times: store it first."""
    parts = 1 + df.count() // rows_per_part
    spread = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spread.groupBy(key, "_part").agg(F.count("*").alias("_rows"))
    sizes = sizes.select(key, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy(key, "_part").orderBy(*order)) - 1
    return spread.withColumn(name, number).join(sizes, [key, "_part"]).withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")
