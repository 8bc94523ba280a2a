"""Parquet tables with atomic commits and no deletes.

A table is a folder with a ``data`` sub-folder of Parquet files and a
``_commits`` folder of numbered manifests. Each manifest lists the data
folders that make up one version of the table, plus its schema. Every write
puts its rows in new folders and then renames the next manifest into
place without overwriting, which is the only step that must be atomic. So:

* readers always see a whole version, never a running or failed write;
* replacing a table, rewriting some of its partitions and appending a
  batch all leave earlier files in place (an earlier version stays
  readable; removing unreferenced folders is an operator's choice);
* appending a batch twice under the same batch id adds it once, so replays
  after a failure are safe;
* merging the many small files of a long-running stream is one more commit,
  while others go on appending.

The manifest is read and written with the Hadoop file-system API, so any
file system Spark writes to works.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"
_DATA = "data"
# Helper partition columns that name a write; never part of the table.
_VERSION = "version_"
_BATCH = "lote_"

Completion = Callable[[DataFrame], DataFrame]


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def _committed(spark: SparkSession, root: str) -> list[int]:
    fs, hpath = _fs(spark, f"{root}/{_COMMITS}")
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath)]
    return sorted(int(n) for n in names if n.isdigit())


def _read_manifest(spark: SparkSession, root: str, version: int) -> dict:
    return _read_json(spark, f"{root}/{_COMMITS}/{version:012d}")


def _read_json(spark: SparkSession, path: str) -> dict:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Structured Streaming stored in a checkpoint folder."""
    return _read_json(spark, f"{checkpoint}/metadata")["id"]


def _manifest(spark: SparkSession, root: str) -> tuple[int, dict | None]:
    versions = _committed(spark, root)
    if not versions:
        return 0, None
    return versions[-1], _read_manifest(spark, root, versions[-1])


def _commit(spark: SparkSession, root: str, version: int, manifest: dict) -> None:
    """Write the manifest under a temporary name and rename it into place.

    A crash leaves at most an unread temporary file. Raises ``CommitConflict``
    if another writer took this version.
    """
    final = f"{root}/{_COMMITS}/{version:012d}"
    fs, draft = _fs(spark, f"{root}/{_COMMITS}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(json.dumps(manifest, sort_keys=True).encode("utf-8")))
    finally:
        out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    _, hpath = _fs(spark, final)
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(hpath.toUri(), spark._jsc.hadoopConfiguration()).rename(draft, hpath, no_options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" not in str(error.java_exception):
            raise
        raise CommitConflict(final) from error


def table_exists(spark: SparkSession, root: str) -> bool:
    return bool(_committed(spark, root))


def _written_folders(spark: SparkSession, root: str, pattern: str) -> list[str]:
    fs, hpath = _fs(spark, f"{root}/{_DATA}/{pattern}")
    statuses = fs.globStatus(hpath) or []
    marker = f"/{_DATA}/"
    # Partition folders are named key=value, never plain "data", so the last
    # "/data/" in a path is the table's own data folder.
    return sorted(s.getPath().toString().rsplit(marker, 1)[1] for s in statuses)


def _write_parts(
    df: DataFrame, root: str, partition_by, cluster_by, helper: str, token: str, complete: Completion | None = None
) -> list[str]:
    """Write ``df`` under new folders tagged ``helper=token``; return them."""
    # Rebalance on the partition columns: adaptive execution splits a hot
    # partition over several tasks instead of one.
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if complete:
        out = complete(out)
    out = out.withColumn(helper, F.lit(token))
    if partition_by or cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    out.write.mode("append").partitionBy(*partition_by, helper).parquet(f"{root}/{_DATA}")
    depth = "/".join(["*"] * len(partition_by) + [f"{helper}={token}"])
    return _written_folders(df.sparkSession, root, depth)


def _partition_of(folder: str, partition_by) -> str:
    return "/".join(folder.split("/")[: len(partition_by)])


def replace_table(
    df: DataFrame,
    root: str,
    partition_by: tuple[str, ...] = (),
    cluster_by: tuple[str, ...] = (),
    complete: Completion | None = None,
) -> None:
    """Make ``df`` the whole new version of the table at ``root``.

    Rows are partitioned into folders by ``partition_by`` and sorted within
    each file by the partition and ``cluster_by`` columns, so a filter on
    them skips folders and row groups. ``complete`` gives the table's columns
    from those of ``df``, row by row, after the rows were shuffled to their
    folders; what it adds is not shuffled.
    """
    spark = df.sparkSession
    version, _ = _manifest(spark, root)
    token = f"{version + 1}-{uuid.uuid4().hex[:8]}"
    folders = _write_parts(df, root, tuple(partition_by), tuple(cluster_by), _VERSION, token, complete)
    schema = (complete(df) if complete else df).schema
    manifest = {"schema": schema.json(), "partition_by": list(partition_by), "parts": folders, "batches": []}
    _commit(spark, root, version + 1, manifest)


def overwrite_partitions(
    df: DataFrame,
    root: str,
    partition_by: tuple[str, ...],
    cluster_by: tuple[str, ...] = (),
    complete: Completion | None = None,
) -> None:
    """Replace only the partitions that ``df`` has rows for; keep the rest.

    The table must exist or is created; ``df`` may read the table itself,
    since nothing it reads is removed. ``complete`` is as for ``replace_table``.
    """
    spark = df.sparkSession
    version, old = _manifest(spark, root)
    if old is None:
        replace_table(df, root, partition_by, cluster_by, complete)
        return
    if list(partition_by) != old["partition_by"]:
        raise ValueError(f"table {root} is partitioned by {old['partition_by']}, not {list(partition_by)}")
    token = f"{version + 1}-{uuid.uuid4().hex[:8]}"
    folders = _write_parts(df, root, tuple(partition_by), tuple(cluster_by), _VERSION, token, complete)
    touched = {_partition_of(f, partition_by) for f in folders}
    kept = [f for f in old["parts"] if _partition_of(f, partition_by) not in touched]
    manifest = dict(old, parts=sorted(kept + folders))
    _commit(spark, root, version + 1, manifest)


def append_batch(df: DataFrame, root: str, batch_id: str | None = None, partition_by: tuple[str, ...] = ()) -> bool:
    """Append ``df`` as one batch; a batch id seen before is skipped.

    With ``partition_by`` the batch's rows go to folders by those columns,
    so readers filtering on them skip other folders. Returns True when rows
    were committed, False when the batch was already in the table.
    """
    spark = df.sparkSession
    version, old = _manifest(spark, root)
    batch = batch_id or uuid.uuid4().hex
    if old is not None and batch in old["batches"]:
        return False
    if old is not None and list(partition_by) != old["partition_by"]:
        raise ValueError(f"table {root} is partitioned by {old['partition_by']}, not {list(partition_by)}")
    token = f"{version + 1}-{uuid.uuid4().hex[:8]}"
    folders = _write_parts(df, root, tuple(partition_by), (), _BATCH, token)
    while True:
        base = old or {"schema": df.schema.json(), "partition_by": list(partition_by), "parts": [], "batches": []}
        manifest = dict(base, parts=sorted(base["parts"] + folders), batches=base["batches"] + [batch])
        try:
            _commit(spark, root, version + 1, manifest)
            return True
        except CommitConflict:
            # Another writer was first: add the same folders to its version.
            version, old = _manifest(spark, root)
            if old is not None and batch in old["batches"]:
                return False


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    _, manifest = _manifest(spark, root)
    if manifest is None:
        raise FileNotFoundError(f"no committed version of table {root}")
    return _read_parts(spark, root, manifest)


def _read_parts(spark: SparkSession, root: str, manifest: dict) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(manifest["schema"]))
    if not manifest["parts"]:
        return spark.createDataFrame([], schema)
    helpers = [T.StructField(_VERSION, T.StringType()), T.StructField(_BATCH, T.StringType())]
    data = f"{root}/{_DATA}"
    paths = [f"{data}/{p}" for p in manifest["parts"]]
    partitioned = {p.split("=", 1)[0] for p in manifest["parts"][0].split("/")}
    fields = [f for f in schema.fields if f.name not in partitioned]
    fields += [f for f in schema.fields if f.name in partitioned]
    fields += [h for h in helpers if h.name in partitioned]
    frame = spark.read.schema(T.StructType(fields)).option("basePath", data).parquet(*paths)
    return frame.select(*schema.fieldNames())


def create_live_view(spark: SparkSession, name: str, root: str) -> None:
    """Name a view that always shows the newest version of the table at ``root``.

    The view is kept as SQL text, so each query looks up the newest manifest and
    lists the data folders anew. It filters on partition columns, so files of
    older versions are not read. All writes to the table must be of one kind:
    whole or partial replacements, or appends.
    """
    _, manifest = _manifest(spark, root)
    if manifest is None or not manifest["parts"]:
        raise FileNotFoundError(f"no rows in table {root}; its folders tell the view how it is partitioned")
    levels = [level.split("=", 1)[0] for level in manifest["parts"][0].split("/")]
    folder = ", ".join(f"concat('{c}=', coalesce(cast(`{c}` AS string), '__HIVE_DEFAULT_PARTITION__'))" for c in levels)
    fields = T.StructType.fromJson(json.loads(manifest["schema"])).fields
    columns = ", ".join(f"cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
    newest = f"SELECT explode(max_by(parts, _metadata.file_name)) AS part FROM json.`{root}/{_COMMITS}`"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT {columns} FROM parquet.`{root}/{_DATA}` "
        f"WHERE `{levels[-1]}` IN (SELECT regexp_extract(part, '[^=]*$', 0) FROM ({newest})) "
        f"AND concat_ws('/', {folder}) IN (SELECT part FROM ({newest}))"
    )


def compact_table(spark: SparkSession, root: str, file_bytes: int = 128 << 20) -> int:
    """Merge the small appended folders of an unpartitioned table; return how many were merged.

    Folders under half of ``file_bytes`` are read and written again as files of
    about that size, and one commit puts the new folder in place of the old ones.
    Rows appended meanwhile stay: if another commit came first, the exchange is
    made on top of it, and given up if that commit took one of the old folders.
    A run that dies leaves at most a folder that no version names. Batch ids are
    kept, so a stream that replays a batch still adds nothing.
    """
    version, old = _manifest(spark, root)
    if old is None or old["partition_by"]:
        raise ValueError(f"{root} is not an unpartitioned table")
    sizes = {}
    for part in old["parts"]:
        fs, path = _fs(spark, f"{root}/{_DATA}/{part}")
        sizes[part] = fs.getContentSummary(path).getLength()
    small = {part for part, size in sizes.items() if part.startswith(f"{_BATCH}=") and size < file_bytes / 2}
    if len(small) < 2:
        return 0
    files = max(1, round(sum(sizes[part] for part in small) / file_bytes))
    rows = _read_parts(spark, root, dict(old, parts=sorted(small))).coalesce(files)
    merged = _write_parts(rows, root, (), (), _BATCH, f"{version + 1}-{uuid.uuid4().hex[:8]}")
    while small <= set(old["parts"]):
        try:
            _commit(spark, root, version + 1, dict(old, parts=sorted(set(old["parts"]) - small) + merged))
            return len(small)
        except CommitConflict:
            version, old = _manifest(spark, root)
    return 0


def read_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The table at ``root``, or an empty frame with ``schema`` when absent."""
    if not table_exists(spark, root):
        return spark.createDataFrame([], schema)
    return read_table(spark, root)
