"""Reading monthly ZIP archives straight from storage.

The archives are listed with Spark's ``binaryFile`` source (paths, sizes and
modification times only; file contents are not read by the listing). Each
chosen archive's directory is then read in its own task, giving one row per
member; the member list is repartitioned so members are read in parallel,
each task seeking to its member inside the archive. Only member names cross
the shuffle; member bytes go straight from storage into the decoder, a piece
at a time.

The member list has the layout of the member table (object_key, member_index,
member_name, member_modified) with the archive's path in place of the content,
and the decoder takes either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("etag", T.StringType()),
        T.StructField("storage_class", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)

MEMBER_LIST = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("member_index", T.IntegerType()),
        T.StructField("member_name", T.StringType()),
        T.StructField("member_modified", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
    ]
)


def _qualified(root: str) -> str:
    root = root.rstrip("/")
    if root.startswith("file:"):
        return "file:/" + root[len("file:"):].lstrip("/")
    if root.startswith("/"):
        return "file:" + root
    return root


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` (recursively) as a bucket listing row, with its path.

    ``key`` is the path relative to ``root``. Spark's file listing skips
    names starting with '_' or '.'.
    """
    prefix = _qualified(root) + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "modificationTime", "length")
    return files.select(
        F.when(F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(F.col("path")).alias("key"),
        F.col("modificationTime").alias("last_modified"),
        F.col("length").alias("size_bytes"),
        F.lit(None).cast("string").alias("etag"),
        F.lit(None).cast("string").alias("storage_class"),
        "path",
    )


def storage_locator():
    """A function from a storage path to its file system and the path in it; self-contained for executors."""

    def locate(path: str) -> tuple:
        import pyarrow.fs as pafs

        if path.startswith("file:"):
            return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
        # Spark lists buckets as s3a: or s3n:, the file system library knows them as s3:.
        scheme, _, rest = path.partition(":")
        return pafs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else path)

    return locate


def _opener():
    """A function opening a storage path as a seekable file."""
    locate = storage_locator()

    def open_path(path: str):
        fs, inner = locate(path)
        return fs.open_input_file(inner)

    return open_path


def _directory_reader():
    open_path = _opener()

    def read(batches):
        import datetime as dt
        import zipfile

        import pyarrow as pa

        for batch in batches:
            keys, paths = batch.column("key").to_pylist(), batch.column("path").to_pylist()
            for key, path in zip(keys, paths):
                with open_path(path) as handle, zipfile.ZipFile(handle) as archive:
                    infos = archive.infolist()
                yield pa.RecordBatch.from_pydict(
                    {
                        "object_key": [key] * len(infos),
                        "member_index": list(range(len(infos))),
                        "member_name": [i.filename for i in infos],
                        "member_modified": [dt.datetime(*i.date_time) for i in infos],
                        "path": [path] * len(infos),
                    },
                    schema=pa.schema(
                        [
                            ("object_key", pa.string()),
                            ("member_index", pa.int32()),
                            ("member_name", pa.string()),
                            ("member_modified", pa.timestamp("us")),
                            ("path", pa.string()),
                        ]
                    ),
                )

    return read


def list_members(archives: DataFrame) -> DataFrame:
    """One row per member of each archive (key, path), in archive order; reads only ZIP directories."""
    return archives.select("key", "path").mapInArrow(_directory_reader(), MEMBER_LIST)


def member_opener():
    """A function opening the ZIP member that a row of a member list names, to be read from start to end."""
    open_path = _opener()

    def open_member(batch, i: int):
        import contextlib
        import zipfile

        @contextlib.contextmanager
        def opened():
            with open_path(batch.column("path")[i].as_py()) as handle, zipfile.ZipFile(handle) as archive:
                with archive.open(archive.infolist()[batch.column("member_index")[i].as_py()]) as member:
                    yield member

        return opened()

    return open_member


def spread_members(members: DataFrame, partitions: int | None = None) -> DataFrame:
    """The member list dealt out so that its members are read in parallel."""
    return members.repartition(partitions or members.sparkSession.sparkContext.defaultParallelism, "object_key", "member_index")
