"""Landing folders and the file manifest.

A landing folder is named by a URI (``abfss://``, ``s3a://``, ``gs://``, ``hdfs://`` or a
plain path). Spark's Hadoop connectors resolve the scheme, so one ``binaryFile`` scan lists
and reads any of them. Where a store is reached through a different location (a mount, a
mirror, a local copy), ``LandingFolder.location`` names it while reports keep the URI.

The manifest is one distributed pass over the folder: for each file it gives the name,
size, SHA-256 of the full bytes, the first four bytes and the first non-blank line, and
drops the bytes. Everything later (skip, format, schema grouping) works on this small
frame. A load keeps it in the driver's memory while it has few files; of longer lists only
file paths reach the driver, to be handed to a reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import session as S
from sluice.functions import files as FF
from sluice.functions.files import escape_glob
from sluice.sources.large_files import parquet_schema, stream_digests
from sluice.sources.versions import listed_versions, version_frame

#: Spark reads larger files only line by line.
ONE_VALUE_BYTES = 2**31 - 1


@dataclass(frozen=True)
class LandingFolder:
    """A landing folder: its URI, and where Spark reads it (the URI itself by default)."""

    uri: str
    location: str | None = None

    @property
    def read_location(self) -> str:
        return self.location or self.uri


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path, as Spark reports file paths under it."""
    fs = S.hadoop_fs(spark, path)
    return str(fs.makeQualified(S.hadoop_path(spark, path)).toString())


MANIFEST_COLUMNS = [
    "landing_uri",
    "rel_path",
    "file_name",
    "scheme",
    "size_bytes",
    "modification_time",
    "content_hash",
    "magic",
    "first_line",
    "path",
    "file_path",
]


def list_files(
    spark: SparkSession,
    folder: LandingFolder,
    pattern: str = "*",
    recursive: bool = True,
    with_content: bool = False,
    footers: bool = False,
    charset: str = "UTF-8",
) -> DataFrame:
    """One row per visible, non-empty file below a landing folder whose base name matches ``pattern``.

    Files whose names start with ``.`` or ``_`` are not listed, nor are empty files.
    Folders are listed at every depth, whatever their scheme, unless ``recursive`` is off. A folder that does not exist raises an error.
    Files over 2 GiB are hashed as they are read; their ``content`` is null.
    """
    location = folder.read_location
    if not S.path_exists(spark, location):
        raise FileNotFoundError(f"landing folder does not exist: {folder.uri}")
    root = qualified(spark, location).rstrip("/") + "/"
    return _manifest(S.load_listed(spark, _reader(spark, pattern, recursive), location), folder, root, with_content, footers, charset)


def _reader(spark: SparkSession, pattern: str, recursive: bool):
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(bool(recursive)).lower())
    if pattern and pattern != "*":
        reader = reader.option("pathGlobFilter", pattern)
    return reader


def _manifest(raw: DataFrame, folder: LandingFolder, root: str, with_content: bool, footers: bool, charset: str = "UTF-8") -> DataFrame:
    """The manifest of the files of a ``binaryFile`` frame."""
    small = raw.filter((F.col("length") > 0) & (F.col("length") <= ONE_VALUE_BYTES))
    small = small.select(*_manifest_columns(raw, folder, root, with_content, footers, charset))
    large = raw.filter(F.col("length") > ONE_VALUE_BYTES).select("path", "length", "modificationTime", FF.file_meta(raw, "file_path").alias("file_path"))
    found = large.select("path", "length").collect()
    if not found:
        return small
    spark = raw.sparkSession
    digests = stream_digests(spark, [r["path"] for r in found], max(r["length"] for r in found))
    rows = large.join(digests, F.xxhash64("file_path") == F.col("file")).withColumn("content", F.col("head"))
    cols = _manifest_columns(rows, folder, root, False, False, charset, F.col("content_hash"), F.col("file_path"))
    if with_content:
        cols.append(F.lit(None).cast("binary").alias("content"))
    if footers:
        tables = [r["path"] for r in rows.filter(FF.magic_hex(F.col("content")) == FF.PARQUET_MAGIC_HEX).select("path").collect()]
        schemas = spark.createDataFrame([(p, parquet_schema(spark, escape_glob(p))) for p in tables], "path string, parquet_schema string")
        rows = rows.join(schemas, "path", "left")
        cols.append(F.col("parquet_schema"))
    return small.unionByName(rows.select(*cols))


def _manifest_columns(
    raw: DataFrame,
    folder: LandingFolder,
    root: str,
    with_content: bool,
    footers: bool,
    charset: str = "UTF-8",
    content_hash: Column | None = None,
    file_path: Column | None = None,
) -> list:
    cols = [
        F.lit(folder.uri).alias("landing_uri"),
        F.expr(f"substring(path, {len(root) + 1})").alias("rel_path"),
        FF.base_name(F.col("path")).alias("file_name"),
        FF.uri_scheme(F.lit(folder.uri)).alias("scheme"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modification_time"),
        (FF.sha256_hex(F.col("content")) if content_hash is None else content_hash).alias("content_hash"),
        FF.magic_hex(F.col("content")).alias("magic"),
        FF.first_line(F.col("content"), charset).alias("first_line"),
        F.col("path"),
        (FF.file_meta(raw, "file_path") if file_path is None else file_path).alias("file_path"),
    ]
    if with_content:
        cols.append(F.col("content"))
    if footers:
        from sluice.operators.parquet_schema import footer_tail, parquet_schema_json

        cols.append(parquet_schema_json(footer_tail(magic=FF.magic_hex(F.col("content")))).alias("parquet_schema"))
    return cols


def list_file_status(spark: SparkSession, folder: LandingFolder, pattern: str = "*", recursive: bool = True) -> DataFrame:
    """Path, size, modification time and reader path of the folder's files; reads no contents."""
    raw = S.load_listed(spark, _reader(spark, pattern, recursive), folder.read_location)
    return raw.filter(F.col("length") > 0).select(
        "path",
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modification_time"),
        FF.file_meta(raw, "file_path").alias("file_path"),
    )


CACHE_KEY = ["path", "size_bytes", "version"]
CACHED_COLUMNS = ["content_hash", "magic", "first_line", "parquet_schema"]
CACHE_SCHEMA = (
    "path string, size_bytes bigint, version string, "
    "content_hash string, magic string, first_line string, parquet_schema string"
)


def list_files_cached(
    spark: SparkSession,
    folder: LandingFolder,
    cache_location: str,
    pattern: str = "*",
    recursive: bool = True,
    charset: str = "UTF-8",
    found: list[tuple[str, str | None]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The manifest (with footers), reading and hashing only files not seen before.

    A file is known when the cache at ``cache_location`` holds its path with the same size
    and version tag (see ``sluice.sources.versions``); its hash, first bytes, first line and
    footer schema then come from the cache and its bytes are not read again. A file written
    again is read again, even if its size and modification time are as before. ``found`` are the folder's
    ``listed_versions`` where the caller has them already.
    Returns (manifest, new cache rows); append the latter with ``append_manifest_cache``
    once the run has committed.
    """
    location = folder.read_location
    if not S.path_exists(spark, location):
        raise FileNotFoundError(f"landing folder does not exist: {folder.uri}")
    root = qualified(spark, location).rstrip("/") + "/"
    found = listed_versions(spark, location) if found is None else found
    versions = version_frame(spark, found)
    listing = list_file_status(spark, folder, pattern, recursive).join(versions, "path", "left")
    if S.has_data_files(spark, cache_location):
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_location).filter("version IS NOT NULL").dropDuplicates(CACHE_KEY)
        listing = S.materialize(listing.join(cache, CACHE_KEY, "left"), "listing", len(found))
    else:
        cache = None
    frames = []
    fresh = None
    new_paths = None if cache is None else [escape_glob(r["path"]) for r in listing.filter("content_hash IS NULL").select("path").collect()]
    if new_paths is None or new_paths:
        raw = _reader(spark, pattern, recursive).load(location) if new_paths is None else S.load_listed(spark, spark.read.format("binaryFile"), new_paths)
        read = S.materialize(_manifest(raw, folder, root, False, True, charset), "manifest", len(found if new_paths is None else new_paths))
        fresh = read.join(versions, "path", "left")
        frames.append(read)
    if cache is not None:
        meta = listing.filter("content_hash IS NOT NULL").withColumn("_rel", F.expr(f"substring(path, {len(root) + 1})"))
        frames.append(
            meta.select(
                F.lit(folder.uri).alias("landing_uri"),
                F.col("_rel").alias("rel_path"),
                FF.base_name(F.col("path")).alias("file_name"),
                FF.uri_scheme(F.lit(folder.uri)).alias("scheme"),
                "size_bytes",
                "modification_time",
                "content_hash",
                "magic",
                "first_line",
                "path",
                "file_path",
                "parquet_schema",
            )
        )
    if not frames:
        return list_files(spark, folder, pattern, recursive, footers=True).limit(0), None
    manifest = frames[0]
    for f in frames[1:]:
        manifest = manifest.unionByName(f)
    return manifest, fresh


def append_manifest_cache(fresh: DataFrame | None, cache_location: str) -> None:
    if fresh is None:
        return
    fresh.filter("version IS NOT NULL").select(*CACHE_KEY, *CACHED_COLUMNS).coalesce(1).write.mode("append").parquet(cache_location)


def list_folders(
    spark: SparkSession,
    folders: list[LandingFolder],
    pattern: str = "*",
    recursive: bool = True,
    footers: bool = False,
) -> DataFrame:
    """The manifests of several folders, as one frame."""
    frames = [list_files(spark, f, pattern, recursive, footers=footers) for f in folders]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def folder_summary(manifest: DataFrame) -> DataFrame:
    """Files and bytes per landing folder, with the scheme the URI names."""
    return manifest.groupBy("landing_uri", "scheme").agg(
        F.count("*").alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )
