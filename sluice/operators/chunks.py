"""Cut delimited files into k chunk files of equal row count, in order, each with a header.

With n records, size = ceil(n / k) and record i (0-based) goes to chunk floor(i / size) + 1;
trailing chunks may hold only the header. Records are numbered per file first (see
``scan.number_records``), so the cut needs no global sort and no single task sees a
whole file. A very large chunk is written by several tasks, as a folder of ordered parts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import session as S

ROWS_PER_PART = 1_000_000
CHUNKS_PER_TASK = 100
RENAMES_AT_ONCE = 16


def assign_chunks(records: DataFrame, k: int, seq: str = "seq") -> DataFrame:
    """Add ``chunk`` (1..k) and ``chunk_row`` (from 0 in each chunk) to numbered records, per ``rel_path``."""
    sizes = records.groupBy("rel_path").agg(F.count(F.lit(1)).alias("_n"))
    sized = records.join(sizes.select("rel_path", F.greatest(F.ceil(F.col("_n") / F.lit(k)), F.lit(1)).alias("_size")), "rel_path")
    chunk = (F.floor(F.col(seq) / F.col("_size")) + 1).cast("int")
    return sized.withColumn("chunk", chunk).withColumn("chunk_row", F.col(seq) % F.col("_size")).drop("_size")


def chunk_counts(records: DataFrame, files: DataFrame, k: int) -> DataFrame:
    """Rows per (rel_path, chunk) for chunks 1..k of every file, empty chunks included."""
    all_chunks = files.select("rel_path", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("chunk"))
    counts = records.groupBy("rel_path", "chunk").agg(F.count(F.lit(1)).alias("rows"))
    return all_chunks.join(counts, ["rel_path", "chunk"], "left").select(
        "rel_path", F.col("chunk").cast("int"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def write_chunks(
    spark: SparkSession,
    chunked: DataFrame,
    files: DataFrame,
    columns: list[str],
    k: int,
    out_dir: str,
    prefix: str,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Write ``<out_dir>/<file n>/<prefix>_<chunk>.csv`` for chunks 1..k of every file.

    A chunk of up to ``rows_per_part`` records is one file. A larger one is a folder of that name
    with files ``part-00000.csv`` and so on, each written by a task of its own, holding the next
    records in order and starting with the header; Spark reads the folder like a single file.
    Hadoop renames give the files their names. Chunks without records hold the header alone.
    """
    ids = files.select("rel_path").distinct().withColumn("_file", F.dense_rank().over(Window.orderBy("rel_path")))
    chunks = ids.count() * k
    staged = S.work_dir(spark, "chunks")
    place = ["_chunk", "_part"]
    number = (F.col("_file") - 1) * k + F.col("chunk") - 1
    data = chunked.join(ids, "rel_path").withColumns({"_chunk": number, "_part": F.floor(F.col("chunk_row") / rows_per_part)})
    # A given number of tasks stays as it is, while small data would else go to a few tasks with very many files each.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chunks // CHUNKS_PER_TASK))
    (
        data.repartition(tasks, *place)
        .sortWithinPartitions(*place, "chunk_row")
        .select(*place, *[F.col(f"`{c}`") for c in columns])
        .write.partitionBy(*place)
        .options(**S.MOVED_BY_TASKS)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .csv(staged)
    )
    parts: dict[int, dict[int, str]] = {}
    for r in S.listed_files(spark, staged).collect():
        chunk, part = (int(folder.rsplit("=", 1)[-1]) for folder in r["path"].split("/")[-3:-1])
        parts.setdefault(chunk, {})[part] = r["path"]
    fs = S.hadoop_fs(spark, out_dir)
    header = ",".join(columns) + "\n"

    def name_file(file: int) -> None:
        target = f"{out_dir.rstrip('/')}/{file + 1}"
        fs.mkdirs(S.hadoop_path(spark, target))
        for c in range(k):
            name = f"{target}/{prefix}_{c + 1}.csv"
            written = parts.get(file * k + c, {})
            if not written:
                S.write_marker(spark, name, header)
            elif len(written) > 1:
                fs.mkdirs(S.hadoop_path(spark, name))
            for n, path in written.items():
                goal = name if len(written) == 1 else f"{name}/part-{n:05d}.csv"
                fs.rename(S.hadoop_path(spark, path), S.hadoop_path(spark, goal))

    with ThreadPoolExecutor(RENAMES_AT_ONCE) as pool:
        list(pool.map(name_file, range(chunks // k)))
    S.delete_own(spark, staged)
