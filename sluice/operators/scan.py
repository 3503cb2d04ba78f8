"""Permissive scans of landed files into string columns.

Every scan returns a *parsed* frame with one row per record and these columns:

* ``file_path`` - the reader's path of the source file (joins back to the manifest)
* ``block_start``, ``row_id`` - the record's split and its place there: the well-formed records
  of a split have consecutive ``row_id`` in file order, malformed ones have none
* ``_corrupt_record`` - the raw text of a malformed record, null for a good one
* ``record`` - a struct with one string field per data column, so that no data column can
  meet a working column of the same name

CSV files are grouped by their field count and delimiter, so a folder with many header
variants needs only a handful of scans: each group is read positionally and every file's
own header then names its fields. JSON is read with an all-string schema so values keep
their source text. Parquet files are grouped by footer schema so conflicting types never
meet in one read; every value is then turned into text.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import session as S
from sluice.functions import files as FF
from sluice.functions.stringify import stringify_columns
from sluice.operators.columns import ColumnNames, source_keys
from sluice.sources.landing import escape_glob

CORRUPT = "_corrupt_record"
RECORD = "record"
PARSED_KEYS = ["file_path", "block_start", "row_id"]

# Spellings of the encodings a job may name, and the Java charset Spark needs for each.
ENCODING_ALIASES = {
    "utf-8": "UTF-8",
    "utf8": "UTF-8",
    "latin-1": "ISO-8859-1",
    "latin1": "ISO-8859-1",
    "iso-8859-1": "ISO-8859-1",
    "iso8859-1": "ISO-8859-1",
    "us-ascii": "US-ASCII",
    "ascii": "US-ASCII",
}


# A column is rare if fewer than one file in so many has it.
RARE_COLUMN = 100
# Rare columns that files of one scan may have together.
RARE_COLUMNS_PER_SCAN = 200

# A line that Spark's CSV reader leaves out.
BLANK = r"^[\x00-\x20]*$"


@dataclass(frozen=True)
class CsvOptions:
    header: bool = True
    delimiter: str | None = None  # None: comma, or tab for .tsv names
    encoding: str = "utf-8"
    multiline: bool = False

    @property
    def charset(self) -> str:
        key = (self.encoding or "utf-8").strip().lower()
        return ENCODING_ALIASES.get(key, self.encoding)


@dataclass(frozen=True)
class JsonOptions:
    multiline: bool = False


def _positional_schema(width: int) -> T.StructType:
    fields = [T.StructField(f"_c{i}", T.StringType()) for i in range(width)]
    return T.StructType(fields + [T.StructField(CORRUPT, T.StringType())])


def _scan_meta(df: DataFrame) -> list:
    return [
        FF.file_meta(df, "file_path").alias("file_path"),
        FF.file_meta(df, "file_block_start").alias("block_start"),
    ]


def _row_id() -> Column:
    """Consecutive numbers of a split's well-formed records, as the reader meets them.

    The number is only drawn for such records, so malformed ones leave no gaps. A scan has to
    attach it before any join, which could change the order of its rows.
    """
    return F.when(F.col(CORRUPT).isNull(), F.monotonically_increasing_id()).alias("row_id")


def _whole_record_corrupt(data_cols: list) -> Column:
    """The corrupt-record column, tied to every data column of the read.

    A CSV reader asked for only some columns parses only those and cannot tell a short
    or long record from a good one, and Spark refuses a read of the corrupt column
    alone. Referencing every field here (in a condition that always holds but that the
    optimizer cannot fold away) makes each read parse whole records, without a cache.
    """
    probe = F.length(F.concat_ws("\u0001", *data_cols)) if data_cols else F.lit(0)
    return F.when(F.greatest(F.lit(0), probe) >= 0, F.col(CORRUPT)).alias(CORRUPT)


def _paths(rows) -> list[str]:
    return [escape_glob(r["path"]) for r in rows]


def csv_layout(manifest: DataFrame, options: CsvOptions, width: int | None = None) -> DataFrame:
    """Per file: the delimiter it is read with, its header fields and its field count.

    Without a header, ``width`` fixes the number of positional columns ``_c0 ...``.
    """
    if options.delimiter:
        delim = F.lit(options.delimiter)
    else:
        delim = F.when(FF.name_suffix(F.col("file_name")) == "tsv", F.lit("\t")).otherwise(F.lit(","))
    with_delim = manifest.withColumn("delimiter", delim)
    header = F.when(
        F.col("delimiter") == "\t", FF.split_delimited(F.col("first_line"), "\t")
    ).otherwise(FF.split_delimited(F.col("first_line"), options.delimiter or ","))
    if not options.header:
        n = width
        if n is None:
            with_delim = with_delim.withColumn("_w", F.size(header))
        else:
            with_delim = with_delim.withColumn("_w", F.lit(n))
        names = F.transform(F.sequence(F.lit(0), F.col("_w") - 1), lambda i: F.concat(F.lit("_c"), i.cast("string")))
        return with_delim.withColumn("header", names).withColumn("width", F.col("_w")).drop("_w")
    return with_delim.withColumn("header", header).withColumn("width", F.size("header"))


def field(name: str) -> Column:
    """A data column of a parsed frame, whatever characters its name holds."""
    return F.col(RECORD).getField(name)


def _record(values: list[Column], columns: list[str]) -> Column:
    """The data columns as one struct; a record without any gets a placeholder field."""
    named = [v.alias(c) for v, c in zip(values, columns)]
    return F.struct(*(named or [F.lit(None).cast("string").alias("_")])).alias(RECORD)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def union_records(parts: list[DataFrame]) -> tuple[DataFrame, list[str]]:
    """Parsed frames as one, and its data columns; those that a frame lacks are null there."""
    columns = list(dict.fromkeys(c for p in parts for c in p.schema[RECORD].dataType.names))
    null = F.lit(None).cast("string")
    aligned = [
        p.select(*PARSED_KEYS, CORRUPT, _record([field(c) if c in p.schema[RECORD].dataType.names else null for c in columns], columns))
        for p in parts
    ]
    return _union(aligned), columns


def csv_columns(manifest: DataFrame, options: CsvOptions, width: int | None = None) -> list[tuple[str, int]]:
    """Distinct (header name, occurrence) of the files, by earliest position."""
    layout = csv_layout(manifest, options, width)
    each = layout.select(F.posexplode(F.arrays_zip("header", source_keys(F.col("header")).alias("key"))).alias("pos", "c"))
    seen = each.groupBy(F.col("c.header").alias("name"), F.col("c.key.occurrence").alias("n")).agg(F.min("pos").alias("pos"))
    return [(r["name"], r["n"]) for r in sorted(seen.collect(), key=lambda r: (r["pos"], r["name"], r["n"]))]


def column_groups(manifest: DataFrame, options: CsvOptions, files: int, width: int | None = None) -> list[DataFrame]:
    """The files of a manifest in groups to scan apart, the files with common columns alone first.

    Each record of a scan carries every column of the scan, null where its file has none. A file without a
    header line names columns by the values of its first record, so such files bring ever more names. Apart from the
    others, in groups of bounded width, they don't widen all records. ``files`` is the number of files.
    """
    if files <= RARE_COLUMN:
        return [manifest]
    header = F.transform("header", F.lower)
    layout = csv_layout(manifest, options, width).select(F.xxhash64(header).alias("id"), header.alias("header"))
    headers = sorted(layout.groupBy("id").agg(F.first("header").alias("header"), F.count(F.lit(1)).alias("files")).collect())
    having: Counter = Counter()
    for h in headers:
        having.update(dict.fromkeys(h["header"] or [], h["files"]))
    groups: list[list[int]] = []
    held: set[str] = set()
    for h in headers:
        rare = {c for c in h["header"] or [] if having[c] * RARE_COLUMN < files}
        if rare:
            if not groups or len(held | rare) > RARE_COLUMNS_PER_SCAN:
                groups.append([])
                held = set()
            groups[-1].append(h["id"])
            held |= rare
    if not groups:
        return [manifest]
    marked = csv_layout(manifest, options, width).withColumn("_id", F.xxhash64(header))
    apart = [i for g in groups for i in g]
    chosen = [~F.col("_id").isin(apart), *(F.col("_id").isin(g) for g in groups)]
    parts = [marked.filter(c).select(*manifest.columns) for c in chosen]
    return parts if len(apart) < len(headers) else parts[1:]


def _without_values(spark: SparkSession, paths: list[str], delimiter: str) -> DataFrame:
    """Lines that hold delimiters but no value, where delimiters are white space.

    Spark's CSV reader takes them for blank lines and leaves them out, so they are read as text
    and count as malformed records.
    """
    df = S.load_listed(spark, spark.read.format("text"), [escape_glob(p) for p in paths])
    lines = df.filter(F.col("value").rlike(BLANK) & F.col("value").contains(delimiter))
    nothing = [F.array().cast("array<string>").alias("_fields"), F.col("value").alias(CORRUPT), F.lit(None).cast("bigint").alias("row_id")]
    return lines.select(*_scan_meta(df), *nothing)


def scan_csv(
    spark: SparkSession,
    manifest: DataFrame,
    options: CsvOptions = CsvOptions(),
    columns: list[str] | None = None,
    width: int | None = None,
    names: ColumnNames | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Permissive CSV scan of the manifest's files.

    A record whose field count differs from its file's header is malformed, as is a tab-separated
    one without any value. ``columns``
    selects fields by header name (missing ones are null). Without it every column of every
    file is read, under the stored name that ``names`` gives it. ``tasks`` bounds the tasks per group of
    files with one layout, so that each task reads many splits where splits are small.
    """
    layout = csv_layout(manifest, options, width)
    if columns is None:
        names = names or ColumnNames()
        found = csv_columns(manifest, options, width)
        names.add(found)
        by_name = {names.of(*c): (c[0].lower(), c[1]) for c in found}
        columns = list(by_name)
        wanted = [F.struct(F.lit(n).alias("name"), F.lit(i).alias("occurrence")) for n, i in by_name.values()]
        own = source_keys(F.col("header"))
    else:
        wanted, own = [F.lit(c) for c in columns], F.col("header")
    # Where each wanted column stands in a file is settled once per file, not per record.
    places = F.transform(F.array(*wanted), lambda c: F.array_position(own, c).cast("int") - 1)
    groups: dict[tuple[int, str], list[str]] = {}
    for f in layout.select("path", "width", "delimiter").collect():
        groups.setdefault((int(f["width"]), f["delimiter"]), []).append(f["path"])
    if not groups:
        return _empty_parsed(spark, columns)
    parts = []
    for (group_width, delimiter), paths in groups.items():
        w = max(group_width, 1)
        reader = (
            spark.read.format("csv")
            .schema(_positional_schema(w))
            .option("header", str(options.header).lower())
            .option("sep", delimiter)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("encoding", options.charset)
            .option("multiLine", str(options.multiline).lower())
        )
        df = S.load_listed(spark, reader, [escape_glob(p) for p in paths])
        fields = [F.col(f"_c{i}") for i in range(w)]
        rows = df.select(*_scan_meta(df), F.array(*fields).alias("_fields"), _whole_record_corrupt(fields)).select("*", _row_id())
        # Row ids are drawn per split before the splits are put together, so they stay the same.
        parts.append(rows.coalesce(tasks) if tasks else rows)
        if delimiter.isspace() and not options.multiline:
            parts.append(_without_values(spark, paths, delimiter))
    raw = _union(parts).join(layout.select("file_path", places.alias("_places")), "file_path")
    values = [F.get("_fields", F.get("_places", F.lit(i))) for i in range(len(columns))]
    return raw.select(*PARSED_KEYS, CORRUPT, _record(values, columns))


def _empty_parsed(spark: SparkSession, columns: list[str]) -> DataFrame:
    empty = spark.createDataFrame([], f"file_path string, block_start long, row_id long, {CORRUPT} string")
    return empty.select("*", _record([F.lit(None).cast("string")] * len(columns), columns))


def json_spellings(spark: SparkSession, manifest: DataFrame, options: JsonOptions) -> list[tuple[str, bool]]:
    """Top-level keys of all records by earliest position, each with whether some record also
    holds the key in other letters (``id`` beside ``ID``).

    Found with ``json_object_keys`` over the text of the files (a distributed distinct), so
    no schema inference runs.
    """
    records = json_texts(spark, manifest, options)
    if options.multiline:
        whole = F.ltrim("text").startswith("[")
        texts = F.when(whole, F.from_json("text", "array<string>")).otherwise(F.array("text"))
        records = records.select(F.explode(texts).alias("text"))
    keys = records.select(F.array_distinct(F.json_object_keys("text")).alias("keys"))
    shared = F.transform(
        "keys",
        lambda k: F.struct(k.alias("key"), F.exists("keys", lambda o: (F.lower(o) == F.lower(k)) & (o != k)).alias("shared")),
    )
    each = keys.select(F.posexplode(shared).alias("pos", "c"))
    seen = each.groupBy("c.key").agg(F.min("pos").alias("pos"), F.max("c.shared").alias("shared")).collect()
    return [(r["key"], r["shared"]) for r in sorted(seen, key=lambda r: (r["pos"], r["key"]))]


def json_texts(spark: SparkSession, manifest: DataFrame, options: JsonOptions) -> DataFrame:
    """The text of each record line or, with ``multiline``, of each file; blank ones are left out."""
    df = spark.read.text(_paths(manifest.select("path").collect()), wholetext=options.multiline)
    text = F.regexp_replace("value", "^\ufeff", "")
    return df.select(*_scan_meta(df), text.alias("text")).filter(F.length(F.trim(F.translate("text", "\t\r\n", "   "))) > 0)


# A number outside strings, after everything since the last one.
JSON_NUMBER = r'\G((?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?\d[\d.eE+-]*+)'
# A marked number inside nested JSON text, or as a whole value.
MARKED_NUMBER = r'"\\u0001([-+.0-9eE]+)\\u0001"|^\x01([-+.0-9eE]+)\x01$'


def parse_json(text: Column, schema: T.DataType) -> Column:
    """``from_json`` into strings, with numbers turned into marked strings.

    ``from_json`` would write 1.50 as 1.5 and round long numbers. ``number_text`` takes the
    marks (a control character on both sides) off again.
    """
    marked = F.regexp_replace(text, F.lit(JSON_NUMBER), F.lit(r'$1"\\u0001$2\\u0001"'))
    # Named so that a key called like the usual column for corrupt records is data.
    return F.from_json(marked, schema, {"columnNameOfCorruptRecord": "\u0001"})


def number_text(value: Column) -> Column:
    return F.regexp_replace(value, F.lit(MARKED_NUMBER), F.lit("$1$2"))


def is_one_json_value(text: Column) -> Column:
    """Whether a text is one complete JSON value with nothing behind it.

    Spark's JSON functions stop after the first value. Inside brackets, text behind the value
    breaks the array unless it starts by closing the bracket itself, and then it breaks the object.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(F.lit(1))
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}')))) == 2
    return in_array & (~text.contains("]") | F.coalesce(in_object, F.lit(False)))


def scan_json(
    spark: SparkSession,
    manifest: DataFrame,
    options: JsonOptions = JsonOptions(),
    columns: list[str] | None = None,
    names: ColumnNames | None = None,
) -> DataFrame:
    """Permissive JSON scan: strings unescaped, numbers as written, nested values as compact JSON.

    With ``multiline`` each file is one document (an array gives a row per element);
    otherwise each line is one object. A line or document that is anything else, or that has
    text behind its value, is malformed as a whole. ``columns`` selects keys; without it every
    key is read, under the stored name that ``names`` gives it.
    """
    if manifest.isEmpty():
        return _empty_parsed(spark, columns or [])
    if columns is None:
        names = names or ColumnNames()
        found = names.spelling_occurrences(json_spellings(spark, manifest, options))
        names.add(found)
        keys = [key for key, _ in found]
        stored = [names.of(*c) for c in found]
    else:
        keys = stored = columns
    # Keys may differ only in case, so the parsed fields are renamed by position.
    schema = T.StructType([T.StructField(k, T.StringType()) for k in keys] or [T.StructField("_", T.StringType())])
    by_place = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(schema))])
    texts = json_texts(spark, manifest, options).withColumn("_whole", is_one_json_value(F.col("text")))
    starts = F.ltrim(F.translate("text", "\t\r\n", "   "))
    if options.multiline:
        parsed = parse_json(F.col("text"), T.ArrayType(schema)).cast(T.ArrayType(by_place))
        good = F.col("_whole") & (starts.startswith("[") | starts.startswith("{"))
        rows = texts.select(*PARSED_KEYS[:2], "text", F.when(good, parsed).alias("_rows")).select(
            *PARSED_KEYS[:2],
            F.when(F.col("_rows").isNull(), F.col("text")).alias(CORRUPT),
            F.explode(F.coalesce("_rows", F.array(F.lit(None).cast(by_place)))).alias("_row"),
        )
    else:
        good = F.col("_whole") & starts.startswith("{")
        parsed = parse_json(F.col("text"), schema).cast(by_place)
        rows = texts.select(*PARSED_KEYS[:2], F.when(~good, F.col("text")).alias(CORRUPT), F.when(good, parsed).alias("_row"))
    rows = rows.select("*", _row_id())
    columns = list(dict.fromkeys(stored))
    values = [
        number_text(F.coalesce(*[F.col("_row").getField(f"_{i}") for i, s in enumerate(stored) if s == c])) for c in columns
    ]
    return rows.select(*PARSED_KEYS, CORRUPT, _record(values, columns))


def scan_parquet(
    spark: SparkSession,
    manifest: DataFrame,
    columns: list[str] | None = None,
    names: ColumnNames | None = None,
) -> DataFrame:
    """Read Parquet files whose schemas differ, one read per footer schema, as strings.

    ``manifest`` must carry ``parquet_schema`` (list the folder with ``footers=True``).
    ``columns`` selects columns by name; without it every column is read, under the stored
    name that ``names`` gives it. A file without a readable footer is one malformed record that
    names the file.
    """
    groups = manifest.groupBy("parquet_schema").agg(F.collect_list("path").alias("paths")).collect()
    damaged = any(g["parquet_schema"] is None for g in groups)
    frames = [spark.read.parquet(*[escape_glob(p) for p in g["paths"]]) for g in groups if g["parquet_schema"] is not None]
    if columns is None:
        names = names or ColumnNames()
        found = list(dict.fromkeys((c, 1) for df in frames for c in df.columns))
        names.add(found)
        columns = list(dict.fromkeys(names.of(*c) for c in found))
        stored = names.of
    else:
        stored = str
    if not groups:
        return _empty_parsed(spark, columns)
    parts = []
    if damaged:
        reason = F.concat(F.lit("not a readable Parquet file: "), F.col("file_name")).alias(CORRUPT)
        place = [F.lit(0).cast("bigint").alias("block_start"), F.lit(None).cast("bigint").alias("row_id")]
        nothing = _record([F.lit(None).cast("string")] * len(columns), columns)
        parts.append(manifest.filter(F.col("parquet_schema").isNull()).select("file_path", *place, reason, nothing))
    for df in frames:
        texts = dict(stringify_columns(df, rename=stored))
        values = [texts.get(c, F.lit(None).cast("string")) for c in columns]
        row_id = F.monotonically_increasing_id().alias("row_id")
        parts.append(df.select(*_scan_meta(df), row_id, F.lit(None).cast("string").alias(CORRUPT), _record(values, columns)))
    return _union(parts)


def record_splits(parsed: DataFrame) -> DataFrame:
    """Per split of a file: its well-formed (``good``) and malformed (``bad``) records, the first
    ``row_id`` (``first_id``) and the well-formed records in the file's earlier splits (``before``)."""
    splits = parsed.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_id"), F.count("row_id").alias("good"), F.count_if(F.col("row_id").isNull()).alias("bad")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("before", F.coalesce(F.sum("good").over(earlier), F.lit(0)))


def number_records(parsed: DataFrame, name: str = "seq", splits: DataFrame | None = None) -> DataFrame:
    """The well-formed records, numbered in each file from 0 in file order, with no gaps across splits.

    ``splits`` is the result of ``record_splits``, with further columns to attach if wanted. It has
    one row per split, so records meet it in a broadcast join and are neither shuffled nor sorted
    unless there are very many splits. A frame that is scanned again for ``splits`` must be
    cut into the same splits; write it to storage first where executors come and go.
    """
    splits = record_splits(parsed) if splits is None else splits
    seq = (F.col("row_id") - F.col("first_id") + F.col("before")).cast("bigint")
    return good(parsed).join(splits, ["file_path", "block_start"]).withColumn(name, seq).drop("first_id", "before", "good", "bad")


def good(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col(CORRUPT).isNull())


def malformed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col(CORRUPT).isNotNull())


def line_counts(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """Per file: lines, and blank lines (only white space, in ``.tsv`` files without tabs), read as splittable text."""
    paths = _paths(manifest.select("path").collect())
    if not paths:
        schema = "file_path string, lines bigint, blank bigint"
        return spark.createDataFrame([], schema)
    df = spark.read.text(paths)
    tabbed = FF.name_suffix(FF.file_meta(df, "file_name")) == "tsv"
    return df.groupBy(FF.file_meta(df, "file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("value").rlike(BLANK) & ~(tabbed & F.col("value").contains("\t"))).alias("blank"),
    )


def numbered_records(parsed: DataFrame, manifest: DataFrame, columns: list[str], seq: str = "seq") -> DataFrame:
    """Well-formed records with the file's ``rel_path`` and their 0-based number in the file."""
    rows = number_records(parsed, seq)
    return rows.join(manifest.select("file_path", "rel_path"), "file_path").select(
        "rel_path", seq, *[field(c).alias(c) for c in columns]
    )


def malformed_records(parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Malformed records with the file's ``rel_path`` and their raw text."""
    return malformed(parsed).join(manifest.select("file_path", "rel_path"), "file_path").select(
        "rel_path", F.col(CORRUPT).alias("corrupt_record")
    )


def record_counts(spark: SparkSession, parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per listed file (files with no records included): clean, corrupt and blank lines."""
    counts = parsed.groupBy("file_path").agg(
        F.count_if(F.col(CORRUPT).isNull()).alias("clean"), F.count_if(F.col(CORRUPT).isNotNull()).alias("corrupt")
    )
    blanks = line_counts(spark, manifest).select("file_path", "blank")
    return (
        manifest.select("file_path", "rel_path", "content_hash")
        .join(counts, "file_path", "left")
        .join(blanks, "file_path", "left")
        .select(
            "rel_path",
            "content_hash",
            F.coalesce("clean", F.lit(0)).cast("bigint").alias("clean"),
            F.coalesce("corrupt", F.lit(0)).cast("bigint").alias("corrupt"),
            F.coalesce("blank", F.lit(0)).cast("bigint").alias("blank"),
        )
    )
