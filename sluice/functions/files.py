"""Column expressions over file paths, names and bytes.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors that hold the bytes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Name suffixes (lower-cased, without the dot) and the format each one means.
SUFFIX_FORMATS = {
    "csv": "csv",
    "tsv": "csv",
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "parquet": "parquet",
    "pq": "parquet",
}

# The formats a job may name explicitly.
FORMATS = ("csv", "json", "parquet")

# First bytes of a Parquet file.
PARQUET_MAGIC_HEX = "50415231"  # "PAR1"

# Leading bytes that may precede a JSON value (space, tab, LF, VT, FF, CR), as hex pairs,
# followed by the opening brace or bracket of a JSON object or array.
JSON_START_HEX = "^(?:20|09|0A|0B|0C|0D)*(?:7B|5B)"


def sha256_hex(content: Column) -> Column:
    """Lower-case hex SHA-256 of a binary column (the identity of a file's bytes)."""
    return F.sha2(content, 256)


def base_name(path: Column) -> Column:
    """Last segment of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def uri_scheme(uri: Column) -> Column:
    """Lower-cased text before ``://``; ``file`` for a plain path."""
    s = F.lower(F.regexp_extract(uri, r"^([A-Za-z][A-Za-z0-9+.\-]*)://", 1))
    return F.when(s == "", F.lit("file")).otherwise(s)


def name_suffix(name: Column) -> Column:
    """Lower-cased last suffix of a file name; null without one. A leading dot is not a suffix."""
    ext = F.regexp_extract(name, r"^.+\.([^./]+)$", 1)
    return F.when(ext == "", F.lit(None).cast("string")).otherwise(F.lower(ext))


def format_by_suffix(name: Column) -> Column:
    """Format decided by the name suffix, or null when the suffix says nothing."""
    ext = name_suffix(name)
    expr = F.lit(None).cast("string")
    for suffix, fmt in SUFFIX_FORMATS.items():
        expr = F.when(ext == suffix, F.lit(fmt)).otherwise(expr)
    return expr


def magic_hex(content: Column) -> Column:
    """Hex of the first four bytes of a binary column."""
    return F.hex(F.substring(content, 1, 4))


def format_by_magic(magic: Column) -> Column:
    """Format decided by the first four bytes (given as hex): Parquet, JSON, else CSV."""
    m = F.coalesce(magic, F.lit(""))
    return (
        F.when(m == PARQUET_MAGIC_HEX, F.lit("parquet"))
        .when(m.rlike(JSON_START_HEX), F.lit("json"))
        .otherwise(F.lit("csv"))
    )


def normalized_override(override: Column) -> Column:
    """A job's format override, trimmed and lower-cased."""
    return F.lower(F.trim(override))


def resolved_format(override: Column, name: Column, magic: Column) -> tuple[Column, Column]:
    """(format, reason): override first, then name suffix, then leading bytes.

    An override that is not a known format gives a null format with reason ``invalid_override``.
    """
    ov = normalized_override(override)
    by_suffix = format_by_suffix(name)
    fmt = (
        F.when(ov.isNotNull(), F.when(ov.isin(*FORMATS), ov))
        .when(by_suffix.isNotNull(), by_suffix)
        .otherwise(format_by_magic(magic))
    )
    reason = (
        F.when(ov.isNotNull(), F.when(ov.isin(*FORMATS), F.lit("override")).otherwise(F.lit("invalid_override")))
        .when(by_suffix.isNotNull(), F.lit("suffix"))
        .otherwise(F.lit("content"))
    )
    return fmt, reason


def glob_to_regex(glob: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``, ``{a,b}``, backslash escapes)
    into an anchored Java regular expression matching the whole name."""
    out = []
    i, n = 0, len(glob)
    in_braces = 0
    while i < n:
        c = glob[i]
        if c == "\\" and i + 1 < n:
            out.append(re.escape(glob[i + 1]))
            i += 2
            continue
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "[":
            j = glob.find("]", i + 1)
            if j == -1:
                out.append(r"\[")
            else:
                body = glob[i + 1 : j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif c == "{":
            in_braces += 1
            out.append("(?:")
        elif c == "}" and in_braces:
            in_braces -= 1
            out.append(")")
        elif c == "," and in_braces:
            out.append("|")
        else:
            out.append(re.escape(c))
        i += 1
    return "^" + "".join(out) + "$"


def escape_glob(path: str) -> str:
    """Escape glob characters so that a reader takes a file path literally."""
    out = []
    for ch in path:
        if ch in "[]{}*?\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def matches_glob(name: Column, glob: str) -> Column:
    return name.rlike(glob_to_regex(glob))


def first_line(content: Column, charset: str = "UTF-8") -> Column:
    """First non-blank line of a file (its header when it has one), however long.

    Blank lines (only spaces, tabs, vertical tabs or form feeds) are skipped, as
    Spark's CSV reader skips them before taking the header.
    """
    # Bytes beyond ASCII are errors to an ASCII decoder; Latin-1 gives every byte a character.
    one_byte = charset.upper() in ("US-ASCII", "ISO-8859-1")
    text = F.decode(content, "ISO-8859-1") if one_byte else content.cast("string")
    return F.regexp_extract(text, r"^\ufeff?(?:[ \t\x0B\f]*(?:\r\n|\r|\n))*([^\r\n]*)", 1)


def split_delimited(line: Column, delimiter: str) -> Column:
    """Split one delimited line into fields, honouring double quotes; quotes are removed
    and a doubled quote inside quotes becomes one quote."""
    d = re.escape(delimiter)
    parts = F.split(line, d + r'(?=(?:[^"]*"[^"]*")*[^"]*$)', -1)
    return F.transform(
        parts,
        lambda p: F.when(
            p.rlike(r'^".*"$'), F.regexp_replace(F.regexp_extract(p, r'^"(.*)"$', 1), '""', '"')
        ).otherwise(p),
    )


def file_meta(df, field: str) -> Column:
    """A field of the reader's hidden file metadata, even when the data has a ``_metadata`` column."""
    return df.metadataColumn("_metadata").getField(field)
