"""Read a feed's CSV files and split their lines into valid rows and rejects.

The source systems write a simple dialect: UTF-8, comma-delimited, with one header line per file.
Quotes and backslashes are literal characters, padding is preserved, and an empty field is null.
Files are read as text and cast to the feed's declared schema, because Spark's CSV reader silently
drops whitespace-only lines, treats a data line as the header if the first line is empty, and
accepts numbers and dates that the warehouse should reject.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starloom.functions.arithmetic import sum_or_zero
from starloom.operators.snapshots import snapshot_with_metrics, snapshot
from starloom.sources.feeds import Feed
from starloom.sources.filesystem import FileSystem

MAX_TEXT_LENGTH = 50
REJECTS_SCHEMA = "file_name string, line_text string, reason string"

# Patterns that non-empty fields must match. The value must also be castable to the column's type.
INTEGER_FORMAT = r"^[+-]?[0-9]+\z"
DATE_FORMAT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FIELD_FORMATS = {"int": INTEGER_FORMAT, "bigint": INTEGER_FORMAT, "date": DATE_FORMAT}

URI_ORIGIN = "^[^/]*:(//[^/]*)?"

# Spark's readers skip files and directories with these names. Only marker files are safe to skip,
# as the others may contain data.
HIDDEN_FILES_GLOB = "{_*,.*,*._COPYING_}"
MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")

ESCAPE_PREFIX = "escaped~"
NEEDS_ESCAPE = re.compile(rf"^{ESCAPE_PREFIX}|(^|/)([_./]|\Z)|\._COPYING_|:")


class UnreadableFilesError(OSError):
    """Raised when a delivery contains files that Spark would silently skip."""


def to_landing_path(file_name: str) -> str:
    """Return a relative landing path that Spark will read. Rejects report the original name."""
    if not NEEDS_ESCAPE.search(file_name):
        return file_name
    return ESCAPE_PREFIX + quote(file_name, safe="").replace("_", "%5F")


@dataclass(frozen=True)
class FeedFiles:
    """The input files of one feed. File names in rejects are relative to ``root``."""

    feed: Feed
    root: str
    pattern: str

    @classmethod
    def locate(cls, spark: SparkSession, folder: str, feed: Feed) -> FeedFiles:
        """Locate a feed's files in a subdirectory named after it, or else by its file pattern.

        An empty subdirectory yields an empty table. A missing feed raises an error, so that a
        mistyped path can't wipe the warehouse.
        """
        fs = FileSystem(spark)
        folder = fs.qualify(str(folder))
        feed_dir = f"{folder}/{feed.name}"
        pattern = f"{folder}/{feed.file_pattern}"
        if fs.exists(feed_dir):
            feed_files = cls(feed, feed_dir, feed_dir)
        elif fs.matches(pattern):
            feed_files = cls(feed, folder, pattern)
        else:
            raise FileNotFoundError(f"Found neither {feed_dir} nor {pattern}.")
        feed_files.require_readable(spark)
        return feed_files

    def require_readable(self, spark: SparkSession) -> None:
        """Raise :class:`UnreadableFilesError` if Spark's file listing would skip any data files."""
        fs, level_glob = FileSystem(spark), self.pattern
        hidden = fs.names(f"{level_glob}._COPYING_") if level_glob != self.root else []
        while fs.matches(level_glob):
            hidden += fs.names(f"{level_glob}/{HIDDEN_FILES_GLOB}")
            level_glob += "/*"
        if skipped := sorted(
            name for name in hidden if not MARKER_FILE_PATTERN.fullmatch(name)
        ):
            raise UnreadableFilesError(
                f"Spark would skip {', '.join(skipped[:10])} in {self.pattern}. "
                "Land such files under their landing_name."
            )

    def lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the files line by line, as a batch or as a stream. Large files are split."""
        text_df = reader.text(self.pattern, lineSep="\n", recursiveFileLookup=True)
        return text_df.selectExpr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
            "_metadata.file_path",
            "_metadata.file_block_start = 0 AS in_first_block",
        )


@dataclass(frozen=True)
class ParsedLines:
    """The result of parsing lines: every data line is either a typed row or a reject."""

    rows: DataFrame
    rejects: DataFrame
    data_lines: int


def parse_lines(lines_df: DataFrame, feed_files: FeedFiles) -> ParsedLines:
    """Parse the output of :meth:`FeedFiles.lines`, skipping empty lines and each file's header.

    The files are read twice rather than cached. The first pass keeps one row per file and one per
    invalid line, and nothing else is shuffled. The second streams the typed rows to the consumer.
    """
    # A position depends on the file split and the line's index within it, so it is deterministic
    # across both passes and when a partition is recomputed after an executor is lost.
    parsed_df = _parse_and_validate(
        lines_df.withColumn("position", F.monotonically_increasing_id()),
        feed_files.feed,
    )
    summary_df = snapshot(_summarize_validation(parsed_df))
    headers_df, metrics = snapshot_with_metrics(
        _locate_headers(summary_df), lines=sum_or_zero("data_lines")
    )

    # Safe to broadcast: one position per file is smaller than Spark's in-memory file listing.
    header_positions_df = F.broadcast(headers_df.select("position"))
    valid_df = parsed_df.where("has_text AND reason IS NULL").join(
        header_positions_df, "position", "left_anti"
    )
    invalid_df = summary_df.where("bad IS NOT NULL").select("file_path", "bad.*")
    rejects_df = _format_rejects(
        invalid_df.join(header_positions_df, "position", "left_anti"), feed_files
    )
    return ParsedLines(
        valid_df.select(*feed_files.feed.column_names), rejects_df, metrics["lines"]
    )


def _parse_and_validate(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns and each line's first rejection reason, if any."""
    column_exprs = []
    bad_type_conditions = ["false"]
    too_long_conditions = ["false"]
    for index, (name, dtype) in enumerate(feed.columns):
        field = f"get(fields, {index})"
        if dtype in FIELD_FORMATS:
            well_formed = f"{field} RLIKE r'{FIELD_FORMATS[dtype]}'"
            column_exprs.append(
                f"if({well_formed}, try_cast({field} AS {dtype}), NULL) AS {name}"
            )
            bad_type_conditions.append(f"({name} IS NULL AND {field} != '')")
        else:
            column_exprs.append(f"if({field} != '', {field}, NULL) AS {name}")
            too_long_conditions.append(f"length({name}) > {MAX_TEXT_LENGTH}")
    reason_expr = f"""CASE
        WHEN size(fields) != {len(feed.columns)} THEN 'field_count'
        WHEN {" OR ".join(bad_type_conditions)} THEN 'bad_type'
        WHEN {" OR ".join(too_long_conditions)} THEN 'too_long' END"""
    return (
        lines_df.selectExpr("*", "split(line_text, ',', -1) AS fields")
        .selectExpr("*", *column_exprs)
        .selectExpr("*", f"{reason_expr} AS reason", "line_text != '' AS has_text")
        .drop("fields")
    )


def _summarize_validation(parsed_df: DataFrame) -> DataFrame:
    """Return one row per invalid line, plus one row per file aggregating its remaining lines."""
    invalid_line = F.expr(
        "if(has_text AND reason IS NOT NULL, struct(position, line_text, reason), NULL)"
    )
    return parsed_df.groupBy("file_path", invalid_line.alias("bad")).agg(
        F.expr("min(position) FILTER (WHERE in_first_block) AS first_line"),
        F.expr(
            "min(position) FILTER (WHERE in_first_block AND has_text) AS first_text"
        ),
        F.expr("count_if(has_text) AS text_lines"),
    )


def _locate_headers(summary_df: DataFrame) -> DataFrame:
    """Return the position of each file's first line and the number of data lines after it."""
    return summary_df.groupBy("file_path").agg(
        F.expr("min(first_line) AS position"),
        F.expr(
            "sum(text_lines) - int(min(first_line) <=> min(first_text)) AS data_lines"
        ),
    )


def _format_rejects(rejects_df: DataFrame, feed_files: FeedFiles) -> DataFrame:
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    root_length = len(re.sub(URI_ORIGIN, "", feed_files.root).rstrip("/"))
    landing_path = F.substr(
        F.regexp_replace(decoded_path, URI_ORIGIN, ""), F.lit(root_length + 2)
    )
    escaped_name = F.when(
        landing_path.startswith(ESCAPE_PREFIX),
        F.substr(landing_path, F.lit(len(ESCAPE_PREFIX) + 1)),
    )
    file_name = F.coalesce(F.try_url_decode(escaped_name), landing_path)
    return rejects_df.select(file_name.alias("file_name"), "line_text", "reason")
