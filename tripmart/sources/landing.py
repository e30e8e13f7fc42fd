"""Read landed text files as numbered lines, splitting large files across tasks."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup
from tripmart.session import materialize

_FILE_KEY = ["file_id", "file_name"]
_BLOCK_KEY = [*_FILE_KEY, "part", "block_start"]


class LandedFiles:
    """A line reader for the text files in a landing directory, in one of three layouts:

    * ``users.csv``: one file per feed, whose ``file_id`` is 0;
    * ``file_id=17/users.csv``: multiple numbered files per feed;
    * ``file_name=users.csv/file_id=17/<parts>``: multipart uploads, with parts ordered by name.

    Any line ending is accepted unless ``line_sep`` is set.

    A task that reads a block from the middle of a file cannot know its line numbers. Each task
    therefore numbers its lines locally, and a running count over the file's blocks supplies the
    offsets. Lines can be parsed between these two steps, which avoids materializing them twice.
    """

    def __init__(self, spark: SparkSession, path: str, line_sep: str | None = None):
        raw_df = spark.read.text(path, lineSep=line_sep)
        file_id = F.col("file_id") if "file_id" in raw_df.columns else F.lit(0)
        file_name = F.col(
            "file_name" if "file_name" in raw_df.columns else "_metadata.file_name"
        )
        self._lines = raw_df.select(
            file_id.cast("bigint").alias("file_id"),
            F.coalesce(file_name.cast("string"), F.lit("")).alias("file_name"),
            F.col("_metadata.file_name").alias("part"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("value").alias("line_text"),
        )

    def names(self) -> set[str]:
        """Return the names of all files, including empty ones."""
        file_names = set()
        for uri in self._lines.inputFiles():
            multipart_match = re.search(
                r"/file_name=([^/]*)/(file_id=[^/]*/)?[^/]*$", uri
            )
            file_names.add(
                unquote(
                    multipart_match[1] if multipart_match else uri.rpartition("/")[2]
                )
            )
        return file_names

    def scan(self, file_filter: Column) -> DataFrame:
        """Read the lines of files matching a predicate on ``file_name``; other files are pruned."""
        return self._lines.filter(file_filter).withColumn(
            "position", F.monotonically_increasing_id()
        )

    def first_lines(self, file_filter: Column, keywords: Sequence[str]) -> DataFrame:
        """Return each file's first ``line_text``, or null if it contains none of ``keywords``."""
        text = F.col("line_text")
        # Nulling out lines without a keyword keeps the grouping cardinality low.
        candidate = F.when(reduce(or_, map(text.contains, keywords)), text).alias(
            "line_text"
        )
        return (
            self.scan(file_filter & (F.col("block_start") == 0))
            .groupBy(*_FILE_KEY, "part", candidate)
            .agg(F.min("position").alias("position"))
            .groupBy(*_FILE_KEY)
            .agg(
                F.expr(
                    "min_by(line_text, struct(length(part), part, position)) AS line_text"
                )
            )
        )

    def store(self, scanned_df: DataFrame) -> DataFrame:
        """Materialize one row for every line of a :meth:`scan` and assign each its ``line_no``."""
        lines = materialize(scanned_df)
        file_window = Window.partitionBy(*_FILE_KEY).orderBy(
            F.length("part"), "part", "block_start"
        )
        offsets = (
            lines.groupBy(*_BLOCK_KEY)
            .agg(F.count("*").alias("lines"), F.max("position").alias("last"))
            .select(
                *_BLOCK_KEY,
                (F.sum("lines").over(file_window) - F.col("last")).alias("offset")
            )
        )
        return (
            lookup(lines, materialize(offsets), _BLOCK_KEY)
            .withColumn("line_no", F.expr("CAST(position + offset AS int)"))
            .drop("part", "block_start", "position", "offset")
        )


@dataclass(frozen=True)
class NumberedLines:
    """An adapter for using a DataFrame of already numbered lines like :class:`LandedFiles`."""

    lines: DataFrame

    def scan(self, file_filter: Column) -> DataFrame:
        """Return the lines of files matching the predicate."""
        return self.lines.filter(file_filter)

    def first_lines(self, file_filter: Column, keywords: Sequence[str]) -> DataFrame:
        """Return each file's first line; ``keywords`` is unused because line numbers are known."""
        return self.scan(file_filter).filter("line_no = 1")

    def store(self, scanned_df: DataFrame) -> DataFrame:
        """Materialize the scanned lines."""
        return materialize(scanned_df)


def read_lines(
    spark: SparkSession,
    path: str,
    file_name: str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Return one row (file_id, file_name, line_no, line_text) per line of :class:`LandedFiles`.

    If ``file_name`` is given, only files with that name are read.
    """
    files = LandedFiles(spark, path, line_sep)
    file_filter = F.col("file_name") == file_name if file_name else F.lit(True)
    return files.store(files.scan(file_filter)).select(
        *_FILE_KEY, "line_no", "line_text"
    )
