"""Raw stop logs exported as CSV text files."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stoplens.runtime import fresh_dir
from stoplens.schema import RAW_REQUIRED_COLUMNS
from stoplens.sources.csv_records import read_csv_records


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files at `path` by their header, of which only the first line is read. Empty files are left out."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    files: dict[tuple[str, ...], list[str]] = {}
    for name in sorted(spark.read.text(path).inputFiles()):
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(file.getFileSystem(conf).open(file), "UTF-8"))
        line = lines.readLine()
        lines.close()
        if line:
            header = tuple(next(csv.reader([line.removeprefix("\ufeff")])))
            files.setdefault(header, []).append(file.toString())
    return files


def read_stop_csv(
    spark: SparkSession, path: str, multi_line: bool = True, columns: Sequence[str] = RAW_REQUIRED_COLUMNS
) -> DataFrame:
    """The given columns of headed CSV stop logs as text, with `file`, `block` and `slot`, the row's place.

    Values belong to the column that their own file's header names, so files may order
    their columns differently and have more of them; a file that lacks one is an error.
    Files are read in blocks by many tasks. With `multi_line`, quoted fields may hold
    line breaks; the files are then read twice and stored once, when this is called.
    """
    parts = []
    for header, names in _headers(spark, path).items():
        lacking = [c for c in columns if c not in header]
        if lacking:
            raise ValueError(f"{names[0]} lacks the columns {lacking}")
        if multi_line:
            parts.append(read_csv_records(spark, names, header, columns))
            continue
        parts.append(
            spark.read.option("header", True).option("escape", '"').csv(names).select(
                *columns,
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("slot"),
            )
        )
    if not parts:
        raise ValueError(f"{path} has no CSV file with a header")
    return reduce(DataFrame.unionByName, parts)


def number_rows(stored: DataFrame, name: str = "source_row", blocks: Sequence[str] = ("file", "block"), first: int = 0) -> DataFrame:
    """Replace `blocks` and `slot` by `name`, the row's position counted from `first`.

    Blocks follow each other in the order of the columns `blocks`; within one, `slot`
    counts up without gaps. Only the number of rows of each block is gathered. `stored`
    must be read from a written table: slots may change whenever they are computed anew.
    The blocks' offsets are stored when this is called. Spark then knows their size, and
    while they are few it joins them without shuffling the rows.
    """
    spark = stored.sparkSession
    sizes = stored.groupBy(*blocks).agg(F.count(F.lit(1)).alias("_rows"), F.min("slot").alias("_first"))
    before = Window.orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + F.lit(first)
    copy = fresh_dir(spark, "row-offsets")
    sizes.select(*blocks, offset.alias("_offset")).write.parquet(copy)
    numbered = stored.join(spark.read.parquet(copy), list(blocks))
    return numbered.withColumn(name, F.col("slot") + F.col("_offset")).drop(*blocks, "slot", "_offset")
