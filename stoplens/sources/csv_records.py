"""Reading large CSV files in parallel, though quoted fields may span lines.

Spark hands out a text file in blocks of lines, but whether a line starts a record or
goes on within a quoted field depends on all quotes before it. So the quotes of each
block are counted first. Tasks then know how their block begins and put its lines
together to records, which Spark's CSV parser reads. Only records that cross from one
block into the next are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stoplens.runtime import fresh_dir

_RECORD = "file string, block long, slot long, starts boolean, record binary"


def _lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Every line with the number of its quotes and the block it is in."""
    return spark.read.option("lineSep", "\n").text(list(files)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
        F.col("value").cast("binary").alias("line"),
    )


class _Block:
    """Puts the lines of one block together; `inside` tells whether it begins within a quoted field."""

    def __init__(self, file: str, block: int, inside: bool) -> None:
        self.file, self.block, self.inside = file, block, inside
        self.slot = 0 if block else -1  # a file's first record is its header
        self.open: list[bytes] = []
        self.begun = not inside  # whether the open lines began in this block

    def _row(self, slot: int | None, starts: bool | None, record: bytes) -> tuple:
        return self.file, self.block, slot, starts, record

    def add(self, lines: Sequence[bytes], quotes: np.ndarray) -> Iterator[tuple]:
        """Rows of all records that end in `lines`."""
        open_after = (np.cumsum(quotes) + self.inside) % 2 == 1
        for line, still_open in zip(lines, open_after.tolist()):
            self.open.append(line)
            if still_open:
                continue
            record, self.open = b"\n".join(self.open).removesuffix(b"\r"), []
            if not self.begun:
                self.begun = True
                yield self._row(None, False, record)
            elif record:
                if self.slot >= 0:
                    yield self._row(self.slot, None, record)
                self.slot += 1
        self.inside = bool(open_after[-1])

    def end(self) -> Iterator[tuple]:
        """The lines of a record that goes on in the next block."""
        if self.open:
            yield self._row(self.slot if self.begun else None, self.begun, b"\n".join(self.open))


def _records(lines: DataFrame, inside: set[tuple[str, int]]) -> DataFrame:
    """Whole records, and parts of those that cross blocks; `starts` tells a first part from others."""
    shared = lines.sparkSession.sparkContext.broadcast(inside)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["file", "block", "slot", "starts", "record"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            files, blocks = (batch.column(name).dictionary_encode() for name in ("file", "block"))
            codes = files.indices.to_numpy() * len(blocks.dictionary) + blocks.indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1).tolist(), len(codes)]
            lines, quotes, rows = batch.column("line").to_pylist(), batch.column("quotes").to_numpy(), []
            for start, stop in zip(cuts, cuts[1:]):
                key = batch.column("file")[start].as_py(), batch.column("block")[start].as_py()
                if current is None or (current.file, current.block) != key:
                    rows.extend(current.end() if current else ())
                    current = _Block(*key, key in shared.value)
                rows.extend(current.add(lines[start:stop], quotes[start:stop]))
            if rows:
                yield batch_of(rows)
        if current and (rows := list(current.end())):
            yield batch_of(rows)

    return lines.mapInArrow(assemble, _RECORD)


def read_csv_records(spark: SparkSession, files: Sequence[str], header: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """`columns` of CSV files with the same `header` as text, with `file`, `block` and `slot`, the row's place.

    Fields with commas, quotes or line breaks must be quoted, and quotes within them
    doubled. The records are parsed once, into a table in the shared folder.
    """
    # Both passes must see the same blocks, whose size Spark derives from the number of cores at hand.
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        session.conf.set(name, spark.conf.get(name))
    lines = _lines(session, files)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    odd = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes")).withColumn("before", F.sum("quotes").over(before))
    inside = {(row.file, row.block) for row in odd.where("before % 2 = 1").select("file", "block").collect()}

    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    parsed = F.from_csv(F.col("record").cast("string"), schema, {"escape": '"', "multiLine": "true"})
    values = [F.col("parsed")[f"c{list(header).index(c)}"].alias(c) for c in columns]
    place = ["file", "block", "slot"]
    copy = fresh_dir(spark, "csv-records")
    found = _records(lines, inside).withColumn("parsed", F.when(F.col("starts").isNull(), parsed))
    found.select(*values, *place, "starts", F.when(F.col("starts").isNotNull(), F.col("record")).alias("record")).write.parquet(copy)

    stored = spark.read.parquet(copy)
    parts = stored.where("starts IS NOT NULL").select(*place, "starts", "record")
    # Within a block the end of an earlier record comes before the beginning of one.
    number = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("file").orderBy("block", "starts"))
    joined = parts.withColumn("number", number).groupBy("file", "number").agg(
        F.min("block").alias("block"), F.max("slot").alias("slot"),
        F.array_sort(F.collect_list(F.struct("block", "starts", "record"))).alias("parts"),
    )
    text = F.array_join(F.transform("parts", lambda part: part["record"].cast("string")), "\n")
    crossing = joined.where("slot >= 0").withColumn("record", text).withColumn("parsed", parsed).select(*values, *place)
    # Joined once and added to the whole records, so that readers of the table only scan it.
    crossing.write.mode("append").parquet(copy)
    return spark.read.schema(stored.schema).parquet(copy).where("starts IS NULL").select(*columns, *place)
