"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.session import scratch_dir


def named(column: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + column.replace("`", "``") + "`")


def packed(frame: DataFrame, without: tuple[str, ...] = ()) -> Column:
    """The row as one struct, so that working columns beside it cannot clash with its names.

    A constant keeps the struct valid when every column is left out.
    """
    return F.struct(F.lit(None).cast("boolean").alias("_"),
                    *[named(c).alias(c) for c in frame.columns if c not in without])


def unpacked(frame: DataFrame, row: str, original: DataFrame, results: dict[str, Column],
             without: tuple[str, ...] = ()) -> DataFrame:
    """Undo ``packed``: the original columns, then the results, which win on equal names."""
    kept = [c for c in original.columns if c not in results and c not in without]
    return frame.select(*[F.col(row).getField(c).alias(c) for c in kept],
                        *[value.alias(name) for name, value in results.items()])


def cut_lineage(frame: DataFrame) -> DataFrame:
    """Store a result in the cluster's shared checkpoint folder and go on from there.

    A lost executor then costs a reread instead of a recomputation.  Spark removes
    the files itself where ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(scratch_dir(frame.sparkSession, "checkpoints"))
    return frame.checkpoint()


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers at most so many rows at a time, for actions that run inside.

    Spark's own limit of 10,000 rows takes gigabytes where a row holds a whole text or block.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


_PIECE_BITS = 15  # Spark's bitmap functions cut a bitmap into pieces of 2^15 bits
FILTER_BITS = 23


def filtered_by(frame: DataFrame, hashed: Column, keys: DataFrame, bits: int = FILTER_BITS) -> tuple[DataFrame, Column]:
    """Tell without a shuffle which rows may have their hash among ``keys``.

    ``keys`` has one 64-bit hash column.  Its values are marked in a bitmap of 2^``bits``
    bits (1 MB by default, whatever the number of keys), which is broadcast.  Returns the
    frame with the bitmap joined on, and a condition that holds for every row whose hash
    is a key and, as the bitmap fills up, for more and more others.
    """
    slot = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - bits)
    bitmap = (keys.groupBy(F.shiftright(slot, _PIECE_BITS).alias("_piece"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits")))
    own = F.shiftrightunsigned(hashed, 64 - bits)
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))),
                  16, 10).cast("long")
    joined = frame.join(F.broadcast(bitmap), F.shiftright(own, _PIECE_BITS) == F.col("_piece"), "left")
    return joined, F.coalesce(F.getbit(byte, (bit % 8).cast("int")), F.lit(0)) == 1


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared scratch folder and read it from there.

    As ``cut_lineage``, but the size of the files tells Spark whether it may broadcast the table.
    """
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
