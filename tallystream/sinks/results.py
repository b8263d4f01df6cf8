"""A running result as a table that can be read at any time, also while or after a write fails.

Rows go to folders that no reader uses yet.  Then a small pointer file names the folders that
make up the table: a whole result, and the changes to it since.  There are two pointers, which
are written in turn, so the last good one is always there.  Folders are used again once no
pointer names them, so the space taken stays in proportion to the result.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLD_AFTER = 50   # triggers whose changes are kept apart before they are merged into a whole result
WHOLE_SLOTS = 3


def _pointer(spark: SparkSession, path: str) -> dict | None:
    found = []
    for slot in (0, 1):
        try:
            line = spark.read.text(f"{path}/pointers/{slot}").first()
        except AnalysisException:  # not written yet
            continue
        if line:
            found.append(json.loads(line[0]))
    return max(found, key=lambda p: p["version"], default=None)


def _point_to(spark: SparkSession, path: str, pointer: dict) -> None:
    (spark.createDataFrame([(json.dumps(pointer),)], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{path}/pointers/{pointer['version'] % 2}"))


def replace_result(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the whole table.  Until they are complete, readers get the table before."""
    spark = rows.sparkSession
    version = (_pointer(spark, path) or {"version": -1})["version"] + 1
    rows.write.mode("overwrite").parquet(f"{path}/whole/{version % WHOLE_SLOTS}")
    _point_to(spark, path, {"version": version, "whole": version % WHOLE_SLOTS, "changes": [], "keys": []})


def merge_result(changed: DataFrame, path: str, keys: list[str], afresh: bool = False,
                 fold_after: int = FOLD_AFTER) -> None:
    """Put rows into the table in place of those with equal ``keys``; all other rows are not written again.

    Merging the same rows twice changes nothing.  ``afresh`` starts an empty table.  After ``fold_after``
    merges the changes are folded into a whole result, so that readers never have more to merge.
    """
    spark, before = changed.sparkSession, _pointer(changed.sparkSession, path)
    version = before["version"] + 1 if before else 0
    old = {"whole": None, "changes": []} if afresh or not before else before
    slot = version % (2 * fold_after + 1)
    changed.write.mode("overwrite").parquet(f"{path}/changes/slot={slot}")
    pointer = {"version": version, "whole": old["whole"], "changes": [*old["changes"], slot], "keys": keys}
    _point_to(spark, path, pointer)
    if len(pointer["changes"]) >= fold_after:
        replace_result(_table(spark, path, pointer), path)


def _table(spark: SparkSession, path: str, pointer: dict) -> DataFrame:
    whole = [] if pointer["whole"] is None else [f"{path}/whole/{pointer['whole']}"]
    changes = [f"{path}/changes/slot={slot}" for slot in pointer["changes"]]
    if len(whole + changes) == 1:
        return spark.read.parquet(*whole, *changes)
    rows = (spark.read.option("basePath", f"{path}/changes").parquet(*changes)
            .withColumn("_order", F.array_position(F.lit(pointer["changes"]), F.col("slot"))).drop("slot"))
    if whole:
        rows = rows.unionByName(spark.read.parquet(*whole).withColumn("_order", F.lit(0).cast("long")))
    columns = [c for c in rows.columns if c != "_order"]
    values = F.struct(*[c for c in columns if c not in pointer["keys"]])
    latest = rows.groupBy(*pointer["keys"]).agg(F.max_by(values, "_order").alias("_values"))
    return latest.select(*pointer["keys"], "_values.*").select(columns)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete state of a table written by the functions above."""
    pointer = _pointer(spark, path)
    if pointer is None:
        raise FileNotFoundError(f"no result has been written to {path} yet")
    return _table(spark, path, pointer)
