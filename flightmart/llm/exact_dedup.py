"""Exact duplicates: sorted runs of text digests merged in a tree.

Each partition of the input is a run. In every round neighbouring runs exchange rows,
so that runs of one merge group and one digest slot meet in a task, sorted; equal digests
are folded into one row there. A text copied millions of times thus reaches any task at
most once per merged run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.staging import stage, use_text_batches

# Runs merged into one per round.
FAN_IN = 16

DIGESTS = "id long, text_hash long, digest binary, n_bytes long"
RUNS = "run long, slot long, digest binary, n_bytes long, keep_id long, group_size long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each text with A-Z lower-cased; null counts as empty."""
    for batch in batches:
        texts = [(t.as_buffer().to_pybytes() if t.is_valid else b"").lower() for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                pa.array([len(t) for t in texts], pa.int64()),
            ],
            names=["id", "text_hash", "digest", "n_bytes"],
        )


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by run and digest, with neighbours of equal digest and length folded into one.

    The largest id stays and sizes add up. The last group of a batch waits for the
    next one, so a group may span any number of batches.
    """
    waiting = None
    for batch in batches:
        table = pa.table(batch.columns, names=batch.schema.names)
        table = table if waiting is None else pa.concat_tables([waiting, table])
        if not table.num_rows:
            continue
        table = table.combine_chunks()
        digest = np.frombuffer(b"".join(table["digest"].to_pylist()), dtype=np.int64).reshape(-1, 4)
        keys = np.column_stack([table["run"].to_numpy(), table["n_bytes"].to_numpy(), digest])
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        ids = table["keep_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        largest = np.maximum.reduceat(ids, first)
        folded = table.take(pa.array(first)).drop_columns(["keep_id", "group_size"])
        folded = folded.append_column("keep_id", pa.array(largest, mask=largest == np.iinfo(np.int64).min))
        folded = folded.append_column("group_size", pa.array(np.add.reduceat(table["group_size"].to_numpy(), first)))
        waiting = folded.slice(folded.num_rows - 1)
        yield from folded.slice(0, folded.num_rows - 1).to_batches()
    if waiting is not None:
        yield from waiting.combine_chunks().to_batches()


def _merge(runs: DataFrame) -> DataFrame:
    return runs.sortWithinPartitions("run", "slot", "digest", "n_bytes").mapInArrow(_folded, RUNS)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """Which document stays of each group of equal texts; A-Z and a-z count as equal, null as empty.

    Returns a row per input row: ``id_col``, ``keep_id`` (the group's largest id),
    ``group_size``, ``kept``, ``text_sha256`` of the lower-cased text, and ``text_hash``,
    Spark's hash of the text as it was, which tells apart rows that repeat an id.
    Equal digests are only merged when the texts' lengths agree as well.

    Rows with a null id count in ``group_size`` and stay only if no equal text has an
    id. Rows that repeat both id and text share one decision.
    """
    use_text_batches(docs.sparkSession)
    given = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    digests = stage(given.mapInArrow(_digests, DIGESTS), "digests")
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = _merge(
        digests.select(
            F.spark_partition_id().cast("long").alias("run"),
            F.pmod(F.xxhash64("digest"), F.lit(slots)).alias("slot"),
            "digest",
            "n_bytes",
            F.col("id").alias("keep_id"),
            F.lit(1).cast("long").alias("group_size"),
        )
    )
    runs = stage(runs, "digest-runs")
    last = runs.agg(F.max("run")).first()[0] or 0
    while last:
        runs = _merge(runs.withColumn("run", F.floor(F.col("run") / fan_in)).repartition(slots, "run", "slot"))
        last //= fan_in
    winners = runs.select("digest", "n_bytes", "keep_id", "group_size")
    return digests.join(winners, ["digest", "n_bytes"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_hash",
    )
