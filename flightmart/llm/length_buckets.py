"""Batches of sequences with little padding: optimal length buckets from the global histogram."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.staging import stage
from flightmart.llm.token_counts import count_tokens

# Longest sequence in tokens, number of buckets, and tokens per batch with padding.
MAX_TOKENS = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
# Sequences of a bucket are dealt into shares of about this many, each numbered by itself.
SHARE_ROWS = 20_000


def bucket_bounds(counts: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges that need the least padding in total.

    ``counts`` maps lengths to numbers of sequences. Dynamic programming over the distinct
    lengths: the best split into k ranges extends the best splits into k - 1.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    if not len(lengths):
        return []
    number = np.array([counts[n] for n in lengths.tolist()], dtype=np.float64)
    before = np.r_[0.0, np.cumsum(number)]
    # Sequences of range (i, j] are padded to length j, so what counts is the padded total.
    cost = lengths[None, :] * (before[None, 1:] - before[:-1, None])
    cost[np.tril_indices(len(lengths), -1)] = np.inf
    best, choices = cost[0], []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.r_[0.0, best[:-1]][:, None] + cost
        total[0] = cost[0]
        choices.append(total.argmin(axis=0))
        best = total.min(axis=0)
    bounds, end = [], len(lengths) - 1
    for choice in [*reversed(choices), None]:
        bounds.append(int(lengths[end]))
        begin = 0 if choice is None else int(choice[end])
        if begin == 0:
            break
        end = begin - 1
    return bounds[::-1]


def pack_by_length(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = MAX_TOKENS,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Lay documents out in batches of sequences of similar length.

    Tokens are those of the byte-level BPE file ``tokenizer_path``. Texts longer than ``max_tokens`` go on in further
    sequences, so nothing is cut off. Returns a row per sequence: ``id_col``, ``start_token``,
    ``n_tokens``, ``padded_to`` (its bucket's upper bound), ``batch_id`` and ``slot``. A
    batch holds sequences of one bucket and at most ``batch_tokens`` tokens with padding
    (one sequence if its bound alone is larger). Batch ids are unique but not dense.

    Null and empty texts have no tokens and give no row. Rows that repeat an id, or have none,
    are laid out one by one. The histogram has at most ``max_tokens`` entries.
    """
    counted = count_tokens(docs, tokenizer_path, id_col=id_col, text_col=text_col).select(F.col(id_col).alias("id"), "n_tokens")
    sequences = (
        stage(counted, "token-counts")
        .where("n_tokens > 0")
        .select("id", "n_tokens", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(max_tokens).cast("long"))).alias("start_token"))
        .select("id", "start_token", F.least(F.lit(max_tokens), F.col("n_tokens") - F.col("start_token")).cast("int").alias("n_tokens"))
    )
    counts = {r.n_tokens: r["count"] for r in sequences.groupBy("n_tokens").count().collect()}
    bounds = bucket_bounds(counts, buckets)
    padded = F.lit(max_tokens)
    shares = F.lit(1)
    for low, high in reversed(list(zip([0, *bounds], bounds, strict=False))):
        rows = sum(n for length, n in counts.items() if low < length <= high)
        padded = F.when(F.col("n_tokens") <= high, F.lit(high)).otherwise(padded)
        shares = F.when(F.col("n_tokens") <= high, F.lit(rows // SHARE_ROWS + 1)).otherwise(shares)
    dealt = sequences.withColumn("padded_to", padded).withColumn(
        "share", F.pmod(F.xxhash64("id", "start_token", F.monotonically_increasing_id()), shares)
    )
    in_share = Window.partitionBy("padded_to", "share").orderBy(F.xxhash64("id", "start_token"), "id", "start_token")
    rows_per_batch = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded_to")))
    row = F.row_number().over(in_share) - 1
    return (
        dealt.withColumn("row", row)
        .withColumn("number", F.floor(F.col("row") / rows_per_batch))
        .select(
            F.col("id").alias(id_col),
            "start_token",
            "n_tokens",
            "padded_to",
            F.format_string("%d-%d-%d", "padded_to", "share", "number").alias("batch_id"),
            (F.col("row") % rows_per_batch).cast("int").alias("slot"),
        )
    )
