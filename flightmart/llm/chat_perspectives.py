"""Multi-party dialogues rendered from each participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turns per output row; longer dialogues continue in further rows.
BLOCK_TURNS = 64
NARRATOR = "system"


def _rendered(turn: Column, speaker: Column) -> Column:
    """One turn with its header; no text or name can hold a marker of its own."""
    name = F.coalesce(turn["role"], F.lit("unknown"))
    shown = F.translate(name, "<|>\n\r", "(/)  ")
    header = (
        F.when(name == NARRATOR, F.lit(NARRATOR)).when(name == speaker, F.lit("assistant")).otherwise(F.concat(F.lit("user name="), shown))
    )
    body = F.concat(F.replace(F.coalesce(turn["text"], F.lit("")), F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))
    head = F.concat(F.lit("<|"), header, F.lit("|>\n"))
    return F.struct(F.concat(head, body).alias("piece"), F.length(head).alias("head"), F.length(body).alias("body"), (header == "assistant").alias("own"))


def _with_spans(pieces: Column) -> Column:
    """Length so far and the (start, end) character spans of the assistant's own words."""
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, p: Column) -> Column:
        begin = acc["at"] + p["head"]
        end = begin + p["body"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(p["own"], F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(pieces, start, step, lambda acc: acc["spans"])


def rotate_perspectives(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Each dialogue once per participant, with that speaker as the assistant and the others as named users.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker's name) and ``text``.
    Returns ``conv_id``, ``perspective``, ``block``, ``n_turns``, ``text`` and
    ``loss_spans``: the character spans of ``text`` that the assistant speaks, end marker
    included, which are the ones to train on. A dialogue of up to ``block_turns`` turns is
    one row; a longer one goes on in the next blocks, whose texts join up in order.

    Marker openings inside a text are broken up, and brackets and bars of a speaker's name are replaced in its header.
    System turns are shown to everybody and are no participant. A null speaker is named
    unknown, a null text is empty. Rows repeated in full count once; equal turn numbers
    are ordered by speaker and text; rows without a turn number come first.
    A dialogue of only system turns has no perspective and gives no row.
    """
    given = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), "text")
    speakers = given.where(F.col("role") != NARRATOR).select(F.col("conv_id").alias("of"), F.col("role").alias("perspective")).distinct()
    blocks = (
        given.distinct()
        .groupBy("conv_id", F.floor(F.coalesce("turn", F.lit(-1)) / block_turns).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), "role", F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    )
    told = blocks.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn(
        "pieces", F.transform("turns", lambda t: _rendered(t, F.col("perspective")))
    )
    return told.select(
        "conv_id",
        "perspective",
        "block",
        F.size("turns").alias("n_turns"),
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"),
        _with_spans(F.col("pieces")).alias("loss_spans"),
    )
