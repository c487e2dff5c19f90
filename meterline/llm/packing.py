"""Pack tokenised documents into training sequences, best fit decreasing.

Which pieces share a sequence depends only on their lengths, and there are no
more lengths than a sequence has tokens. So the packing is worked out once for
the histogram of lengths, for runs of equal sequences at a time, and each piece
finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.llm.byte_pair import encoder, vocabulary_path
from meterline.llm.storage import stored, text_table
from meterline.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0


class Run(NamedTuple):
    """Pieces ``first`` to ``first + pieces - 1`` of one length, ``each`` to a sequence from ``sequence`` on."""

    length: int
    first: int
    pieces: int
    sequence: int
    each: int
    offset: int


class OpenSequences:
    """Segment tree over the room left: finds the tightest open sequences in logarithmic time."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int, n: int) -> None:
        """``n`` sequences, numbered from ``sequence``, have this room."""
        if n and room:
            self.at[room].append((sequence, n))
            self._add(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._add(room, -1)
        return self.at[room].pop()

    def tightest(self, length: int) -> int | None:
        """The least room that fits ``length``, or None."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Run]:
    """Best-fit-decreasing places for ``histogram`` (pieces by length)."""
    runs, open_, sequences = [], OpenSequences(capacity), 0
    for length in sorted(histogram, reverse=True):
        first, left = 0, histogram[length]
        while left:
            room = open_.tightest(length)
            if room is None:
                new = -(-left // (capacity // length))
                open_.put(capacity, sequences, new)
                sequences, room = sequences + new, capacity
            at, n = open_.take(room)
            each = min(room // length, left)
            used = min(n, left // each)
            runs.append(Run(length, first, used * each, at, each, capacity - room))
            open_.put(room - each * length, at, used)
            open_.put(room, at + used, n - used)
            first, left = first + used * each, left - used * each
    return runs


NUMBERS = "_part int, _nth long"


def numbering(capacity: int):
    """Adds to batches of pieces the task, and each piece's number among those of its length there."""
    part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)

    def add(batch: pd.DataFrame) -> pd.DataFrame:
        length = batch["length"].to_numpy()
        nth = seen[length] + batch.groupby("length").cumcount().to_numpy()
        np.add.at(seen, length, 1)
        return batch.assign(_part=part, _nth=nth)

    return add


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length and ids (little-endian unsigned
    32-bit integers). Each document ends with ``end_id``; null and empty texts
    are that id alone. Only longer documents are cut, and only their first
    piece may be shorter than ``capacity``. Two more columns number the pieces
    for ``pack``, which drops them.
    """
    path, end = vocabulary_path(tokenizer), int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, number = encoder(path).encode, numbering(capacity)
        for batch in batches:
            rows = []
            for k, text in enumerate(batch["text"]):
                ids = encode(text) + end
                total = len(ids) // 4
                stop = total % capacity or capacity
                start = piece = 0
                while start < total:
                    rows.append((k, piece, start, stop - start, ids[4 * start : 4 * stop]))
                    start, stop, piece = stop, stop + capacity, piece + 1
            made = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids"])
            made.insert(0, "doc_id", batch["doc_id"].take(made.pop("row")).to_numpy())
            yield number(made)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_table(docs).mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids binary, {NUMBERS}")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences as best fit decreasing needs.

    Reads ``length`` (1 to ``capacity``) and keeps all columns. Equal lengths
    and repeated rows each get a place of their own; no pieces give no rows.
    """

    if "_nth" not in pieces.columns:
        schema = re.sub(r"^struct<(.*)>$", r"\1", pieces.schema.simpleString())
        pieces = pieces.mapInPandas(lambda batches: map(numbering(capacity), batches), f"{schema}, {NUMBERS}")
    pieces = stored(pieces, "pieces")
    counts = stored(pieces.groupBy("_part", "length").agg(F.count("*").alias("n")), "lengths")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    # The plan has a few runs for each length, however many documents there are.
    runs = [tuple(r) for r in plan_sequences(histogram, capacity)]
    names = "length long, _first long, _pieces long, _sequence long, _each long, _offset long"
    plan = F.broadcast(pieces.sparkSession.createDataFrame(runs, names))
    nth = F.col("_nth") + F.col("_before") - F.col("_first")
    placed = pieces.join(before, ["_part", "length"]).join(plan, "length").filter((nth >= 0) & (nth < F.col("_pieces")))
    kept = [c for c in pieces.columns if not c.startswith("_")]
    return placed.select(
        *kept,
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "_part", "_nth"))
