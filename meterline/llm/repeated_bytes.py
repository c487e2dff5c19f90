"""Remove long byte strings that occur more than once in a corpus.

Substrings are ranked by prefix doubling: the rank of 2L bytes at a position
comes from the ranks of L bytes there and L further on. Positions whose rank
nobody shares drop out, and the others are ranked again over more bytes until
the length asked for is reached.

Ranks are 64-bit hashes, so a task doubles them without the others up to the
length of an anchor. From every string of the full length, the part with the
least rank is its anchor; equal strings have equal anchors at equal distances.
Spark first sorts anchors with the stretch of text that their strings cover.
An anchor that occurs once rules out its strings, and a stretch that recurs
settles all of its own. Only strings in the remaining stretches, at the edges
of what texts share, are sorted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.packed_ints import ranges_of, restore, restore_sorted, squeeze, squeeze_sorted
from meterline.llm.storage import stored, text_table
from meterline.tables import read_table

STRING_BYTES = 200
#: Bytes of an anchor, a power of two up to half of the string.
ANCHOR_BYTES = 64
#: Text in one chunk, and in the corpus for each range of ranks that one task sorts.
#: Longer texts are cut, so chunks stay below twice this size.
CHUNK_BYTES, RANGE_BYTES = 4_000_000, 8_000_000
LEAST_RANGES = 128
#: Low bits of an anchor's rank that give way to its place in the chunk.
PLACE_BITS = 28

REPEATED, SORT_STRINGS = 1, 2

RESULT = ["doc_id", "n_bytes", "removed", "kept"]


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Rank of two strings, one after the other, from their ranks."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed


class ChunkStrings:
    """The strings of a chunk's texts, by the anchors they share.

    ``start`` and ``end`` are the first and last starts of the strings of each
    stretch; ``first`` and ``owner`` lead from distinct stretches to one of
    their places and from all places to the distinct ones.
    """

    def __init__(self, data: bytes, sizes: np.ndarray, length: int):
        self.length, self.text = length, np.frombuffer(data, dtype=np.uint8)
        rank, span = self.text.astype(np.uint64) + np.uint64(1), 1
        while span < ANCHOR_BYTES and len(rank) > span:
            rank, span = _pair(rank[:-span], rank[span:]), 2 * span
        self.rank = rank
        reach = length - ANCHOR_BYTES + 1
        n = len(self.text) - length + 1
        if n <= 0:
            least = np.empty(0, dtype=np.uint64)
        else:
            low = np.uint64((1 << PLACE_BITS) - 1)
            least, span = (rank & ~low) | np.arange(len(rank), dtype=np.uint64), 1
            while 2 * span <= reach:
                least, span = np.minimum(least[:-span], least[span:]), 2 * span
            least = np.minimum(least[:n], least[reach - span : reach - span + n]) & low
        # Strings end inside their text.
        ends = np.cumsum(sizes)
        inside = np.zeros(len(least) + 1, dtype=np.int32)
        whole = sizes >= length
        np.add.at(inside, (ends - sizes)[whole], 1)
        np.add.at(inside, (ends - length + 1)[whole], -1)
        inside = np.cumsum(inside[:-1]) > 0
        change = np.flatnonzero(np.diff(least.astype(np.int64), prepend=-1, append=-1) | np.diff(inside, prepend=False, append=False)) if len(least) else np.empty(0, dtype=np.int64)
        start, end = change[:-1], change[1:] - 1
        kept = inside[start] if len(start) else np.empty(0, dtype=bool)
        self.start, self.end = start[kept], end[kept]
        place = least[self.start].astype(np.int64)
        anchor = rank[place]
        stretch = _pair(_pair(self.strings(self.start), self.strings(self.end)), (place - self.start).astype(np.uint64) * np.uint64(length) + (self.end - self.start).astype(np.uint64))
        order = np.lexsort((stretch, anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(stretch[order]) != 0)
        self.first = order[new]
        self.owner = np.empty(len(order), dtype=np.int64)
        self.owner[order] = np.cumsum(new) - 1
        self.anchor, self.stretch = anchor[self.first], stretch[self.first]
        self.counts = np.bincount(self.owner, minlength=len(self.first))

    def strings(self, at: np.ndarray) -> np.ndarray:
        """Ranks of the whole strings that start at the given places."""
        rank, span = self.rank[at], ANCHOR_BYTES
        while span < self.length:
            step = min(span, self.length - span)
            # The same doubling, for these places only.
            rank, span = _pair(rank, self._over(at + step, span)), span + step
        return rank

    def _over(self, at: np.ndarray, span: int) -> np.ndarray:
        rank, reached = self.rank[at], ANCHOR_BYTES
        while reached < span:
            step = min(reached, span - reached)
            rank, reached = _pair(rank, self._over(at + step, reached)), reached + step
        return rank

    def places(self, stretches: np.ndarray) -> np.ndarray:
        """Starts of all strings in the given places of stretches."""
        start, size = self.start[stretches], self.end[stretches] - self.start[stretches] + 1
        return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _judge_stretches(arrived: pd.DataFrame) -> pd.DataFrame:
    """Which stretches recur, and which need their strings sorted, for one range of anchors."""
    sizes = arrived["n"].to_numpy()
    join = lambda column, read: np.concatenate([read(d, n) for d, n in zip(arrived[column], sizes)])
    anchor, stretch, counts = join("keys", restore_sorted), join("stretches", restore), join("counts", restore)
    order = np.lexsort((stretch, anchor))
    new_anchor = np.ones(len(order), dtype=bool)
    new_anchor[1:] = np.diff(anchor[order]) != 0
    new = new_anchor.copy()
    new[1:] |= np.diff(stretch[order]) != 0
    kind, group = np.cumsum(new) - 1, np.cumsum(new_anchor) - 1
    total = np.bincount(kind, counts[order])[kind]
    contested = np.bincount(group, new)[group] > 1
    codes = np.empty(len(order), dtype=np.uint64)
    codes[order] = REPEATED * (total > 1) + SORT_STRINGS * (contested & new)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    return arrived[["chunk", "range", "n"]].assign(answer=[squeeze(p) for p in parts])


def _judge_strings(arrived: pd.DataFrame) -> pd.DataFrame:
    """Which strings recur, for one range of ranks."""
    sizes = arrived["n"].to_numpy()
    keys = np.concatenate([restore_sorted(k, n) for k, n in zip(arrived["keys"], sizes)])
    counts = np.concatenate([restore(c, n) for c, n in zip(arrived["counts"], sizes)])
    _, place = np.unique(keys, return_inverse=True)
    repeated = (np.bincount(place, counts) > 1)[place].astype(np.uint64)
    parts = np.split(repeated, np.cumsum(sizes)[:-1])
    return arrived[["chunk", "range", "n"]].assign(answer=[squeeze(p) for p in parts])


def _answers(returned: pd.DataFrame) -> np.ndarray:
    returned = returned.sort_values("range")
    parts = [restore(a, n) for a, n in zip(returned["answer"], returned["n"])]
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def _spans(gone: np.ndarray) -> np.ndarray:
    """Start and end of each run of marked bytes."""
    return np.flatnonzero(np.diff(gone, prepend=False, append=False)).reshape(-1, 2)


def _cut(text: np.ndarray, gone: np.ndarray) -> tuple[list, bytes]:
    """The runs of marked bytes, and the text without them."""
    return _spans(gone).tolist(), text[~gone].tobytes()


def without_repeats(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Every text's UTF-8 bytes without those in strings of ``length`` bytes that start anywhere else too.

    Returns doc_id, n_bytes, removed (array of [start, end) in bytes) and kept
    (binary; a cut can split a character). Strings never cross texts, overlap
    counts, and all copies go, the first one too. Null and empty texts are
    empty, shorter ones stay whole, and repeated rows repeat each other. Long
    texts are searched in pieces, each with the strings that start in it.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, made, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def pack(ids, texts, whole=None, at=None) -> pd.DataFrame:
            return pd.DataFrame({
                "chunk": [(task << 32) + 2 * made + (whole is not None)], "doc_ids": [ids], "sizes": [[len(t) for t in texts]],
                "data": [zstandard.ZstdCompressor(3).compress(b"".join(texts))],
                "whole": pd.array([whole], dtype="Int64"), "at": pd.array([at], dtype="Int64"),
            })

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                doc_id, text = None if pd.isna(doc_id) else doc_id, (text or "").encode()
                if len(text) > CHUNK_BYTES + length:
                    whole = (task << 32) + made
                    for at in range(0, len(text) - length + 1, CHUNK_BYTES):
                        yield pack([doc_id], [text[at : at + CHUNK_BYTES + length - 1]], whole, at)
                        made += 1
                    continue
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield pack(ids, texts)
                    made, ids, texts, size = made + 1, [], [], 0
        if ids:
            yield pack(ids, texts)

    chunks = stored(
        text_table(docs).mapInPandas(
            gathered, f"chunk long, doc_ids array<{kind}>, sizes array<long>, data binary, whole long, at long"
        ),
        "chunks",
    )
    total, pieces = chunks.agg(
        F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.count("whole")
    ).first()
    bits = max(LEAST_RANGES, (total or 0) // RANGE_BYTES).bit_length()

    def opened(row) -> ChunkStrings:
        return ChunkStrings(zstandard.ZstdDecompressor().decompress(row.data), np.asarray(row.sizes, dtype=np.int64), length)

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                own = opened(row)
                parts = ranges_of(own.anchor, bits)
                yield pd.DataFrame({
                    "chunk": row.chunk, "range": [k for k, _, _ in parts], "n": [b - a for _, a, b in parts],
                    "keys": [squeeze_sorted(own.anchor[a:b], bits) for _, a, b in parts],
                    "stretches": [squeeze(own.stretch[a:b]) for _, a, b in parts],
                    "counts": [squeeze(own.counts[a:b]) for _, a, b in parts],
                })

    def strings(chunk: pd.DataFrame, returned: pd.DataFrame) -> pd.DataFrame:
        row = next(chunk.itertuples())
        own, codes = opened(row), _answers(returned)
        keys, counts = np.unique(own.strings(own.places(own.first[codes & SORT_STRINGS > 0])), return_counts=True)
        parts = ranges_of(keys, bits)
        return pd.DataFrame({
            "chunk": row.chunk, "range": [k for k, _, _ in parts], "n": [b - a for _, a, b in parts],
            "keys": [squeeze_sorted(keys[a:b], bits) for _, a, b in parts], "counts": [squeeze(counts[a:b]) for _, a, b in parts],
        })

    def covered(row, returned: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        own = opened(row)
        codes = _answers(returned[returned["step"] == 0])
        places = own.places(own.first[codes & SORT_STRINGS > 0])
        _, back = np.unique(own.strings(places), return_inverse=True)
        single = _answers(returned[returned["step"] == 1])
        repeated = np.flatnonzero(codes[own.owner] & REPEATED > 0)
        cover = np.zeros(len(own.text) + 1, dtype=np.int32)
        np.add.at(cover, own.start[repeated], 1)
        np.add.at(cover, own.end[repeated] + length, -1)
        if len(places):
            places = places[single[back] > 0]
            np.add.at(cover, places, 1)
            np.add.at(cover, places + length, -1)
        return own.text, np.cumsum(cover[:-1]) > 0

    def kept(chunk: pd.DataFrame, returned: pd.DataFrame) -> pd.DataFrame:
        row = next(chunk.itertuples())
        text, gone = covered(row, returned)
        rows, at = [], 0
        for doc_id, size in zip(row.doc_ids, row.sizes):
            rows.append((doc_id, size, *_cut(text[at : at + size], gone[at : at + size])))
            at += size
        return pd.DataFrame(rows, columns=RESULT).astype({"doc_id": object})

    def piece(chunk: pd.DataFrame, returned: pd.DataFrame) -> pd.DataFrame:
        row = next(chunk.itertuples())
        text, gone = covered(row, returned)
        return pd.DataFrame({
            "whole": [row.whole], "at": [row.at], "doc_id": pd.Series([row.doc_ids[0]], dtype=object),
            "text": [text.tobytes()], "spans": [_spans(gone).tolist()],
        })

    def joined(parts: pd.DataFrame) -> pd.DataFrame:
        size = max(at + len(text) for at, text in zip(parts["at"], parts["text"]))
        text, gone = np.empty(size, dtype=np.uint8), np.zeros(size, dtype=bool)
        for part in parts.itertuples():
            text[part.at : part.at + len(part.text)] = np.frombuffer(part.text, dtype=np.uint8)
            for start, end in part.spans:
                gone[part.at + start : part.at + end] = True
        return pd.DataFrame([(parts["doc_id"].iloc[0], size, *_cut(text, gone))], columns=RESULT).astype({"doc_id": object})

    answer = "chunk long, range long, n long, answer binary"
    by_chunk = chunks.groupBy("chunk")
    sent = chunks.mapInPandas(stretches, "chunk long, range long, n long, keys binary, stretches binary, counts binary")
    first = stored(sent.groupBy("range").applyInPandas(_judge_stretches, answer), "stretches")
    sent = by_chunk.cogroup(first.groupBy("chunk")).applyInPandas(strings, "chunk long, range long, n long, keys binary, counts binary")
    second = stored(sent.groupBy("range").applyInPandas(_judge_strings, answer), "strings")
    answers = first.withColumn("step", F.lit(0)).union(second.withColumn("step", F.lit(1)))
    result = f"doc_id {kind}, n_bytes long, removed array<array<long>>, kept binary"
    if not pieces:
        return by_chunk.cogroup(answers.groupBy("chunk")).applyInPandas(kept, result)
    # Chunks of pieces have odd numbers, which tells their answers apart.
    judged = lambda which: chunks.filter(which).groupBy("chunk").cogroup(answers.filter(which).groupBy("chunk"))
    parts = judged("chunk % 2 = 1").applyInPandas(
        piece, f"whole long, at long, doc_id {kind}, text binary, spans array<array<long>>"
    )
    short = judged("chunk % 2 = 0").applyInPandas(kept, result)
    return short.union(parts.groupBy("whole").applyInPandas(joined, result))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps without its repeated strings of 200 bytes."""
    found = without_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
