"""Near-duplicate documents by SimHash, compared on vertical bit planes.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that
can lie within the radius share several of their 16-bit quarters, so only
those are compared: 64 fingerprints are stored as 64 words, one for each bit
position, and one exclusive-or updates 64 distances at once. Carry-save
counters add up the differing bits, and a block of 64 is abandoned as soon as
all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterline.llm.components import connected_components
from meterline.llm.storage import stored, text_table
from meterline.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints compared as one group; larger groups are split by their neighbourhoods.
GROUP_SIZE = 1024
#: Shingles whose bits are unpacked together.
SHINGLE_BLOCK = 50_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = ends[-n:]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, SHINGLE_BLOCK):
        spans = zip(starts[at : at + SHINGLE_BLOCK][: n - at].tolist(), ends[at : at + SHINGLE_BLOCK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def _planes(members: np.ndarray, words: np.ndarray, total: int) -> np.ndarray:
    """Bit planes [64, total] of fingerprints that lie in 64-bit words at lanes ``words``."""
    lanes = np.zeros(total * 64, dtype=np.uint64)
    lanes[words] = members
    bits = np.unpackbits(lanes.astype("<u8").view(np.uint8), bitorder="little").reshape(total, 64, 64)
    planes = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8").reshape(64, total)


def near_pairs(groups: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j), in the concatenated groups, of members of one group within the radius."""
    sizes = np.array([len(g) for g in groups])
    widths = -(-sizes // 64)
    first_word, first = np.cumsum(widths) - widths, np.cumsum(sizes) - sizes
    members = np.concatenate(groups)
    group = np.repeat(np.arange(len(groups)), sizes)
    lane = first_word[group] * 64 + np.arange(len(members)) - first[group]
    planes = _planes(members, lane, int(widths.sum()))
    at_lane = np.full(planes.shape[1] * 64, -1)
    at_lane[lane] = np.arange(len(members))
    used = np.packbits(at_lane.reshape(-1, 64) >= 0, axis=1, bitorder="little").view("<u8").ravel()

    # One row for each fingerprint and each word of its group.
    reach = widths[group]
    query = np.repeat(np.arange(len(members)), reach)
    word = first_word[group][query] + np.arange(len(query)) - np.repeat(np.cumsum(reach) - reach, reach)
    counters = [np.zeros(len(query), dtype=np.uint64) for _ in range(max(1, radius.bit_length()))]
    over = ~used[word]
    for bit in range(64):
        carry = planes[bit][word] ^ (np.uint64(0) - ((members[query] >> np.uint64(bit)) & np.uint64(1)))
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        over |= carry
        if bit % 8 == 7:
            above, equal = np.zeros_like(over), ~np.zeros_like(over)
            for k in reversed(range(len(counters))):
                want = ~np.uint64(0) if radius >> k & 1 else np.uint64(0)
                above |= equal & counters[k] & ~want
                equal &= ~(counters[k] ^ want)
            over |= above
            left = over != ~np.uint64(0)
            if not left.all():
                query, word, over = query[left], word[left], over[left]
                counters = [c[left] for c in counters]
    row, bit = np.nonzero(np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64))
    return query[row], at_lane[word[row] * 64 + bit]


def _spanning_links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """For each member of each group, a link to the first one that near members lead to."""
    for batch in batches:
        groups, work = [], 0
        arrays = [np.asarray(m, dtype=np.int64).view(np.uint64) for m in batch["members"]]
        for k, members in enumerate(arrays):
            groups.append(members)
            work += len(members) * -(-len(members) // 64)
            if work < 200_000 and k + 1 < len(arrays):
                continue
            i, j = near_pairs(groups, radius)
            root = np.arange(sum(map(len, groups)))
            while True:
                low = root.copy()
                np.minimum.at(low, i, root[j])
                low = low[low]
                if (low == root).all():
                    break
                root = low
            values = np.concatenate(groups).view(np.int64)
            linked = root != np.arange(len(root))
            yield pd.DataFrame({"a": values[root[linked]], "b": values[linked]})
            groups, work = [], 0


def near_links(prints: DataFrame, radius: int = MAX_DISTANCE, group_size: int = GROUP_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``print``, distinct) within the radius.

    Not every close pair is returned, but a path of links joins each.
    """
    # radius + 2 equal parts: a close pair agrees in two of them at least.
    parts = radius + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    part = [(1 << edges[k + 1]) - (1 << edges[k]) for k in range(parts)]
    masks = [part[i] | part[j] for i, j in combinations(range(parts), 2)]
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("print").bitwiseAND(signed(m)).alias("part")) for k, m in enumerate(masks)])
    keyed = prints.select("print", F.explode(keys).alias("key")).select("print", "key.mask", "key.part")
    sizes = stored(keyed.groupBy("mask", "part").agg(F.count("*").alias("size")).filter("size > 1"), "groups")
    members = F.collect_list("print").alias("members")
    usual = keyed.join(sizes.filter(F.col("size") <= group_size), ["mask", "part"]).groupBy("mask", "part").agg(members)
    found = usual.select("members").mapInPandas(lambda b: _spanning_links(b, radius), "a long, b long")
    large = sizes.filter(F.col("size") > group_size)
    if large.isEmpty():
        return found
    # Fingerprints within the radius have a common neighbour half-way; few can share one.
    half = (radius + 1) // 2
    flips = [0] + [sum(1 << b for b in bits) for n in range(1, half + 1) for bits in combinations(range(64), n)]
    near = F.explode(F.transform(F.array(*[signed(f) for f in flips]), lambda f: F.col("print").bitwiseXOR(f)))
    around = keyed.join(large, ["mask", "part"]).select("print").distinct().select("print", near.alias("middle"))
    around = around.groupBy("middle").agg(members).filter(F.size("members") > 1)
    return found.union(around.select("members").mapInPandas(lambda b: _spanning_links(b, radius), "a long, b long"))


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """Every row's id, text hash and fingerprint; every fingerprint's smallest id and group."""

    @F.pandas_udf("long")
    def printed(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    rows = text_table(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), printed("text").alias("print"))
    rows = stored(rows, "fingerprints")
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "prints")
    roots = connected_components(near_links(prints.select("print"), radius)).withColumnRenamed("node", "print")
    group = F.coalesce("root", "print").alias("group")
    return rows, stored(prints.join(roots, "print", "left").select("print", "first_id", group), "groups")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (long) and component_id for every row.

    component_id is the smallest doc_id that links of at most ``radius``
    differing bits lead to. Null, empty and blank texts have fingerprint 0
    and link like any other. Repeated rows and equal texts fall together;
    rows without a doc_id take part but name no component.
    """
    rows, prints = _grouped(docs, shingle_words, radius)
    smallest = prints.groupBy("group").agg(F.min("first_id").alias("component_id"))
    prints = stored(prints.join(smallest, "group").select("print", "component_id"), "components")
    return rows.join(prints, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest doc_id.

    Rows without a doc_id stay only if no row of their group has one.
    """
    rows, prints = _grouped(docs, shingle_words, radius)
    rows = rows.join(prints.select("print", "group"), "print")
    rows = rows.groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_hash", "n")).alias("kept")
    kept = stored(rows.groupBy("group").agg(first).select("kept.*"), "kept")

    def matching(some: DataFrame) -> DataFrame:
        same = docs["doc_id"].eqNullSafe(some["doc_id"]) & (F.xxhash64(docs["text"]) == some["text_hash"])
        return docs.join(some, same, "left_semi")

    found = matching(kept.filter("n = 1"))
    repeated = kept.filter("n > 1")
    return found if repeated.isEmpty() else found.union(matching(repeated).dropDuplicates(["doc_id", "text"]))


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
