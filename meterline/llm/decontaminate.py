"""Find passages of benchmark items in training texts.

All runs of ten item words form an Aho-Corasick automaton over word numbers,
and each text goes through it once. A large benchmark is dealt to several
automata; a worker holds one of them at a time.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.storage import text_table
from meterline.tables import read_table

WINDOW_WORDS = 10
#: Item words that one automaton may hold (about 0.3 GB); larger benchmarks get several.
MAX_ITEM_WORDS = 200_000
#: Characters of text that go through one automaton before the next is built.
TURN_CHARS = 64_000_000

#: ASCII letters and digits and everything beyond ASCII are word characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMAL = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The text's words in order, A-Z lower-cased."""
    return (text or "").encode().translate(_NORMAL).split()


class ItemWindows:
    """Word windows of benchmark items, and the automaton that finds them.

    The automaton tries a node's branches one by one, so each word is written
    as two symbols from separate ranges, which keeps the branches few.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW_WORDS):
        self.number: dict[bytes, tuple[int, int]] = {}
        self.windows: dict[tuple[tuple[int, int], ...], set[str]] = {}
        for item_id, text in items:
            words = [self.number.setdefault(w, self._symbols(len(self.number) + 1)) for w in words_of(text)]
            for k in range(max(1, len(words) - window + 1) if words else 0):
                owners = self.windows.setdefault(tuple(words[k : k + window]), set())
                if item_id is not None:
                    owners.add(item_id)

    @staticmethod
    def _symbols(number: int) -> tuple[int, int]:
        return number % 256, 256 + number // 256

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        built = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, owners in self.windows.items():
            built.add_word(tuple(chain.from_iterable(window)), (len(window), owners))
        built.make_automaton()
        return built

    def hits(self, text: str | None) -> tuple[int, list[list[int]], set[str]]:
        """Words of the text, [start, end) of hit runs among them, and ids of the items found."""
        found: set[str] = set()
        runs: list[list[int]] = []
        words = words_of(text)
        if not words or not self.windows:
            return len(words), runs, found
        number, unknown = self.number.get, self._symbols(0)
        for end, (length, owners) in self.automaton.iter(tuple(chain.from_iterable([number(w, unknown) for w in words]))):
            found |= owners
            end = end // 2 + 1
            start = end - length
            while runs and start <= runs[-1][1]:
                start = min(start, runs.pop()[0])
            runs.append([start, end])
        return len(words), runs, found


class ItemPart:
    """Items for one automaton, packed until a worker needs it."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.packed = zlib.compress(pickle.dumps((items, window)))

    def __getstate__(self):
        return {"packed": self.packed}

    @cached_property
    def windows(self) -> ItemWindows:
        return ItemWindows(*pickle.loads(zlib.decompress(self.packed)))


def item_parts(items: Iterable[tuple[str | None, str | None]], window: int, max_words: int) -> Iterator[ItemPart]:
    """The items in parts of at most ``max_words`` windows; one empty part if there are none.

    A longer item is cut into pieces that share ``window`` - 1 words, so that
    none of its windows is lost.
    """
    part, size = [], 0
    for item_id, text in items:
        words = words_of(text)
        starts = max(1, len(words) - window + 1) if words else 0
        at = 0
        while at < starts:
            if size == max_words:
                yield ItemPart(part, window)
                part, size = [], 0
            taken = min(starts - at, max_words - size)
            part.append((item_id, b" ".join(words[at : at + taken + window - 1]).decode()))
            at, size = at + taken, size + taken
    yield ItemPart(part, window)


def item_windows(benchmark: DataFrame, window: int = WINDOW_WORDS) -> list[Broadcast]:
    """The items of ``benchmark`` (item_id, text) in parts, sent to every executor.

    Null and empty texts have no windows; items without an id are found but
    not named. The driver holds one part at a time, and one partition of the
    table.
    """
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    send = benchmark.sparkSession.sparkContext.broadcast
    return [send(part) for part in item_parts(rows, window, MAX_ITEM_WORDS)]


def _turns(batches: Iterable[pd.Series], max_chars: int) -> Iterator[list[str | None]]:
    """The batches' texts, joined up to about ``max_chars`` characters."""
    turn, size = [], 0
    for texts in batches:
        turn.extend(texts)
        size += int(texts.str.len().sum()) if len(texts) else 0
        if size >= max_chars:
            yield turn
            turn, size = [], 0
    if turn:
        yield turn


def _merged(text: str | None, n_words: int, hits: list[tuple[list[list[int]], set[str]]]) -> tuple[int, int, list[str], list[list[int]]]:
    """Words, hit words, ids of the items found, and [start, end) of hit runs in the text."""
    runs: list[list[int]] = []
    for start, end in sorted(run for found, _ in hits for run in found):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([start, end])
    if not runs:
        return n_words, 0, [], []
    at = [m.span() for m in WORD.finditer(text)]
    items = sorted(set().union(*(ids for _, ids in hits)))
    return n_words, sum(b - a for a, b in runs), items, [[at[a][0], at[b - 1][1]] for a, b in runs]


def benchmark_hits(text: Column, parts: list[Broadcast]) -> Column:
    """Passages of the items in a text: n_words, n_hit, items, spans.

    Null and empty texts have no words. Spans are code-point offsets in the
    original text.
    """
    turn_chars = TURN_CHARS if len(parts) > 1 else 0

    @F.pandas_udf("n_words long, n_hit long, items array<string>, spans array<array<long>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in _turns(batches, turn_chars):
            n_words, hits = [0] * len(texts), [[] for _ in texts]
            for part in parts:
                find = part.value.windows.hits
                for k, t in enumerate(texts):
                    n_words[k], runs, items = find(t)
                    if runs:
                        hits[k].append((runs, items))
                if len(parts) > 1:
                    del find, part.value.windows
            yield pd.DataFrame(map(_merged, texts, n_words, hits), columns=["n_words", "n_hit", "items", "spans"])

    return scanned(text)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its words inside passages of ``benchmark`` and the items they come from."""
    windows = item_windows(read_table(spark, tables_dir, "benchmark"))
    docs = text_table(read_table(spark, tables_dir, "documents"))
    hits = docs.select("doc_id", benchmark_hits(F.col("text"), windows).alias("hit"))
    return hits.select(
        "doc_id", "hit.n_words", "hit.n_hit",
        F.size("hit.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit.items", ","), 256).alias("items_sha256"),
        (F.col("hit.n_hit") > 0).alias("contaminated"),
        F.col("hit.spans").alias("spans"),
    )
