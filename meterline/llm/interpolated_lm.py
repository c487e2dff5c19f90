"""Score texts with an interpolated trigram language model of the corpus itself.

A token's probability mixes the maximum-likelihood estimates of its trigram,
its bigram and its unigram with a uniform one. The weights depend on how often
the longest known context was seen and are learnt by expectation-maximisation
on texts that were left out of the counts.

Texts are kept in chunks of numbered tokens. A chunk sends each distinct
n-gram once, in sorted arrays cut by ranges of a 64-bit hash, to the task that
adds up that range, and gets the corpus counts back in the same order. So
counts follow the input, no frequent word meets in one task row by row, and no
vocabulary has to fit anywhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from meterline.llm.packed_ints import ranges_of, restore, restore_sorted, squeeze, squeeze_sorted
from meterline.llm.storage import stored, text_table
from meterline.tables import read_table

#: Tokens of whole texts that make up one chunk, and n-grams that one task adds up.
CHUNK_TOKENS, RANGE_KEYS = 600_000, 500_000
LEAST_RANGES = 128
#: Hashes of bigrams and trigrams are so many bits longer than the corpus needs, so
#: one n-gram in about 8,000 shares its count with another. Words keep all 64 bits.
EXTRA_BITS = 13
#: How texts take part: only scored, counted, or left out of the counts that weights are learnt with.
SCORED, COUNTED, TUNING = 0, 1, 2
#: One in so many learning texts serves to learn the weights.
TUNING_SHARE = 16
#: Estimates are told apart in steps of this power of two when weights are learnt.
STEPS_PER_OCTAVE, NEVER = 2, 10_000
ESTIMATES = ["triple", "pair", "word"]
#: Contexts of one word have the classes below this, contexts of two words those from it on.
TWO_WORDS = 65
EM_ROUNDS = 100
HELD_OUT_OF, HELD_OUT = 7, 2

# No word contains a space. The end of one text is also the context that the next begins in.
END = b" end"


def tokens_of(text: str | None) -> list[bytes]:
    """Words between white space, A-Z lower-cased, then one end."""
    return [*(text or "").encode().lower().split(), END]


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of (chunk, role, doc_ids, lengths, tokens, words): texts as numbers of the chunk's words."""
    task, made = TaskContext.get().partitionId(), 0
    open_: dict[int, tuple[defaultdict, list, list]] = {}
    size = dict.fromkeys((SCORED, COUNTED, TUNING), 0)

    def closed(role: int) -> pd.DataFrame:
        nonlocal made
        number, ids, texts = open_.pop(role)
        words = np.array([xxh64_intdigest(w) for w in number], dtype=np.uint64) | np.uint64(1)
        made, size[role] = made + 1, 0
        return pd.DataFrame({
            "chunk": [(task << 32) + made], "role": [role], "doc_ids": [ids], "lengths": [[len(t) for t in texts]],
            "tokens": [squeeze(np.concatenate(texts))], "words": [words.tobytes()], "n_tokens": [sum(map(len, texts))],
        })

    for batch in batches:
        for doc_id, text, role in zip(batch["doc_id"].astype(object), batch["text"], batch["role"]):
            if role not in open_:
                number: defaultdict = defaultdict()
                number.default_factory = number.__len__
                number[END]
                open_[role] = (number, [], [])
            number, ids, texts = open_[role]
            words = tokens_of(text)
            ids.append(None if pd.isna(doc_id) else doc_id)
            texts.append(np.fromiter(map(number.__getitem__, words), dtype=np.uint32, count=len(words)))
            size[role] += len(words)
            if size[role] >= CHUNK_TOKENS:
                yield closed(role)
    for role in list(open_):
        yield closed(role)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two n-grams, one after the other, from their hashes."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


class ChunkKeys:
    """Distinct n-grams of a chunk: its words (odd hashes), and its bigrams and trigrams (even).

    ``spare`` is how many bits the longer n-grams' hashes can do without in a
    corpus of this size (see ``EXTRA_BITS``).
    """

    def __init__(self, tokens: bytes, words: bytes, n_tokens: int, spare: int):
        self.tokens = restore(tokens, n_tokens).astype(np.int64)
        word = np.frombuffer(words, dtype=np.uint64)
        self.before = np.concatenate(([0], self.tokens[:-1]))
        # A text's first word has the end as its context, whatever came before.
        earlier = np.where(self.before == 0, 0, np.concatenate(([0], self.before[:-1])))
        short = lambda keys: (keys >> np.uint64(spare)) & ~np.uint64(1)
        pairs, self.pair, n_pairs = np.unique(
            short(_joined(word[self.before], word[self.tokens])), return_inverse=True, return_counts=True
        )
        triples, self.triple, n_triples = np.unique(
            short(_joined(_joined(word[earlier], word[self.before]), word[self.tokens])), return_inverse=True, return_counts=True
        )
        self.triple += len(pairs)
        longer = np.concatenate((pairs, triples))
        self.word_order, self.longer_order, self.spare = np.argsort(word), np.argsort(longer), spare
        self.words, self.longer = word[self.word_order], longer[self.longer_order]
        self.word_counts = np.bincount(self.tokens, minlength=len(word))[self.word_order]
        self.longer_counts = np.concatenate((n_pairs, n_triples))[self.longer_order]

    def ranges(self, bits: int) -> pd.DataFrame:
        """The n-grams by range of their hashes; there are fewer ranges of words, numbered first."""
        few, rows = max(1, bits - 3), []
        for k, a, b in ranges_of(self.words, few):
            rows.append((k, b - a, squeeze_sorted(self.words[a:b], few), squeeze(self.word_counts[a:b])))
        shift = np.uint64(self.spare)
        for k, a, b in ranges_of(self.longer << shift, bits):
            rows.append(((1 << few) + k, b - a, squeeze_sorted(self.longer[a:b], bits + self.spare), squeeze(self.longer_counts[a:b])))
        return pd.DataFrame(rows, columns=["range", "n", "keys", "counts"])

    def corpus_counts(self, returned: np.ndarray) -> dict[str, np.ndarray]:
        """For each token, the corpus counts of its trigram, bigram and itself, and of the contexts of two and one words."""
        words, longer = np.empty(len(self.words)), np.empty(len(self.longer))
        words[self.word_order], longer[self.longer_order] = returned[: len(words)], returned[len(words) :]
        pair, context = longer[self.pair], words[self.before]
        before_pair = np.where(self.before == 0, context, np.concatenate(([0], pair[:-1])))
        return {"triple": longer[self.triple], "pair": pair, "word": words[self.tokens], "two": before_pair, "one": context}


def _add_up(arrived: pd.DataFrame) -> pd.DataFrame:
    """Corpus counts of one range of n-grams, returned to each chunk in its own order."""
    keys = [restore_sorted(k, n) for k, n in zip(arrived["keys"], arrived["n"])]
    ends = np.cumsum(arrived["n"].to_numpy())
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    counts = [restore(c, n) for c, n in zip(arrived["counts"], arrived["n"])]
    role = arrived["role"].to_numpy()
    total = lambda roles: np.bincount(place, np.concatenate([c * np.uint64(r in roles) for c, r in zip(counts, role)]), len(distinct)).astype(np.uint64)
    kept = total({COUNTED})
    learnt = kept + total({TUNING})
    at = np.split(place, ends[:-1])
    known = int(((learnt > 0) & (distinct & np.uint64(1) == 1)).sum())
    return pd.DataFrame({
        "chunk": arrived["chunk"], "role": role, "range": arrived["range"], "n": arrived["n"],
        "learnt": [squeeze(learnt[p]) for p in at],
        "kept": [squeeze(kept[p]) if r == TUNING else b"" for p, r in zip(at, role)],
        "distinct_words": [known] + [0] * (len(at) - 1),
    })


def _returned(counts: pd.DataFrame, column: str) -> np.ndarray:
    counts = counts.sort_values("range")
    return np.concatenate([restore(c, n) for c, n in zip(counts[column], counts["n"])]).astype(np.float64)


def context_class(two: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The class of a token's context, from the counts of the two words and of the one word before it.

    Contexts seen about equally often share weights: once, 2-3, 4-7 times and
    so on. Where the two words never met, the last one decides; 0 if it is new too.
    """
    octave = lambda count: np.floor(np.log2(np.maximum(count, 1))).astype(np.int64)
    return np.where(two > 0, TWO_WORDS + octave(two), np.where(one > 0, 1 + octave(one), 0))


def estimates_of(counts: dict[str, np.ndarray], total: int) -> np.ndarray:
    """Maximum-likelihood estimates of each token by trigram, bigram and unigram."""
    return np.stack([
        counts["triple"] / np.maximum(counts["two"], 1), counts["pair"] / np.maximum(counts["one"], 1), counts["word"] / max(total, 1)
    ], axis=1)


def steps_of(estimates: np.ndarray) -> np.ndarray:
    """Their base-2 logarithms in whole steps, or NEVER."""
    logs = np.log2(np.where(estimates > 0, estimates, 1.0))
    return np.where(estimates > 0, np.round(STEPS_PER_OCTAVE * logs), NEVER)


def learn_weights(events: pd.DataFrame, uniform: float) -> np.ndarray:
    """Weights (trigram, bigram, unigram, uniform) by context class from (context, triple, pair, word, n).

    The estimates are base-2 logarithms in steps, or NEVER. Classes with few
    events lean on the weights of all contexts.
    """
    estimates = np.stack([
        *(np.where(events[c] == NEVER, 0.0, 2.0 ** (events[c] / STEPS_PER_OCTAVE)) for c in ESTIMATES),
        np.full(len(events), uniform),
    ], axis=1)

    def maximise(rows: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
        n, p = events["n"].to_numpy(float)[rows], estimates[rows]
        for _ in range(EM_ROUNDS):
            shares = p * weights
            shares *= (n / shares.sum(axis=1))[:, None]
            weights = shares.sum(axis=0) + prior
            weights /= weights.sum()
        return weights

    start = np.array([0.3, 0.3, 0.2, 0.2])
    overall = maximise(np.arange(len(events)), start, np.full(4, 0.1)) if len(events) else start
    table = np.tile(overall, (2 * TWO_WORDS, 1))
    context = events["context"].to_numpy()
    for c in np.unique(context):
        table[c] = maximise(np.flatnonzero(context == c), overall, 10 * overall)
    # Contexts that never occurred have no estimate to give weight to.
    table[:TWO_WORDS, 0] = table[0, 1] = 0
    return table / table.sum(axis=1, keepdims=True)


def score_texts(docs: DataFrame, learning: str = "learning") -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``learning`` is true.

    ``docs`` has doc_id, text and that flag (null: false). Returns doc_id,
    n_tokens, n_known (tokens seen in learning), train_tokens, base_score
    (add-one unigrams) and score. Null and empty texts are one end token;
    repeated rows are learnt and scored each time. If nothing is learnt, both
    scores are those of a uniform choice.
    """
    tuning = F.pmod(F.xxhash64("text"), F.lit(TUNING_SHARE)) == 0
    role = F.when(F.coalesce(docs[learning], F.lit(False)), F.when(tuning, TUNING).otherwise(COUNTED)).otherwise(SCORED)
    kind = docs.schema["doc_id"].dataType.simpleString()
    chunks = stored(
        docs.select("doc_id", "text", role.alias("role")).mapInPandas(
            _chunks,
            f"chunk long, role int, doc_ids array<{kind}>, lengths array<long>, tokens binary, words binary, n_tokens long",
        ),
        "chunks",
    )
    tokens = {r["role"]: r["n"] for r in chunks.groupBy("role").agg(F.sum("n_tokens").alias("n")).collect()}
    bits = max(LEAST_RANGES, sum(tokens.values()) // RANGE_KEYS).bit_length()
    spare = max(0, 64 - EXTRA_BITS - max(20, sum(tokens.values()).bit_length()))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield ChunkKeys(row.tokens, row.words, row.n_tokens, spare).ranges(bits).assign(chunk=row.chunk, role=row.role)

    sent = chunks.select("chunk", "role", "tokens", "words", "n_tokens").mapInPandas(
        cut, "range long, chunk long, role int, n long, keys binary, counts binary"
    )
    counts = stored(
        sent.groupBy("range").applyInPandas(
            _add_up, "chunk long, role int, range long, n long, learnt binary, kept binary, distinct_words long"
        ),
        "counts",
    )
    kept_tokens = tokens.get(COUNTED, 0)
    train_tokens = kept_tokens + tokens.get(TUNING, 0)
    distinct = counts.agg(F.sum("distinct_words")).first()[0] or 0
    uniform = 1 / (distinct + 1)

    def events(chunk: pd.DataFrame, returned: pd.DataFrame) -> pd.DataFrame:
        row = next(chunk.itertuples())
        counts = ChunkKeys(row.tokens, row.words, row.n_tokens, spare).corpus_counts(_returned(returned, "kept"))
        found = pd.DataFrame(steps_of(estimates_of(counts, kept_tokens)), columns=ESTIMATES)
        found.insert(0, "context", context_class(counts["two"], counts["one"]))
        return found.astype("int64").value_counts().rename("n").reset_index()

    by_chunk = lambda df: df.groupBy("chunk")
    seen = (
        by_chunk(chunks.filter(F.col("role") == TUNING)).cogroup(by_chunk(counts.filter(F.col("role") == TUNING)))
        .applyInPandas(events, "context long, triple long, pair long, word long, n long")
        .groupBy("context", *ESTIMATES).agg(F.sum("n").alias("n"))
    )
    weights = learn_weights(seen.toPandas(), uniform) if train_tokens else np.tile([0.0, 0.0, 0.0, 1.0], (2 * TWO_WORDS, 1))

    def scores(chunk: pd.DataFrame, returned: pd.DataFrame) -> pd.DataFrame:
        row = next(chunk.itertuples())
        counts = ChunkKeys(row.tokens, row.words, row.n_tokens, spare).corpus_counts(_returned(returned, "learnt"))
        w, word = weights[context_class(counts["two"], counts["one"])], counts["word"]
        p = (w[:, :3] * estimates_of(counts, train_tokens)).sum(axis=1) + w[:, 3] * uniform
        starts = np.cumsum(row.lengths) - row.lengths
        return pd.DataFrame({
            "doc_id": pd.Series(list(row.doc_ids), dtype=object), "n_tokens": row.lengths,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10((word + 1) / (train_tokens + distinct + 1)), starts),
            "score": np.add.reduceat(np.log10(p), starts),
        })

    scored = by_chunk(chunks).cogroup(by_chunk(counts.select("chunk", "range", "n", "learnt"))).applyInPandas(
        scores, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out() -> Column:
    """Whether learning leaves the row out, by its id's checksum; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_OF == HELD_OUT, F.lit(False))


def corpus_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learnt from those that aren't held out."""
    docs = text_table(read_table(spark, tables_dir, "documents")).withColumn("learning", ~held_out())
    scored = score_texts(docs)
    return scored.select("doc_id", held_out().alias("held_out"), *scored.columns[1:])
