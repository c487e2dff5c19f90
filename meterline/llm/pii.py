"""Find personal data: exact patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers in
their usual forms. A linear-chain conditional random field over word shapes,
trained on a small labelled table, adds spans in unusual ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.pii_examples import SENTENCES
from meterline.llm.storage import text_table
from meterline.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Outside, then the first and the following tokens of each kind.
STATES = ("O", *(f"{at}-{kind}" for kind in KINDS for at in "BI"))
#: Every kind holds a digit, an @ or a word for it, so the field reads what lies this close to one, in whole words.
NEAR = 40
#: Longer parts are read piece by piece, each with so many characters around it.
PIECE, AROUND = 4000, 400
#: Characters whose features are held at a time.
HELD = 200_000
#: Padded tokens that are decoded together.
BATCH_TOKENS = 100_000
STEPS, STEP_SIZE, DECAY = 150, 0.1, 1e-3

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGN = re.compile(r"[0-9@]+|[(\[]at[)\]]| dot ")
_SPACE = re.compile(r"\s")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\S")
_MARK = re.compile(r"\[(email|ip|card|phone):((?:[^\[\]]|\[at\])+)\]")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @, back over what may stand before it: long words stay linear.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Personal data in its usual forms, by start and then kind."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) < 4 and int(part) <= 255 for part in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text around digits and @ signs, from white space to white space.

    What lies near a sign is taken in whole words, and then as much again around them.
    """
    found: list[list[int]] = []
    done = 0
    for m in _SIGN.finditer(text):
        if m.end() + NEAR <= done:
            continue
        start, end = m.span()
        for _ in range(2):
            start = max(done, start - NEAR)
            while start > done and not text[start - 1].isspace():
                start -= 1
            end = after.start() if (after := _SPACE.search(text, end + NEAR)) else len(text)
        if found and start <= done:
            found[-1][1] = end
        else:
            found.append([start, end])
        done = end
    return [(start, end) for start, end in found]


def pieces(text: str) -> Iterator[tuple[int, int, int, int]]:
    """The stretches, long ones cut: (start, end) of what spans may begin in, and of what is read for it."""
    for start, end in stretches(text):
        for a in range(start, end, PIECE):
            b = min(end, a + PIECE)
            yield a, b, max(start, a - AROUND), min(end, b + AROUND)


def token_features(text: str) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """Spans of the text's tokens, and what the field knows of each: shapes and words around it."""
    spans = [m.span() for m in _TOKEN.finditer(text)]
    words = [text[a:b] for a, b in spans]
    shapes = [f"#{min(len(w), 20)}" if w[0] in "0123456789" else "a" if w[0].isalpha() else w for w in words]
    glued = [" " if k and spans[k - 1][1] < a else "" for k, (a, _) in enumerate(spans)]
    shape = lambda k: glued[k] + shapes[k] if 0 <= k < len(shapes) else "."
    word = lambda k: words[k].lower() if 0 <= k < len(words) and shapes[k] == "a" else ""
    return spans, [
        [
            f"0{shape(k)}", f"-{shape(k - 1)}", f"+{shape(k + 1)}", f"-0{shape(k - 1)}{shape(k)}", f"0+{shape(k)}{shape(k + 1)}",
            f"2-{shape(k - 2)}{shape(k - 1)}{shape(k)}", f"2+{shape(k)}{shape(k + 1)}{shape(k + 2)}",
            f"w{word(k)}", f"v{word(k - 1)}", f"u{word(k - 2)}",
        ]
        for k in range(len(words))
    ]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis)
    return top + np.log(np.exp(x - np.expand_dims(top, axis)).sum(axis=axis))


class ShapeField:
    """A linear-chain conditional random field: weights of features and of state changes."""

    def __init__(self, sentences: list[tuple[str, list[Span]]]):
        read = [(*token_features(text), marked) for text, marked in sentences]
        self.column: dict[str, int] = {}
        for _, rows, _ in read:
            for row in rows:
                for f in row:
                    self.column.setdefault(f, len(self.column))
        self.weights = np.zeros((len(self.column) + 1, len(STATES)))
        self.change = np.zeros((len(STATES), len(STATES)))
        states = []
        for spans, _, marked in read:
            own = np.zeros(len(spans), dtype=int)
            for kind, start, end in marked:
                inside = [k for k, (a, b) in enumerate(spans) if a >= start and b <= end]
                own[inside] = STATES.index(f"I-{kind}")
                own[inside[0]] = STATES.index(f"B-{kind}")
            states.append(own)
        self._fit([self._columns(rows) for _, rows, _ in read], states)

    def _columns(self, rows: list[list[str]]) -> np.ndarray:
        """Feature numbers of each token; unknown features share the last one, which weighs nothing."""
        get, unknown = self.column.get, len(self.column)
        return np.array([[get(f, unknown) for f in row] for row in rows], dtype=np.int64)

    def _fit(self, columns: list[np.ndarray], states: list[np.ndarray]) -> None:
        n, length, k = len(columns), max(map(len, columns)), len(STATES)
        x = np.full((n, length, columns[0].shape[1]), len(self.column))
        y, used = np.zeros((n, length), dtype=int), np.zeros((n, length), dtype=bool)
        for i, (c, s) in enumerate(zip(columns, states)):
            x[i, : len(c)], y[i, : len(s)], used[i, : len(s)] = c, s, True
        truth = np.eye(k)[y] * used[..., None]
        pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        sizes = [w.shape for w in (self.weights, self.change)]
        means, squares = [np.zeros(s) for s in sizes], [np.zeros(s) for s in sizes]
        for step in range(1, STEPS + 1):
            score = self.weights[x].sum(axis=2)
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, length):
                new = score[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.change, 1)
                ahead[:, t] = np.where(used[:, t, None], new, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                new = _log_sum(self.change + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(used[:, t + 1, None], new, 0)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            expected = np.exp(ahead + back - total) * used[..., None]
            both = ahead[:, :-1, :, None] + self.change + (score[:, 1:] + back[:, 1:])[:, :, None, :] - total[..., None]
            both = (np.exp(np.where(used[:, 1:, None, None], both, -np.inf))).sum(axis=(0, 1))
            slope = np.zeros_like(self.weights)
            np.add.at(slope, x, np.broadcast_to((expected - truth)[:, :, None, :], (*x.shape, k)))
            for w, g, m, s in zip((self.weights, self.change), (slope / n, (both - pairs) / n), means, squares):
                g += DECAY * w
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= STEP_SIZE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
            self.weights[-1] = 0

    def decode(self, texts: list[str]) -> list[list[Span]]:
        """The likeliest spans of each text (Viterbi, many texts at a time)."""
        found, at = [], 0
        while at < len(texts):
            end, held = at, 0
            while end < len(texts) and (end == at or held + len(texts[end]) <= HELD):
                held += len(texts[end])
                end += 1
            found += self._decode_together(texts[at:end])
            at = end
        return found

    def _decode_together(self, texts: list[str]) -> list[list[Span]]:
        read = [token_features(t) for t in texts]
        found: list[list[Span]] = [[] for _ in texts]
        order = [i for i in sorted(range(len(texts)), key=lambda i: len(read[i][0])) if read[i][0]]
        while order:
            length = len(read[order[-1]][0])
            some = order[-max(1, BATCH_TOKENS // length) :]
            del order[-len(some) :]
            score = np.zeros((len(some), length, len(STATES)))
            size = np.array([len(read[i][0]) for i in some])
            for row, i in enumerate(some):
                score[row, : size[row]] = self.weights[self._columns(read[i][1])].sum(axis=1)
            came = np.zeros(score.shape, dtype=np.int8)
            best = score[:, 0]
            for t in range(1, length):
                ways = best[:, :, None] + self.change
                came[:, t] = ways.argmax(axis=1)
                best = np.where((t < size)[:, None], ways.max(axis=1) + score[:, t], best)
            state, path = best.argmax(axis=1), np.zeros((len(some), length), dtype=int)
            for t in range(length - 1, -1, -1):
                path[:, t] = np.where(t < size, state, 0)
                state = np.where((t < size) & (t > 0), came[np.arange(len(some)), t, state], state)
            for row, i in enumerate(some):
                found[i] = self._spans(path[row, : size[row]], read[i][0])
        return found

    @staticmethod
    def _spans(path: np.ndarray, tokens: list[tuple[int, int]]) -> list[Span]:
        found: list[Span] = []
        for k in np.flatnonzero(path):
            at, kind = STATES[path[k]].split("-")
            if at == "I" and k and path[k - 1] and found and found[-1][0] == kind:
                found[-1] = (kind, found[-1][1], tokens[k][1])
            else:
                found.append((kind, *tokens[k]))
        return found


def labelled_sentences(table: str = SENTENCES) -> list[tuple[str, list[Span]]]:
    """Texts and their marked spans, from lines with ``[kind:value]`` marks."""
    read = []
    for line in table.strip().splitlines():
        text, marked, at = "", [], 0
        for m in _MARK.finditer(line):
            text += line[at : m.start()]
            marked.append((m[1], len(text), len(text) + len(m[2])))
            text, at = text + m[2], m.end()
        read.append((text + line[at:], marked))
    return read


def all_spans(texts: list[str | None], field: ShapeField) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the patterns' spans, and these with what the field adds beside them."""
    texts = [t or "" for t in texts]
    parts = [(k, *piece) for k, t in enumerate(texts) for piece in pieces(t)]
    base = [pattern_spans(t) if _SIGN.search(t) else [] for t in texts]
    every = [list(spans) for spans in base]
    for (k, first, last, start, _), spans in zip(parts, field.decode([texts[k][a:b] for k, _, _, a, b in parts])):
        for kind, a, b in spans:
            a, b = a + start, b + start
            if not first <= a < last:
                continue
            if kind == "card" and not passes_luhn("".join(re.findall("[0-9]", texts[k][a:b]))):
                continue
            if _SIGN.search(texts[k], a, b) and all(b <= s or e <= a for _, s, e in base[k]):
                every[k].append((kind, a, b))
    return [(b, sorted(e, key=lambda s: (s[1], KINDS.index(s[0])))) for b, e in zip(base, every)]


def personal_data(text: Column, field: ShapeField) -> Column:
    """Spans of personal data in a text: base (patterns alone) and spans (all).

    Each is an array of ``kind:start:end`` in code points, end exclusive, by
    start and then kind. Null and empty texts have none.
    """

    @F.pandas_udf("base array<string>, spans array<string>")
    def found(texts: pd.Series) -> pd.DataFrame:
        written = [[[f"{k}:{a}:{b}" for k, a, b in s] for s in both] for both in all_spans(list(texts), field)]
        return pd.DataFrame(written, columns=["base", "spans"])

    return found(text)


def redacted(text: Column, field: ShapeField) -> Column:
    """The text with its kind, like ``<email>``, in place of personal data. Null stays null."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        made = []
        for text, (_, spans) in zip(texts, all_spans(list(texts), field)):
            parts, at = [], 0
            for kind, start, end in spans:
                if end > at:
                    parts += [text[at:start], f"<{kind}>"]
                    at = end
            made.append("".join([*parts, text[at:]]) if spans else text)
        return pd.Series(made, dtype=object)

    return replaced(text)


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the patterns count in every document, and the places of all personal data.

    What the field adds is in ``spans`` only, so the counts change only with the texts.
    """
    docs = text_table(read_table(spark, tables_dir, "documents"))
    found = docs.select("doc_id", personal_data(F.col("text"), ShapeField(labelled_sentences())).alias("found"))
    count = lambda kind: F.size(F.filter("found.base", lambda s: s.startswith(kind + ":"))).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.array_join("found.base", ","), 256).alias("base_sha256"),
        F.array_join("found.spans", ",").alias("spans"),
    )
