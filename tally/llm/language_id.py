"""Language of a text by a bidirectional gated recurrent network over its bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.texts import flat, pieces

STEPS = 64           # bytes per segment; the network starts afresh in each
PAD = 256            # code of the positions behind a text's end
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 500
SAMPLE_CHARS = 2048


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of every text in rows of ``STEPS`` codes: (steps x segments) codes, the
    bytes each segment holds, and the text it belongs to."""
    size = np.diff(offsets)
    count = -(-size // STEPS)
    text = np.repeat(np.arange(len(size)), count)
    start = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * STEPS
    held = np.minimum(STEPS, size[text] - start)
    at = (offsets[text] + start) + np.arange(STEPS)[:, None]
    codes = data[np.minimum(at, max(0, len(data) - 1))].astype(np.int16)
    codes[np.arange(STEPS)[:, None] >= held] = PAD
    return codes, held, text


class ByteTagger:
    """Labels every byte position from gated recurrent states of both directions.

    Arrays are laid out units x segments, so that each gate is one contiguous block.
    Gates are piecewise linear (``clip(x / 5 + 1/2, 0, 1)``), candidates use tanh.
    """

    def __init__(self, labels: Sequence[str], units: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed).normal
        self.labels, self.units = list(labels), units
        self.weights = {"out": draw(0, 0.3, (len(labels), 2 * units)), "bias": np.zeros((len(labels), 1))}
        for side in "fb":
            self.weights["in" + side] = draw(0, 0.5, (3 * units, PAD + 1))
            self.weights["state" + side] = draw(0, units ** -0.5, (3 * units, units))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _states(self, codes: np.ndarray, side: str, tape: list | None = None) -> np.ndarray:
        """Hidden state after each step; ``tape`` keeps what the way back needs."""
        n, w, u = self.units, self.weights["in" + side], self.weights["state" + side]
        h = np.zeros((n, codes.shape[1]), np.float32)
        out = np.empty((len(codes), *h.shape), np.float32)
        for t in range(len(codes)) if side == "f" else reversed(range(len(codes))):
            x, s = w.take(codes[t], axis=1), u @ h
            gates = x[:2 * n]
            gates += s[:2 * n]
            gates *= 0.2
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            keep, reset = gates[:n], gates[n:]
            new = np.tanh(x[2 * n:] + reset * s[2 * n:])
            if tape is not None:
                tape.append((t, h, keep, reset, new, s[2 * n:]))
            h = new + keep * (h - new)
            out[t] = h
        return out

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Steps x labels x segments: each position's label probabilities."""
        n = self.units
        forward, back = self._states(codes, "f"), self._states(codes, "b")
        scores = self.weights["out"][:, :n] @ forward + self.weights["out"][:, n:] @ back + self.weights["bias"]
        np.exp(np.minimum(scores, 60, out=scores), out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def _gradients(self, codes: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over all positions, by backpropagation through time."""
        n, tapes = self.units, {"f": [], "b": []}
        states = np.concatenate([self._states(codes, s, tapes[s]) for s in "fb"], axis=1)
        scores = self.weights["out"] @ states + self.weights["bias"]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        scores /= scores.sum(1, keepdims=True)
        scores[:, label, np.arange(len(label))] -= 1
        scores *= (codes != PAD)[:, None] / np.float32((codes != PAD).sum())
        grads = {"out": np.einsum("tkn,thn->kh", scores, states), "bias": scores.sum((0, 2))[:, None]}
        down = self.weights["out"].T @ scores
        for side, part in (("f", down[:, :n]), ("b", down[:, n:])):
            u = self.weights["state" + side]
            into, state = np.zeros_like(self.weights["in" + side]), np.zeros_like(u)
            carried = np.zeros_like(part[0])
            inputs = np.empty((3 * n, *codes.shape), np.float32)
            for t, h, keep, reset, new, s in reversed(tapes[side]):
                total = part[t] + carried
                d_new = total * (1 - keep) * (1 - new * new)
                slope = lambda gate: 0.2 * ((gate > 0) & (gate < 1))
                d_gates = np.concatenate([total * (h - new) * slope(keep), d_new * s * slope(reset)])
                d_state = np.concatenate([d_gates, d_new * reset])
                state += d_state @ h.T
                carried = total * keep + u.T @ d_state
                inputs[:2 * n, t], inputs[2 * n:, t] = d_gates, d_new
            for unit in range(3 * n):
                into[unit] = np.bincount(codes.ravel(), inputs[unit].ravel(), PAD + 1)
            grads["in" + side], grads["state" + side] = into, state
        return grads

    def fit(self, texts: Sequence[str], labels: Sequence[str], rounds: int = 220, batch: int = 192,
            rate: float = 0.02, seed: int = 6) -> ByteTagger:
        """Adam over random segments; every language is drawn equally often."""
        found = flat(pa.array(texts, pa.string()))
        codes, held, text = segments(*found)
        code_of = {name: i for i, name in enumerate(self.labels)}
        label = np.array([code_of[x] for x in labels], np.int64)[text]
        full = np.flatnonzero(held >= STEPS // 4)
        pools = [full[label[full] == k] for k in range(len(self.labels))]
        pools = [p for p in pools if len(p)]
        if not pools:
            return self
        random = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, rounds + 1):
            chosen = np.concatenate([random.choice(p, -(-batch // len(pools))) for p in pools])
            for k, g in self._gradients(codes[:, chosen], label[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                scale = rate * min(1.0, 2 * (1 - step / (rounds + 1)))
                self.weights[k] -= (scale * mean[k] / (1 - 0.9 ** step)
                                    / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self

    def pooled(self, data: np.ndarray, offsets: np.ndarray, width: int = 2048) -> np.ndarray:
        """Texts x labels: mean probability over all byte positions of each text."""
        codes, held, text = segments(data, offsets)
        total = np.zeros((len(self.labels), len(text)), np.float32)
        for a in range(0, len(text), width):
            part = slice(a, a + width)
            there = np.arange(STEPS)[:, None] < held[part]
            total[:, part] = np.einsum("tkn,tn->kn", self.probabilities(codes[:, part]), there.astype(np.float32))
        sums = np.stack([np.bincount(text, row, len(offsets) - 1) for row in total], 1)
        return sums / np.maximum(1, np.diff(offsets))[:, None]


def train_language_model(docs: DataFrame, may_learn: Column, text: str = "text", lang: str = "lang",
                         key: str = "doc_id", per_language: int = SAMPLE_PER_LANGUAGE) -> ByteTagger | None:
    """Fit the network on about ``per_language`` labelled documents of each language.

    Documents are drawn by a hash of ``key`` from those where ``may_learn`` holds and
    text and language are not null. Of each, ``SAMPLE_CHARS`` characters from a place
    that the hash chooses reach the driver. Returns None if there are none.
    """
    labelled = docs.where(may_learn & F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}  # a row per language
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(F.lit(11), key), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, per_language / n)])
    room = F.greatest(F.length(text) - SAMPLE_CHARS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64(F.lit(12), key), room).cast("int") + 1
    rows = (labelled.where(draw < share[F.col(lang)])
            .select(F.col(lang), F.substring(F.col(text), start, F.lit(SAMPLE_CHARS)), F.xxhash64(key))
            .toPandas())
    rows = rows.sort_values(list(rows.columns), ignore_index=True)  # the same model whatever the row order
    return ByteTagger(sorted(counts)).fit(rows.iloc[:, 1], rows.iloc[:, 0])


def label_languages(docs: DataFrame, model: ByteTagger | None, text: str = "text",
                    lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and its probability (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is every
    text when there is no model. All rows and columns stay; columns already
    called ``lang_pred`` or ``score`` are replaced.
    """
    labels = model.labels if model else []

    @F.arrow_udf("struct<label: int, score: double>")
    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [model.pooled(*flat(piece.column("text")))
                     for piece in pieces(pa.RecordBatch.from_arrays([batch], names=["text"]))]
            found = np.concatenate([*found, np.zeros((0, len(labels)))])
            yield pa.StructArray.from_arrays(
                [pa.array(found.argmax(1).astype(np.int32)), pa.array(found.max(1, initial=0).astype(float))],
                names=["label", "score"])

    docs = docs.drop(lang_pred, score)
    if not labels:
        return docs.withColumns({lang_pred: F.lit(UNKNOWN), score: F.lit(0.0)})
    # Spark copies deterministic functions into later filters on the new columns and runs them again there.
    tag = tag.asNondeterministic()
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = "_language"
    while found in docs.columns:
        found += "_"
    names = F.array(*[F.lit(x) for x in labels])
    return docs.withColumn(found, tag(F.coalesce(F.col(text), F.lit("")))).withColumns({
        lang_pred: F.when(readable, names[F.col(found)["label"]]).otherwise(UNKNOWN),
        score: F.when(readable, F.least(F.col(found)["score"], F.lit(1.0))).otherwise(0.0)}).drop(found)
