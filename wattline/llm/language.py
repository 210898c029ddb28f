"""Language of a text from a small bidirectional recurrent network over its bytes.

The bytes of a text are cut into windows.  Two gated recurrent layers, one
reading forwards and one backwards, label every byte with a probability per
language, and a text's probability is the mean over all its bytes.  The
network is trained here, by backpropagation through time in numpy; arrays are
laid out (features, windows) so that a step works on many windows at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline.llm.common import hash_sample, with_batch_columns

STEPS = 64
UNITS = 8
WINDOWS_AT_ONCE = 4096
UNDETERMINED = "und"


class Layer(NamedTuple):
    """``inputs`` (3 * units, 256) by byte and ``recurrent`` (3 * units, units): update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        n = len(h)
        given = np.take(self.inputs, x.astype(np.intp), axis=1, mode="clip")
        carried = self.recurrent @ h
        gates = np.add(given[: 2 * n], carried[: 2 * n], out=given[: 2 * n])
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset = gates[:n], gates[n:]
        candidate = reset * carried[2 * n :]
        candidate += given[2 * n :]
        np.tanh(candidate, out=candidate)
        new = h - candidate
        new *= update
        new += candidate
        return new, update, reset, candidate, carried[2 * n :]

    def states(self, windows: np.ndarray, used: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """The outputs of every step; outside the ``used`` bytes the state stays zero."""
        out = [(np.zeros((self.recurrent.shape[1], windows.shape[1]), np.float32),)]
        for x, inside in zip(windows, used):
            new, *rest = self.step(x, out[-1][0])
            out.append((new * inside, *rest))
        return out

    def slopes(self, windows: np.ndarray, used: np.ndarray, states: list, wanted: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the two arrays, given those of each step's output, latest step first."""
        flow, n = 0.0, self.recurrent.shape[1]
        recurrent, given = np.zeros_like(self.recurrent), []
        for t in range(len(windows) - 1, -1, -1):
            before, (_, update, reset, candidate, carried) = states[t][0], states[t + 1]
            flow = (flow + wanted[t]) * used[t]
            d_candidate = flow * (1 - update) * (1 - candidate**2)
            d_update = flow * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * carried * reset * (1 - reset)
            into = np.concatenate([d_update, d_reset, d_candidate * reset])
            recurrent += into @ before.T
            given.append(np.concatenate([d_update, d_reset, d_candidate]))
            flow = flow * update + self.recurrent.T @ into
        every = np.stack(given[::-1], 1).reshape(3 * n, -1)
        inputs = np.stack([np.bincount(windows.ravel(), row, minlength=256) for row in every])
        return inputs.astype(np.float32), recurrent


class LanguageModel(NamedTuple):
    """``output`` (languages, 2 * units + 1) reads both layers; its last column is the bias."""

    languages: list[str]
    forwards: Layer
    backwards: Layer
    output: np.ndarray

    def position_odds(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probability of each language at one position of many windows."""
        n = len(ahead)
        logits = self.output[:, :n] @ ahead
        logits += self.output[:, n : 2 * n] @ back
        logits += self.output[:, -1:]
        odds = np.exp(np.clip(logits, -60, 60, out=logits), out=logits)
        odds /= odds.sum(0)
        return odds

    def classify(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(index of the likeliest language, its probability) of each whole text."""
        windows, owner, lengths = cut_windows(texts)
        total = np.zeros((len(self.languages), len(texts)))
        for at in range(0, windows.shape[1], WINDOWS_AT_ONCE):
            part, size = windows[:, at : at + WINDOWS_AT_ONCE], lengths[at : at + WINDOWS_AT_ONCE]
            ahead = np.empty((STEPS, UNITS, part.shape[1]), np.float32)
            h = back = np.zeros((UNITS, part.shape[1]), np.float32)
            for t in range(STEPS):
                ahead[t] = h = self.forwards.step(part[t], h)[0]
            summed = np.zeros((len(self.languages), part.shape[1]), np.float32)
            for t in range(STEPS - 1, -1, -1):
                back = self.backwards.step(part[t], back)[0] * (t < size)
                summed += self.position_odds(ahead[t], back) * (t < size)
            for k, row in enumerate(summed):
                total[k] += np.bincount(owner[at : at + WINDOWS_AT_ONCE], row, minlength=len(texts))
        odds = total / np.maximum(total.sum(0), 1e-9)
        return odds.argmax(0), np.clip(odds.max(0), 0, 1)


def cut_windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes by step and window, the text each window is from, its bytes in use); zeros fill the rest."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(p) for p in parts], np.int64)
    counts = -(-sizes // STEPS)
    data = b"".join([p.ljust(n * STEPS, b"\0") for p, n in zip(parts, counts.tolist())])
    owner = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(-1, STEPS).T)
    return windows, owner, np.minimum(STEPS, sizes[owner] - nth * STEPS)


def fit(
    texts: list[str], labels: list[str], max_windows: int = 30_000, passes: int = 6, batch: int = 256, rate: float = 0.01
) -> LanguageModel:
    """Train on at most ``max_windows`` windows, drawn evenly from all of the texts.

    Every byte of a window has its text's language as label.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(7)
    windows, owner, lengths = cut_windows(texts)
    chosen = rng.permutation(len(owner))[:max_windows]
    windows, lengths = windows[:, chosen], lengths[chosen]
    target = np.array([languages.index(x) for x in labels], np.int64)[owner[chosen]]
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    params = [draw(3 * UNITS, 256), draw(3 * UNITS, UNITS), draw(3 * UNITS, 256), draw(3 * UNITS, UNITS)]
    params.append(draw(len(languages), 2 * UNITS + 1))
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    build = lambda: LanguageModel(languages, Layer(*params[:2]), Layer(*params[2:4]), params[4])
    step = 0
    for _ in range(passes):
        order = rng.permutation(len(target))
        for at in range(0, len(order), batch):
            pick = order[at : at + batch]
            step += 1
            pace = rate / (1 + 3 * step * batch / (passes * max(1, len(order))))
            for p, m, v, g in zip(params, first, second, _slopes(build(), windows[:, pick], lengths[pick], target[pick])):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return build()


def _slopes(model: LanguageModel, windows: np.ndarray, lengths: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean cross-entropy over all bytes in use."""
    inside = (np.arange(STEPS)[:, None] < lengths).astype(np.float32)
    mirrored = windows[::-1]
    ahead, back = model.forwards.states(windows, inside), model.backwards.states(mirrored, inside[::-1])
    truth = (np.arange(len(model.languages))[:, None] == target).astype(np.float32)
    output, to_ahead, to_back = np.zeros_like(model.output), [], []
    used = max(1, int(lengths.sum()))
    for t in range(STEPS):
        a, b = ahead[t + 1][0], back[STEPS - t][0]
        error = (model.position_odds(a, b) - truth) * (t < lengths) / np.float32(used)
        output += error @ np.concatenate([a, b, np.ones((1, a.shape[1]), np.float32)]).T
        into = model.output[:, :-1].T @ error
        to_ahead.append(into[:UNITS])
        to_back.append(into[UNITS:])
    forwards = model.forwards.slopes(windows, inside, ahead, to_ahead)
    backwards = model.backwards.slopes(mirrored, inside[::-1], back, to_back[::-1])
    return [*forwards, *backwards, output]


def fit_on_sample(labelled: DataFrame, max_texts: int = 5_000) -> LanguageModel | None:
    """Train on at most ``max_texts`` whole texts with a ``lang``, chosen by a hash of ``doc_id``; None without any.

    Repeated documents of one id count once, as the one with the greatest language and text.
    """
    usable = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND text != ''")
    sampled = hash_sample(usable, "doc_id", max_texts).groupBy("doc_id").agg(F.max(F.struct("lang", "text")).alias("_best"))
    chosen = sampled.orderBy("doc_id").select("_best.*").toPandas()
    return fit(chosen["text"].tolist(), chosen["lang"].tolist()) if len(chosen) else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Replace ``text`` by ``lang_pred`` and ``lang_score``, the likeliest language and its probability.

    A null text, or one without a letter, is ``und`` with probability 0; so is
    every text if there was nothing to learn from.
    """
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch) -> list:
        texts = batch.column("text").to_pylist()
        if shared.value is None:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        best, score = shared.value.classify(texts)
        return [[shared.value.languages[k] for k in best], score]

    lettered = docs.withColumn("_lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = with_batch_columns(lettered, fields, run, drop=("text",))
    known = F.col("_lettered")
    return found.withColumns(
        {
            "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED),
            "lang_score": F.when(known, F.col("lang_score")).otherwise(0.0),
        }
    ).drop("_lettered")
