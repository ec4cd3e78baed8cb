"""Tell the language of whole texts with a bidirectional recurrent network over bytes.

Two gated recurrent layers read windows of the text forwards and backwards and
label every byte position with language probabilities; a document's language is
the one with the highest mean over all its positions. The network is trained
here by backpropagation through time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from conflux.llm.batches import map_texts, prepare, text_groups
from conflux.llm.training import Adam, held_out, labelled_sample

UNKNOWN = "und"
WINDOW = 64
HIDDEN = 6
BLOCK = 1024  # windows that run through the network together
# First letter and number of letters of the alphabets that disguise a text: Latin
# (with and without accents), Greek, Cyrillic, Hebrew, Arabic, Devanagari, Thai, Chinese, Korean.
LATIN = [(0x61, 26), (0x61, 26), (0xE0, 159)]
ALPHABETS = [(0x3B1, 25), (0x430, 32), (0x5D0, 27), (0x627, 36), (0x905, 53), (0xE01, 46), (0x4E00, 20000), (0xAC00, 11000)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """The logistic function, written over ``x``."""
    x *= -1
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


class ByteLanguageModel:
    """Weights per direction (``f`` and ``b``): a table of byte inputs and recurrent weights for
    the update gate, the reset gate and the candidate state, side by side."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {}
        for d in "fb":
            self.weights[f"in_{d}"] = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
            self.weights[f"re_{d}"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (2 * HIDDEN, len(languages))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(languages), np.float32)

    def _read(self, steps: np.ndarray, direction: str, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``steps`` has a row of bytes for each time step."""
        table, recurrent = self.weights[f"in_{direction}"], self.weights[f"re_{direction}"]
        state = np.zeros((steps.shape[1], HIDDEN), np.float32)
        states = np.empty((len(steps), steps.shape[1], HIDDEN), np.float32)
        for t in range(len(steps)) if direction == "f" else range(len(steps) - 1, -1, -1):
            given, own = table[steps[t]], state @ recurrent
            gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = reset * own[:, 2 * HIDDEN :]
            candidate += given[:, 2 * HIDDEN :]
            np.tanh(candidate, out=candidate)
            if trace is not None:
                trace.append((t, state, update, reset, candidate, own[:, 2 * HIDDEN :]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def position_probabilities(self, steps: np.ndarray, traces: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(time, window, language) probabilities and the states they come from."""
        both = np.concatenate([self._read(steps, d, traces and traces[i]) for i, d in enumerate("fb")], axis=2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), both

    def gradients(self, steps: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], float]:
        """Gradients of the mean cross-entropy over all positions, and that loss."""
        traces = ([], [])
        probabilities, states = self.position_probabilities(steps, traces)
        n = steps.size
        loss = -np.log(probabilities[:, np.arange(len(labels)), labels] + 1e-12).mean()
        error = probabilities.copy()
        error[:, np.arange(len(labels)), labels] -= 1
        error /= n
        grads = {"out": np.einsum("tbh,tbc->hc", states, error, optimize=True), "bias": error.sum(axis=(0, 1))}
        back = error @ self.weights["out"].T
        for i, d in enumerate("fb"):
            recurrent = self.weights[f"re_{d}"]
            table_grad, recurrent_grad = np.zeros_like(self.weights[f"in_{d}"]), np.zeros_like(recurrent)
            carried = np.zeros((steps.shape[1], HIDDEN), np.float32)
            for t, before, update, reset, candidate, own in reversed(traces[i]):
                arriving = back[t, :, i * HIDDEN : (i + 1) * HIDDEN] + carried
                to_candidate = arriving * (1 - update) * (1 - candidate**2)
                to_update = arriving * (before - candidate) * update * (1 - update)
                to_reset = to_candidate * own * reset * (1 - reset)
                recurrent_part = np.concatenate([to_update, to_reset, to_candidate * reset], axis=1)
                carried = arriving * update + recurrent_part @ recurrent.T
                recurrent_grad += before.T @ recurrent_part
                np.add.at(table_grad, steps[t], np.concatenate([to_update, to_reset, to_candidate], axis=1))
            grads |= {f"in_{d}": table_grad, f"re_{d}": recurrent_grad}
        return grads, float(loss)

    def fit(self, texts: list[str], labels: list[str], steps: int = 300, batch: int = 128, seed: int = 2) -> ByteLanguageModel:
        """Train on random windows, each language equally often."""
        rng = np.random.default_rng(seed)
        data = [(t.encode("utf-8", "surrogatepass") + b" " * WINDOW) for t in texts]
        by_language = [[d for d, label in zip(data, labels, strict=True) if label == name] for name in self.languages]
        adam = Adam(self.weights, 0.02)
        for step in range(steps):
            chosen = rng.integers(0, len(self.languages), batch)
            windows = np.empty((batch, WINDOW), np.uint8)
            for i, language in enumerate(chosen):
                text = by_language[language][rng.integers(len(by_language[language]))]
                start = rng.integers(len(text) - WINDOW + 1)
                windows[i] = np.frombuffer(text, np.uint8, WINDOW, start)
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            adam.step(self.gradients(windows.T, chosen)[0])
        return self

    def document_probabilities(self, texts: list[str]) -> np.ndarray:
        """Mean position probabilities of each text that is not empty."""
        data = [t.encode("utf-8", "surrogatepass") for t in texts]
        sizes = np.array([len(d) for d in data])
        counts = -(-sizes // WINDOW)
        windows = np.frombuffer(b"".join(d.ljust(int(c) * WINDOW) for d, c in zip(data, counts, strict=True)), np.uint8).reshape(-1, WINDOW)
        first = np.cumsum(counts) - counts
        filled = np.full(len(windows), WINDOW)
        filled[first + counts - 1] = sizes - (counts - 1) * WINDOW
        sums = np.empty((len(windows), len(self.languages)))
        for i in range(0, len(windows), BLOCK):
            probabilities = self.position_probabilities(np.ascontiguousarray(windows[i : i + BLOCK].T))[0]
            counted = np.arange(WINDOW)[:, None] < filled[i : i + BLOCK]
            sums[i : i + BLOCK] = np.einsum("tbc,tb->bc", probabilities, counted.astype(np.float32), optimize=True)
        return np.add.reduceat(sums, first) / sizes[:, None]


def train(documents: DataFrame, per_language: int = 400) -> ByteLanguageModel | None:
    """Fit on at most ``per_language`` texts of each ``lang`` value; None without labelled text."""
    sample = labelled_sample(documents, "lang", per_language)
    if not sample:
        return None
    texts, labels = zip(*sample, strict=True)
    return ByteLanguageModel(sorted(set(labels))).fit(list(texts), list(labels))


def disguised(texts: list[str], seed: int = 3) -> list[str]:
    """Each text with its letters exchanged for others, which leaves words but no language.

    Words with digits, such as keys, stay: they tell nothing about a language.
    Alphabets other than Latin that the texts themselves are written in are not used.
    """
    rng = np.random.default_rng(seed)
    letters = Counter(c for t in texts for c in t.lower() if c.isalpha())
    share = lambda first, n: sum(uses for c, uses in letters.items() if first <= ord(c) < first + n) / max(1, letters.total())
    alphabets = LATIN + [a for a in ALPHABETS if share(*a) < 0.001]
    out = []
    for text in texts:
        own = sorted({c for c in text.lower() if c.isalpha()})
        first, n = alphabets[rng.integers(len(alphabets))]
        new = rng.permutation(n)[: len(own)] if n >= len(own) else rng.integers(0, n, len(own))
        table = {ord(a): chr(first + int(b)) for a, b in zip(own, new, strict=True)}
        out.append(re.sub(r"(?<!\S)[^\s\d]+(?!\S)", lambda word: word[0].lower().translate(table), text))
    return out


def train_to_reject(documents: DataFrame, per_language: int = 400) -> tuple[ByteLanguageModel | None, float]:
    """A model that also knows ``und``, texts in no learned language, and the least score to accept.

    Every second labelled text is kept out of training. The least score lies halfway
    between chance and the lowest score of those that are recognised, so that texts
    in learned languages stay. Without labelled text there is no model.
    """
    sample = labelled_sample(documents, "lang", 2 * per_language)
    places = Counter()
    learned, aside = [], []
    for text, label in sample:
        (aside if places[label] % 2 else learned).append((text, label))
        places[label] += 1
    if not learned:
        return None, 0.0
    texts, labels = map(list, zip(*learned, strict=True))
    model = ByteLanguageModel(sorted({*labels, UNKNOWN})).fit(texts + disguised(texts), labels + [UNKNOWN] * len(texts))
    found, scores = label_texts(model, [text for text, _ in aside])
    right = [score for (_, label), name, score in zip(aside, found, scores, strict=True) if name == label != UNKNOWN]
    return model, (min(right) + 1 / len(model.languages)) / 2 if right else 0.0


def label_texts(model: ByteLanguageModel | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    """The language and its score for each text."""
    known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
    languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if known:
        found = model.document_probabilities([texts[i] for i in known])
        for i, row in zip(known, found, strict=True):
            languages[i], scores[i] = model.languages[row.argmax()], min(1.0, float(row.max()))
    return languages, scores


def detect_language(documents: DataFrame, model: ByteLanguageModel | None) -> DataFrame:
    """doc_id, held_out, lang_pred and score (the mean probability of that language) for every row.

    Texts that are null or have no letter get ``und`` and a score of 0, as do all
    texts when there is no model. Other columns are not looked at.
    """
    found = map_texts(documents, lambda: lambda texts: list(label_texts(model, texts)), "lang_pred string, score double", keep={"held_out": held_out(4, 2)})
    return found.select("doc_id", "held_out", "lang_pred", "score")


def identify_languages(documents: DataFrame, per_language: int = 400) -> DataFrame:
    """Train on the documents that are not held out, then label every document."""
    return detect_language(documents, train(documents.where(~held_out(4, 2)), per_language))


def has_known_language(model: ByteLanguageModel | None, texts: list[str | None], min_score: float) -> list[bool]:
    """Whether each text is accepted, as a whole or without its keys and numbers, which can outweigh a few words."""

    def judge(texts):
        return [name != UNKNOWN and score >= min_score for name, score in zip(*label_texts(model, texts), strict=True)]

    if model is None:
        return [any(map(str.isalpha, t or "")) for t in texts]
    keep = judge(texts)
    again = [i for i, accepted in enumerate(keep) if texts[i] and not accepted]
    words = [" ".join(w for w in texts[i].split() if not any(map(str.isdigit, w))) for i in again]
    for i, accepted in zip(again, judge(words), strict=True):
        keep[i] = accepted
    return keep


def with_known_language(documents: DataFrame, model: ByteLanguageModel | None, min_score: float = 0.0) -> DataFrame:
    """The rows whose text has a language, with a score of ``min_score`` at least; all columns stay.

    Without a model every text with a letter stays.
    """
    prepare(documents.sparkSession)
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            for start, end in text_groups(texts):
                keep = has_known_language(model, texts[start:end], min_score)
                yield batch.slice(start, end - start).filter(pa.array(keep, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
