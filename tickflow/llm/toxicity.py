"""Toxic passages tagged by a linear-chain conditional random field (CRF) over words.

Labels come per document, so words are labelled first: a beginning of a word, or a whole
word, that occurs in toxic documents far more often than chance allows marks the words
of toxic documents that have it. The CRF learns from these tagged words how much each
beginning counts and how tags follow each other. Forward and backward passes over a
document give every word's probability to be toxic; their sum gives the document's score.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.groups import balanced_sample, with_results

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (3, 4, 5, 6, 7, 8)
SAMPLE_DOCS = 8000
_SEGMENT = 64
_FIT_STEPS = 60


def features(word: str) -> list[str]:
    """The lower-case word itself and its beginnings, which end with an asterisk."""
    return [word, *[word[:k] + "*" for k in _BEGINNINGS if len(word) > k]]


def telling_features(texts: list[set[str]], toxic: np.ndarray, clean_weight: float = 1.0) -> list[str]:
    """Features that mark toxic documents.

    Kept where chance (a Chernoff bound over all features) cannot explain the count, and
    most documents with the feature are toxic if a clean one counts ``clean_weight`` times.
    """
    share = toxic.mean() if len(toxic) else 0
    if not 0 < share < 1:
        return []
    names, overall, total, doubt = {}, Counter(), 0, 0.0
    # One length of beginnings at a time: most features are rare, and all at once fill the memory.
    for k in (None, *_BEGINNINGS):
        inside = Counter()
        for words in (w for w, bad in zip(texts, toxic) if bad):
            inside.update(words if k is None else {w[:k] + "*" for w in words if len(w) > k})
        total += len(inside)
        doubt = np.log(total + 1) + 3
        # A feature of toxic documents only has a chance of at most share ** n.
        names.update({f: n for f, n in inside.items() if n * np.log(1 / share) > doubt})
    names = {f: n for f, n in names.items() if n * np.log(1 / share) > doubt}
    known = {w: found for w in set().union(*texts) if (found := [f for f in features(w) if f in names])}
    for words in texts:
        overall.update({f for w in words if w in known for f in known[w]})
    a, n = np.array(list(names.values()), float), np.array([overall[f] for f in names], float)
    rate = np.clip(a / n, 1e-9, 1 - 1e-9)
    gap = rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share))
    mostly = (a > clean_weight * (n - a)) & (rate > share)
    return [f for f, keep in zip(names, mostly & (n * gap > doubt)) if keep]


class ToxicityModel:
    """A fitted CRF with tags 0 and 1, and the logistic curve from marginals to a document score."""

    def __init__(self):
        self.weights: dict[str, float] = {}
        self.bias = 0.0  # log odds of tag 1 for a word without known features
        self.follow = np.zeros((2, 2))  # log weight of a tag after a tag
        self.curve = np.array([-3.0, 0.0, 0.0])

    def prepare(self) -> None:
        """Powers of the step over one unknown word, for jumps over any number of them."""
        step = np.exp(self.follow) * np.array([1.0, np.exp(self.bias)])
        values, vectors = np.linalg.eig(step)
        order = np.argsort(-np.abs(values))
        values, vectors = values[order].real, vectors[:, order].real
        rows = np.linalg.inv(vectors)
        self._main, self._rest = np.outer(vectors[:, 0], rows[0]), np.outer(vectors[:, 1], rows[1])
        self._ratio = values[1] / values[0]
        self._emission: dict[str, float] = {}

    def emission(self, word: str) -> float:
        """Sum of a word's feature weights; 0 if it has none."""
        if len(self._emission) > 500_000:
            self._emission.clear()
        e = self._emission.get(word)
        if e is None:
            e = self._emission[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return e

    def _jump(self, n: int) -> np.ndarray:
        return self._main + self._ratio ** n * self._rest

    def marginals(self, at: list[int], emissions: list[float], n: int) -> np.ndarray:
        """P(tag 1) of the words at positions ``at``; all others of the ``n`` words are unknown ones."""
        step = np.exp(self.follow)
        own = [step * np.array([1.0, np.exp(min(50.0, self.bias + e))]) for e in emissions]
        forward, v, last = [], np.array([1.0, 0.0]), -1
        for p, m in zip(at, own):
            v = v @ self._jump(p - last - 1) @ m
            v = v / v.sum()
            forward.append(v)
            last = p
        out, v, last = np.empty(len(at)), np.ones(2), n
        for i in range(len(at) - 1, -1, -1):
            v = self._jump(last - at[i] - 1) @ v
            both = forward[i] * v
            out[i] = both[1] / both.sum()
            v = own[i] @ v
            v, last = v / v.sum(), at[i]
        return out

    def tag(self, text: str | None) -> tuple[float, int, list[tuple[int, int, float]]]:
        """Expected number of toxic words, number of words, and ``(start, end, probability)``
        of each word tagged toxic. A null text counts as empty.
        """
        text = text or ""
        words = _WORD.findall(text.lower())
        if not any(map(self.emission, set(words))):
            return 0.0, len(words), []
        found = [(m.start(), m.end(), self.emission(m[0].lower())) for m in _WORD.finditer(text)]
        known = [i for i, f in enumerate(found) if f[2]]
        # Their neighbours may share a toxic passage.
        at = sorted({j for i in known for j in (i - 1, i, i + 1) if 0 <= j < len(found)})
        p = self.marginals(at, [found[i][2] for i in at], len(found))
        return float(p.sum()), len(words), [(found[i][0], found[i][1], float(x)) for i, x in zip(at, p) if x >= 0.5]

    def document_score(self, total: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        x = np.column_stack([np.ones(len(total)), np.log(total + 0.01), np.log1p(n_words)])
        return 1 / (1 + np.exp(-np.clip(x @ self.curve, -50, 50)))


def _segments(docs: list[list[int]]) -> np.ndarray:
    """Word numbers in rows of ``_SEGMENT``, -1 behind a document's end."""
    rows = [d[i:i + _SEGMENT] for d in docs for i in range(0, len(d), _SEGMENT)]
    out = np.full((len(rows), _SEGMENT), -1, np.int64)
    for r, row in zip(out, rows):
        r[:len(row)] = row
    return out


def _segment_marginals(e: np.ndarray, real: np.ndarray, follow: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(tag 1) of every word of all segments at once, and expected weighted counts of tag pairs."""
    rows, length = e.shape
    step, emit = np.exp(follow), np.exp(np.clip(e, -50, 50))
    forward, back = np.empty((length, rows, 2)), np.ones((length, rows, 2))
    v = np.tile([1.0, 0.0], (rows, 1))
    for t in range(length):
        v = v @ step
        v[:, 1] *= emit[:, t]
        v /= v.sum(axis=1, keepdims=True)
        forward[t] = v
    for t in range(length - 2, -1, -1):
        v = back[t + 1].copy()
        v[:, 1] *= emit[:, t + 1]
        v = v @ step.T
        v = np.where(real[:, t + 1, None], v, 1.0)
        back[t] = v / v.sum(axis=1, keepdims=True)
    both = forward * back
    p = (both[..., 1] / both.sum(axis=2)).T
    expected = np.zeros((2, 2))
    for t in range(1, length):
        ahead = back[t] * np.column_stack([np.ones(rows), emit[:, t]])
        pairs = forward[t - 1][:, :, None] * step * ahead[:, None, :]
        expected += ((weight * real[:, t] / pairs.sum(axis=(1, 2)))[:, None, None] * pairs).sum(axis=0)
    return p, expected


def fit(texts: Iterable[str | None], toxic: Iterable[int], clean_weight: float = 1.0) -> ToxicityModel:
    """Model fitted to a sample of labelled texts; scores are near 0 if one class is missing.

    A clean text stands for ``clean_weight`` times as many texts as a toxic one.
    """
    texts, toxic = list(texts), np.array(list(toxic), bool)
    weight = np.where(toxic, 1.0, clean_weight)
    weight = weight / (weight.mean() if len(weight) else 1)
    docs = [[sys.intern(w) for w in _WORD.findall((t or "").lower())] for t in texts]
    model = ToxicityModel()
    names = telling_features([set(d) for d in docs], toxic, clean_weight)
    number = {f: i for i, f in enumerate(names)}
    if names:
        types = {w: i for i, w in enumerate({w for d in docs for w in d})}
        has = [(i, number[f]) for w, i in types.items() for f in features(w) if f in number]
        word, feature = np.array(has).T
        marked = np.zeros(len(types), bool)
        marked[word] = True
        seg = _segments([[types[w] for w in d] for d in docs])
        per_doc = [-(-len(d) // _SEGMENT) for d in docs]
        bad, heavy = np.repeat(toxic, per_doc), np.repeat(weight, per_doc)
        # Segments without any known feature teach nothing but the rate of unknown words.
        keep = marked[seg].any(axis=1) | (np.arange(len(seg)) % 10 == 0)
        seg, bad, heavy = seg[keep], bad[keep], heavy[keep]
        real = seg >= 0
        tags = (marked[seg] & real & bad[:, None]).astype(float)
        pairs = np.array([[heavy @ ((tags[:, :-1] == i) & (tags[:, 1:] == j) & real[:, 1:]).sum(axis=1) for j in (0, 1)] for i in (0, 1)], float)
        w, bias, follow = np.zeros(len(names)), -3.0, np.zeros((2, 2))
        speed = [np.full(len(names), 1e-8), 1e-8, np.full((2, 2), 1e-8)]
        for _ in range(_FIT_STEPS):
            by_type = np.bincount(word, w[feature], len(types)) + bias
            p, expected = _segment_marginals(by_type[seg], real, follow, heavy)
            gap = np.where(real, tags - p, 0.0) * heavy[:, None]
            by_word = np.bincount(seg[real], gap[real], len(types))
            steps = (np.bincount(feature, by_word[word], len(names)) - 0.1 * w, gap.sum() - 0.1 * bias, pairs - expected - 0.1 * follow)
            speed = [s + g * g for s, g in zip(speed, steps)]  # Adagrad
            w, bias, follow = (x + 0.5 * g / np.sqrt(s) for x, g, s in zip((w, bias, follow), steps, speed))
        model.weights = dict(zip(names, w.tolist()))
        model.bias, model.follow = float(bias), follow
    model.prepare()
    if names:
        total, n = np.array([model.tag(t)[:2] for t in texts]).T
        x = np.column_stack([np.ones(len(n)), np.log(total + 0.01), np.log1p(n)])
        for _ in range(50):  # short Newton steps of a ridge logistic regression
            q = 1 / (1 + np.exp(-np.clip(x @ model.curve, -50, 50)))
            step = np.linalg.solve((x * (weight * q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (weight * (toxic - q)) - 0.1 * model.curve)
            model.curve = model.curve + step / max(1.0, np.abs(step).max())
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Model learned from all documents labelled 0 or 1, or a sample of about ``sample_docs`` of them.

    The sample holds as many toxic as clean rows, if there are enough of both. It is drawn
    from ids and labels alone; then the chosen ids, few by definition, fetch their texts.
    Documents without an id or a label are not learned from.
    """
    known = docs.select(id_col).join(labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_toxic")), id_col)
    sample, stands_for = balanced_sample(known, "_toxic", sample_docs)
    chosen = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(sample.distinct()), id_col).toPandas()
    return fit(chosen["_text"].tolist(), chosen["_toxic"].tolist(), stands_for.get(0, 1.0) / stands_for.get(1, 1.0))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``spans``: offsets of the words tagged toxic.

    Null and empty texts are scored as texts without words. The two replace columns of
    the same name.
    """
    @F.pandas_udf("score double, spans array<struct<start:int,end:int,probability:double>>")
    def tag(texts: pd.Series) -> pd.DataFrame:
        totals, n_words, spans = zip(*map(model.tag, texts)) if len(texts) else ((), (), ())
        return pd.DataFrame({"score": model.document_score(np.array(totals, float), np.array(n_words, float)),
                             "spans": [[{"start": a, "end": b, "probability": p} for a, b, p in x] for x in spans]})
    return with_results(docs, tag(F.col(text_col)), ["score", "spans"])


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with the columns of ``docs``."""
    row = F.struct(*docs.columns).alias("row")
    return score(docs.select(row, F.col(text_col).alias("text")), model).where(F.col("score") < threshold).select("row.*")
