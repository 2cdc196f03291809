"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a TF-IDF vector of unit length over hashed runs of one to three
characters. Each language has several centroids, found by k-means on the sphere, so that
its styles do not blur into one. The nearest centroid by cosine names the language; a text
further from it than almost all training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.groups import balanced_sample, with_results

DIMENSIONS = 1 << 13
CENTROIDS = 4
SAMPLE_DOCS = 6000
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_CHARS_AT_ONCE = 1 << 18


def counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the lower-case text.

    Digits, punctuation and white space of ASCII count as one space between words.
    """
    out = np.zeros(DIMENSIONS, np.int64)
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4")
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    codes = codes[np.r_[True, (codes[1:] != 32) | (codes[:-1] != 32)]]
    for at in range(0, len(codes), _CHARS_AT_ONCE):
        c = codes[max(0, at - 2):at + _CHARS_AT_ONCE] * np.uint32(2654435761)
        pairs = (c[:-1] ^ (c[1:] >> np.uint32(7))) * np.uint32(2246822519)
        triples = (pairs[:-1] ^ (c[2:] >> np.uint32(11))) * np.uint32(3266489917)
        for grams in (c, pairs, triples):
            out += np.bincount(grams >> np.uint32(19), minlength=DIMENSIONS)
    return out


class LanguageModel:
    """Inverse document frequencies, centroids with their languages, and how far texts usually are."""

    def __init__(self, idf: np.ndarray, centroids: np.ndarray, languages: list[str], reject_below: float):
        self.idf, self.centroids, self.languages, self.reject_below = idf, centroids, languages, reject_below

    def nearest(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and whether it is too low to trust, for each text.

        Null texts and texts without a letter are ``und`` with cosine 0.
        """
        known = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        names, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for at in range(0, len(known) if self.languages else 0, 256):
            part = known[at:at + 256]
            cosines = vectors([counts(texts[i]) for i in part], self.idf) @ self.centroids.T
            for i, row in zip(part, cosines):
                best = int(row.argmax())
                names[i], score[i] = self.languages[best], min(1.0, max(0.0, float(row[best])))
        return names, score, score < self.reject_below


def vectors(rows: list[np.ndarray], idf: np.ndarray) -> np.ndarray:
    v = np.log1p(np.array(rows, np.float32).reshape(-1, DIMENSIONS)) * idf.astype(np.float32)
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _centroids(v: np.ndarray, n: int) -> np.ndarray:
    """k-means by cosine; starts from texts that lie far from each other."""
    chosen = [v.mean(axis=0)]
    for _ in range(min(n, len(v))):
        chosen.append(v[int((v @ np.array(chosen).T).max(axis=1).argmin())])
    c = np.array(chosen[1:])
    for _ in range(15):
        own = (v @ c.T).argmax(axis=1)
        c = np.array([v[own == i].mean(axis=0) if (own == i).any() else c[i] for i in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-9)
    return c


def _document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen, n = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for text in batch.text:
            seen += counts(text) > 0
            n += 1
    yield pd.DataFrame({"gram": np.arange(-1, DIMENSIONS), "n": np.r_[n, seen]})


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Model learned from the rows whose text and language are not null.

    Document frequencies cover all of them. Centroids are fitted to all rows, or to a
    sample of about ``sample_docs`` where there are more, which all languages share evenly.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    seen = rows.select("text").mapInPandas(_document_counts, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    found = dict(zip(seen.gram, seen.n))
    idf = np.log((1 + found.get(-1, 0)) / (1 + np.array([found.get(i, 0) for i in range(DIMENSIONS)]))) + 1
    sample, stands_for = balanced_sample(rows, "lang", sample_docs)
    sample = sample.toPandas()
    sample = sample[sample.text.map(lambda t: bool(_LETTER.search(t)))]
    centroids, languages, cosines, weights = [np.zeros((0, DIMENSIONS))], [], [np.ones(1)], [np.ones(1)]
    for lang, texts in sample.groupby("lang").text:
        v = np.vstack([vectors([counts(t) for t in texts[at:at + 256]], idf) for at in range(0, len(texts), 256)])
        c = _centroids(v, CENTROIDS)
        centroids.append(c)
        languages += [lang] * len(c)
        cosines.append((v @ c.T).max(axis=1))
        weights.append(np.full(len(v), stands_for[lang]))
    reject_below = np.quantile(np.concatenate(cosines), 0.005, weights=np.concatenate(weights), method="inverted_cdf")
    return LanguageModel(idf, np.vstack(centroids).astype(np.float32), languages, float(reject_below))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine) and ``rejected`` (too far from every centroid).

    The three replace columns of the same name.
    """
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def name(texts: pd.Series) -> pd.DataFrame:
        names, score, rejected = model.nearest(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": score, "rejected": rejected})
    return with_results(docs, name(F.col(text_col)), ["lang_pred", "score", "rejected"])
