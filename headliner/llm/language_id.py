"""Language identification by sparse multinomial logistic regression on character n-grams.

Letters in lower case, with everything else as a space, give hashed n-grams of
one to three characters, weighted by TF-IDF.  Follow-the-regularised-leader
with an elastic-net penalty fits the weights, most of which stay zero, and a
temperature fitted on rows kept aside makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.tables import read_corpus

BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 1500  # expected rows of each language that the classifier is fitted on
EPOCHS = 3
RATE, SMOOTHING, L1, L2 = 0.5, 1.0, 0.002, 0.001
UNKNOWN = "und"
BLOCK = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the whole text's n-grams and their counts; nothing if it has no letter."""
    if not text:
        return np.empty(0, np.int64), np.empty(0)
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = _letters()[chars]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0)
    chars = np.where(is_letter, chars, np.uint32(32))
    chars = np.concatenate([[32], chars[(chars != 32) | np.append(True, chars[:-1] != 32)], [32]]).astype(np.uint32)
    total = np.zeros(BUCKETS, np.int64) if len(chars) > BLOCK else None
    for at in range(0, len(chars), BLOCK):
        part = chars[at:at + BLOCK + 2]
        grams, own = [], part[:BLOCK] * np.uint32(2654435761) + np.uint32(1)
        grams.append(own)
        for n in (1, 2):
            own = (own[:len(part) - n] ^ (own[:len(part) - n] >> np.uint32(15))) * np.uint32(2246822519)
            own = own + part[n:n + len(own)] * np.uint32(3266489917)
            grams.append(own)
        hashed = np.concatenate(grams)
        hashed = ((hashed ^ (hashed >> np.uint32(13))) * np.uint32(668265263) >> np.uint32(16)).astype(np.uint16)
        if total is None:
            return np.unique(hashed, return_counts=True)
        total += np.bincount(hashed, minlength=BUCKETS)
    return np.flatnonzero(total), total[total > 0]


@dataclass
class LanguageModel:
    """Learned languages, weights (buckets x languages), inverse document frequencies and temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def features(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[buckets]
        return values / (np.sqrt((values**2).sum()) or 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or learned languages."""
        buckets, counts = ngram_counts(text)
        if not len(buckets) or not self.languages:
            return UNKNOWN, 0.0
        odds = self.features(buckets, counts) @ self.weights[buckets] / self.temperature
        chances = _softmax(odds)
        return self.languages[int(chances.argmax())], float(chances.max())


def _softmax(odds: np.ndarray) -> np.ndarray:
    raised = np.exp(odds - odds.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_leader(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS) -> None:
    """Fit the weights on (buckets, values, language number) with per-coordinate rates."""
    pull, seen = np.zeros(model.weights.shape), np.zeros(model.weights.shape)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((SMOOTHING + np.sqrt(n)) / RATE + L2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            buckets, values, language = rows[i]
            z, n = pull[buckets], seen[buckets]
            w = weights(z, n)
            error = _softmax(values @ w)
            error[language] -= 1
            step = values[:, None] * error
            more = n + step**2
            pull[buckets] = z + step - (np.sqrt(more) - np.sqrt(n)) / RATE * w
            seen[buckets] = more
    model.weights = weights(pull, seen).astype(np.float32)


def fit_temperature(odds: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true labels are likeliest, between 0.05 and 20."""
    if not len(labels):
        return 1.0
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 200))
    loss = [-np.log(_softmax(odds / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _document_frequencies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            total[ngram_counts(text.as_py())[0]] += 1
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"bucket": pa.array(found, pa.int64()), "n": pa.array(total[found])})


def _count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counted = [ngram_counts(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_pydict({
            "lang": batch.column("lang"), "buckets": pa.array([b.astype(np.int32) for b, _ in counted], pa.list_(pa.int32())),
            "counts": pa.array([c.astype(np.int32) for _, c in counted], pa.list_(pa.int32()))})


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a language; document frequencies come from all of them.

    The classifier itself is fitted on a sample of about
    ``sample_per_language`` rows of each language, chosen by a hash of their id,
    a fifth of which sets the temperature.  Rows without a label or a text are
    left out, and without any others the model knows no language.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    frequencies = np.zeros(BUCKETS)
    counted = rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    frequencies[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    idf = np.log((1 + sum(sizes.values())) / (1 + frequencies)) + 1
    model = LanguageModel(languages, np.zeros((BUCKETS, len(languages)), np.float32), idf.astype(np.float32))
    if not languages:
        return model
    shares = F.create_map(*[F.lit(x) for l in languages for x in (l, sample_per_language / sizes[l])])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30) < shares[F.col("lang")])
    number = {l: i for i, l in enumerate(languages)}
    chosen = sample.select("text", "lang").mapInArrow(_count_rows, "lang string, buckets array<int>, counts array<int>").toArrow()
    # numpy views of the lists: as Python numbers they would take ten times the memory
    kept = [(b.values.to_numpy(), c.values.to_numpy(), number[l.as_py()])
            for l, b, c in zip(*(chosen[name] for name in ("lang", "buckets", "counts"))) if len(b)]
    kept = [(b, model.features(b, c), language) for b, c, language in kept]
    aside, fitted = kept[::5], [row for i, row in enumerate(kept) if i % 5]
    fit_leader(model, fitted)
    odds = np.array([x @ model.weights[b] for b, x, _ in aside]).reshape(len(aside), -1)
    model.temperature = fit_temperature(odds, np.array([language for *_, language in aside], int))
    return model


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A function that gives a text column's ``lang_pred`` and ``score``."""
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [shipped.value.predict(t if isinstance(t, str) else None) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept from training: a third of all ids by checksum."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen a third of them.

    A null text or one without letters is ``und`` with score 0.
    """
    docs = read_corpus(spark, data_dir, "documents")
    predict = language_of(spark, train(docs.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found")).select(
        "doc_id", "held_out", "found.*")


def keep_known_languages(docs: DataFrame, min_score: float = 0.5, text_col: str = "text", lang_col: str = "lang",
                         id_col: str = "doc_id") -> DataFrame:
    """The documents whose language a model learned from their own labels is at least ``min_score`` sure of."""
    predict = language_of(docs.sparkSession, train(docs, text_col, lang_col, id_col))
    return docs.where(predict(F.col(text_col))["score"] >= min_score)
