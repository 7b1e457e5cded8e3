"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every text is lower-cased and read as runs of one to three characters, each hashed
into one of ``BUCKETS`` columns.  Training counts the columns per language with
Spark; the log-probability matrix (languages x buckets, a few megabytes) is
broadcast, and each task scores whole Arrow batches with numpy.

Only the text decides.  A NULL text or one without a letter is ``und`` with score
0.  Rows with a NULL language teach nothing, and a model that saw no labelled text
answers ``und`` for everything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
# Documents per language that the counts are learned from, about.
TRAINING_DOCUMENTS = 4_000
# Characters scored at a time, so that memory does not follow the batch.
BLOCK_CHARS = 1_000_000
UNDETERMINED = "und"

_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[language, bucket]`` and the log prior of each language."""

    languages: list[str]
    log_prob: np.ndarray
    log_prior: np.ndarray


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Lower-cased texts in runs of about ``BLOCK_CHARS`` characters, NULL as empty."""
    block, size = [], 0
    for start in range(0, len(texts), 100):
        for text in pc.utf8_lower(pc.fill_null(texts.slice(start, 100), "")).to_pylist():
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _grams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of the n-gram at every character, per order, and each text's first and
    last position.  Texts are padded so that no n-gram spans two of them."""
    joined = "".join(f" {text}  " for text in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(text) + 3 for text in texts])
    spans = np.column_stack([np.concatenate([[0], ends[:-1]]), ends - 2]).ravel()
    grams, mixed = [], np.zeros(len(codes), dtype=np.uint32)
    for order in ORDERS:
        shifted = codes[order - 1:] * _FACTORS[order - 1]
        mixed = mixed[: len(shifted)] ^ (shifted + (shifted >> np.uint32(15)))
        grams.append((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(17))
    return grams, spans


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    documents_per_language: int = TRAINING_DOCUMENTS,
) -> LanguageModel:
    """Learn the matrix from about ``documents_per_language`` texts of each language,
    chosen by a hash of ``key``; languages with fewer texts use them all."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"),
        (F.pmod(F.xxhash64(F.lit("language sample"), F.col(key)), F.lit(1 << 30)) / (1 << 30)).alias("draw"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, documents_per_language / n)])
    sample = rows.where(F.col("draw") < share[F.col("lang")]).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for name in sorted(set(names)):
                total = np.zeros(BUCKETS, dtype=np.int64)
                for block in _blocks(batch.column("text").filter(pa.array(names == name))):
                    for grams in _grams(block)[0]:
                        total += np.bincount(grams, minlength=BUCKETS)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict(
                    {"lang": [name] * len(seen), "bucket": seen.astype(np.int32), "n": total[seen]})

    counts = (sample.mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes)
    totals = np.ones((len(languages), BUCKETS))
    totals[np.searchsorted(languages, counts["lang"]), counts["bucket"]] += counts["n"]
    prior = np.array([sizes[name] for name in languages], dtype=float)
    return LanguageModel(
        languages, np.log(totals / totals.sum(axis=1, keepdims=True)), np.log(prior / prior.sum()))


def _score(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Best language and its posterior probability for each text."""
    grams, spans = _grams(texts)
    logs = np.empty((len(texts), len(model.languages)))
    for k, row in enumerate(model.log_prob):
        logs[:, k] = model.log_prior[k]
        for bucket in grams:
            weights = np.append(row[bucket], np.zeros(len(ORDERS)))
            logs[:, k] += np.add.reduceat(weights, spans)[::2]
    best = logs.argmax(axis=1)
    return best, 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)


def predict_language(spark: SparkSession, text: str | Column, model: LanguageModel) -> Column:
    """``struct<lang_pred string, score double>`` for each whole text."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        names, scores = [], []
        for block in _blocks(texts):
            known = np.array([bool(model.languages) and any(map(str.isalpha, t)) for t in block])
            if not known.any():
                names += [UNDETERMINED] * len(block)
                scores.append(np.zeros(len(block)))
                continue
            best, score = _score(block, model)
            names += [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
            scores.append(np.where(known, score, 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [[]]), pa.float64())],
            names=["lang_pred", "score"])

    return predict(F.col(text) if isinstance(text, str) else text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``."""
    kept = [docs[name] for name in docs.columns if name not in ("lang_pred", "score")]
    found = docs.select(*kept, predict_language(docs.sparkSession, docs[text], model).alias("_language"))
    return found.select(*[found[c] for c in found.columns[:-1]], "_language.lang_pred", "_language.score")
