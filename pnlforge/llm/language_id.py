"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Grams of one to three characters that start with a letter are hashed into a
fixed number of buckets; anything but letters counts as a space.  Each language
is a row of log probabilities, so the model is a small matrix that every task
holds.  Texts are scored in numpy, many at a time.

The model is fitted on a sample of at most ``SAMPLE`` labelled texts a
language, chosen by a hash of their ids.  Texts that are null or have no letter
are ``und`` with score 0, as are all texts when nothing is labelled.  Repeated
rows get equal results.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pnlforge.llm.tables import read, slices

SAMPLE = 400
BUCKETS = 1 << 16
CHUNK_CHARS = 1 << 17
UNDETERMINED = "und"
_GRAM = 3
_SCALE = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def gram_buckets(texts: list[str | None]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For chunks of texts: the rows, all buckets, and the row of each bucket's gram."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (size < CHUNK_CHARS or end == at):
            size += len(texts[end] or "")
            end += 1
        padded = [(t or "").lower() + " " * _GRAM for t in texts[at:end]]  # a gram never reaches the next text
        chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
        row = np.repeat(np.arange(len(padded)), [len(p) for p in padded])
        letter = _letters()[chars]
        chars = np.where(letter, chars, 32).astype(np.uint32)
        start = np.flatnonzero(letter)
        hashed, buckets = np.full(len(start), 0x27D4EB2F, np.uint32), []
        for step in range(_GRAM):
            hashed = (hashed ^ chars[start + step]) * _SCALE[step]
            buckets.append(hashed >> np.uint32(16))
        yield slice(at, end), np.concatenate(buckets), np.tile(row[start], _GRAM)
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for rows, buckets, row in gram_buckets(batch.column("text").to_pylist()):
            here = langs[rows]
            for lang in set(here):
                counts[lang] = counts.get(lang, 0) + np.bincount(buckets[(here == lang)[row]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                      pa.array([c.astype("<i8").tobytes() for c in counts.values()], pa.binary())],
                                     names=["lang", "counts"])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities, from at most ``sample`` texts each."""
    chosen = (labelled.where("lang is not null and text is not null").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
              .where(F.col("place") <= sample).select("doc_id", "lang"))
    counted = (labelled.join(F.broadcast(chosen), ["doc_id", "lang"]).select("lang", "text")
               .repartition("lang").mapInArrow(_count, "lang string, counts binary").collect())  # one row a language and task
    total: dict[str, np.ndarray] = {}
    for r in counted:
        total[r.lang] = total.get(r.lang, 0) + np.frombuffer(r.counts, "<i8")
    langs = sorted(total)
    counts = np.array([total[lang] for lang in langs]).reshape(len(langs), BUCKETS) + 0.5
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _predict(shared):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, table = shared.value
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for rows, buckets, row in gram_buckets(texts):
                if not len(row) or not langs:
                    continue
                size = rows.stop - rows.start
                likely = np.array([np.bincount(row, weights=one[buckets], minlength=size) for one in table])
                scores[rows] = 1 / np.exp(likely - likely.max(axis=0)).sum(axis=0)
                seen, best = np.bincount(row, minlength=size) > 0, likely.argmax(axis=0)
                scores[rows][~seen] = 0
                for i in np.flatnonzero(seen):
                    names[rows.start + i] = langs[best[i]]
            kept = [batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(scores)],
                                             names=[*batch.schema.names, "lang_pred", "score"])
    return emit


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``docs`` (which have ``text``) with lang_pred and score, the winner's posterior probability."""
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select("*").schema  # a copy, as add() changes it
    return docs.mapInArrow(_predict(shared), schema.add("lang_pred", "string").add("score", "double"))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read(spark, root, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (predict(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "lang_pred", "score"))
