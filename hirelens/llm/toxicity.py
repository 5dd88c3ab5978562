"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon of word stems is learned from labelled texts: stems that toxic
texts use far more often than others. A second part of the labelled texts
trains the trees on features of how a text uses the lexicon, addresses its
reader, shouts, punctuates and disguises words. A third part calibrates the
trees' margin, so a score of 0.3 means three toxic texts in ten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordhash import LOWER, PUNCTUATION, Words, byte_set, slices

#: At most this many labelled texts are used for training, chosen by a hash of their id.
MAX_TRAINING_TEXTS = 30_000
#: Leading bytes of a word that make its stem.
STEM_BYTES = 6
#: The lexicon keeps at most this many stems, each in at least this many toxic texts.
MAX_STEMS, LEAST_TEXTS = 2000, 3
#: Insults that are in the lexicon from the start.
INSULTS = ("idiot", "moron", "stupid", "dumb", "fool", "loser", "trash", "garbage", "scum", "pathetic", "worthless",
           "disgusting", "clown", "jerk", "creep", "imbecile", "imbécile", "idiota", "estúpido", "imbécil",
           "dummkopf", "trottel", "abschaum", "salaud", "connard", "basura")
#: Without labels, one insult in this many words makes a score of 0.63.
INSULT_WEIGHT = 20
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "tu",
                 "toi", "te", "ton", "ta", "tes", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros")
#: Words around an insult in which one of those counts as near.
NEAR = 5

FEATURES = ("insults per word", "insults", "stems per word", "stems", "weight of stems per word", "greatest weight",
            "insults near second person per word", "capitals", "punctuation", "exclamations",
            "disguised words", "repeated characters", "length")

CAPITALS, LETTERS = byte_set((0x41, 0x5A)), byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
DIGITS, SYMBOLS = byte_set((0x30, 0x39)), byte_set((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: Symbols that stand in for letters inside a word.
DISGUISES = byte_set(*[(b, b) for b in b"$@*#!0134578"])


def _hashes(words: tuple[str, ...], stems: bool = False) -> np.ndarray:
    found = Words(pa.array(words), PUNCTUATION, LOWER)
    return np.unique(found.heads(STEM_BYTES) if stems else found.hashes)


@dataclass
class Lexicon:
    """Hashes of word stems in ascending order, and how much each speaks for toxicity."""

    stems: np.ndarray
    weights: np.ndarray


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a text without words has zeros for all about words."""
    words = Words(texts, PUNCTUATION, LOWER)
    stems, data, offsets = words.heads(STEM_BYTES), words.data, words.offsets

    def by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[first])

    insults = np.isin(stems, _hashes(INSULTS, stems=True))
    at = np.minimum(np.searchsorted(lexicon.stems, stems), max(len(lexicon.stems) - 1, 0))
    known = lexicon.stems[at] == stems if len(lexicon.stems) else np.zeros(len(stems), bool)
    weight = np.where(known, lexicon.weights[at], 0) if len(lexicon.stems) else np.zeros(len(stems))
    place = np.arange(len(words))
    low = np.maximum(place - NEAR, np.repeat(words.first[:-1], np.diff(words.first)))
    high = np.minimum(place + NEAR + 1, np.repeat(words.first[1:], np.diff(words.first)))
    second = np.concatenate([[0], np.cumsum(np.isin(words.hashes, _hashes(SECOND_PERSON)))])
    near = (insults | known) & (second[high] > second[low])
    greatest = np.zeros(len(offsets) - 1)
    np.maximum.at(greatest, words.owners(), weight)

    letter, padded = LETTERS[data], np.concatenate([data[:1], data, data[-1:]])
    disguised = DISGUISES[data] & LETTERS[padded[:-2]] & LETTERS[padded[2:]]
    repeated = (padded[:-2] == data) & (padded[2:] == data) & (letter | SYMBOLS[data])
    n_words, n_letters = np.maximum(np.diff(words.first), 1), np.maximum(by_text(letter, offsets), 1)
    n_bytes = np.maximum(np.diff(offsets), 1)
    sums = {name: by_text(x, words.first) for name, x in
            (("insults", insults), ("stems", known), ("weight", weight), ("near", near))}
    return np.stack([
        sums["insults"] / n_words, np.log1p(sums["insults"]), sums["stems"] / n_words, np.log1p(sums["stems"]),
        sums["weight"] / n_words, greatest, sums["near"] / n_words,
        by_text(CAPITALS[data], offsets) / n_letters, by_text(SYMBOLS[data], offsets) / n_bytes,
        by_text(data == ord("!"), offsets) / n_bytes, by_text(disguised, offsets) / n_words,
        by_text(repeated, offsets) / n_bytes, np.log1p(np.diff(offsets))], axis=1)


def _add_features(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The columns of ``rows`` but text, and ``values``, the features of the text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = features(part.column("text"), lexicon)
                ends = np.arange(part.num_rows + 1, dtype=np.int32) * values.shape[1]
                rest = part.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                    [*rest.schema.names, "values"])

    kept = rows.drop("text")
    return rows.mapInArrow(run, kept.withColumn("values", F.array(F.lit(0.0))).schema)


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """The stems whose share of toxic texts is highest, from rows of text and label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), PUNCTUATION, LOWER)
                # Each stem counts once for each text.
                pairs = np.unique(np.stack([words.heads(STEM_BYTES), words.owners().astype(np.uint64)]), axis=1)
                label = part.column("label").to_numpy(zero_copy_only=False)[pairs[1].astype(np.int64)]
                stems, which = np.unique(pairs[0], return_inverse=True)
                toxic = np.bincount(which, label, len(stems)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(stems.view(np.int64)), pa.array(toxic), pa.array(np.bincount(which, minlength=len(stems)) - toxic)],
                    ["stem", "toxic", "other"])

    n_toxic, n_other = texts.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    counts = texts.select("text", "label").mapInArrow(count, "stem bigint, toxic bigint, other bigint")
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("other") + 0.5) / (n_other + 1))
    top = (counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
           .where(F.col("toxic") >= LEAST_TEXTS).select("stem", weight.alias("weight")).where("weight > 1.5")
           .orderBy(F.desc("weight"), "stem").limit(MAX_STEMS).collect())
    stems = np.array([r.stem for r in top], np.int64).view(np.uint64)
    order = np.argsort(stems)
    return Lexicon(stems[order], np.array([r.weight for r in top])[order])


@dataclass
class Model:
    """A lexicon with the trees and calibration fitted on it; without these, insults alone make the score."""

    lexicon: Lexicon
    stages: PipelineModel | None


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Model:
    """Learn from the texts that have a label of 0 or 1.

    Labels of other values and null ids or texts are left out. Four tenths of
    the texts make the lexicon, three the trees and three the calibration. If
    either of the last two has only one label there is nothing to learn from,
    and scores rest on the known insults.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(label_col)).cast("bigint").alias("label")).where("id is not null")
    # Bounded by MAX_TRAINING_TEXTS, so it can go to every task.
    sample = labels.orderBy(F.xxhash64("id"), "id").limit(MAX_TRAINING_TEXTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null") \
        .join(F.broadcast(sample), "id").withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(10)))
    lexicon = learn_lexicon(texts.where("part < 4")) if texts.where("part < 4 and label = 1").limit(1).count() \
        else Lexicon(np.zeros(0, np.uint64), np.zeros(0))
    rows = _add_features(texts.where("part >= 4"), lexicon).select("label", "part", "values").toPandas()
    if min(rows[half]["label"].nunique() for half in (rows["part"] < 7, rows["part"] >= 7)) < 2:
        return Model(lexicon, None)
    # A few megabytes at most: one task for each of the many short steps of a fit.
    known = spark.createDataFrame(rows.astype({"label": float})).coalesce(1).withColumn("values", array_to_vector("values"))
    # Calibration only sees texts that the trees did not learn from.
    learned, unseen = known.where("part < 7"), known.where("part >= 7")
    trees = GBTClassifier(featuresCol="values", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(learned)
    margins = trees.transform(unseen).select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    curve = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(margins)
    return Model(lexicon, PipelineModel([trees, curve]))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and ``score``, 0 to 1.

    Null texts are scored as empty ones. Null ids and repeated rows pass
    through; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = _add_features(rows, model.lexicon)
    if model.stages is None:
        share = F.col("values")[FEATURES.index("insults per word")]
        return rows.select(F.col("id").alias(id_col), (1 - F.exp(-INSULT_WEIGHT * share)).alias("score"))
    trees, curve = model.stages.stages
    scored = trees.transform(rows.withColumn("values", array_to_vector("values")))
    return curve.transform(scored.select("id", vector_to_array("rawPrediction")[1].alias("margin"))).select(
        F.col("id").alias(id_col), F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
