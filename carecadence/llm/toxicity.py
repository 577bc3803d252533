"""Toxicity scores: gradient-boosted trees over a few dense features of a text.

The features are how dense a text is in words of a lexicon and how close these stand to a
second-person pronoun, and its rates of capitals, punctuation and disguised words.  The
lexicon is learned too: words found far more often in texts labelled toxic than in others.
Isotonic regression on rows held back from the trees turns their output into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from carecadence.llm import words as W
from carecadence.llm.columns import let
from carecadence.llm.ranges import free_name
from carecadence.session import materialize

#: Texts that score this much or more count as toxic.
TOXIC_SCORE = 0.7
#: Labelled rows that are used for training, about; others are left out at random.
TRAINING_ROWS = 20_000
#: A lexicon has at most so many words, each found in at least so many toxic texts, and in at
#: least this share of them, which a group of copies alone rarely reaches.
LEXICON_WORDS = 200
LEXICON_TEXTS = 3
LEXICON_SHARE = 0.02
#: Least log odds ratio of a word between toxic and other texts.
LEXICON_ODDS = 2.0
#: Words between a pronoun and a lexicon word that count as close.
NEAR_WORDS = 5
#: One in so many training rows calibrates the scores.
CALIBRATION_PART = 4

PRONOUNS = [
    "you", "your", "yours", "yourself", "u", "ur",
    "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre",
    "tú", "ti", "usted", "ustedes", "vosotros", "vuestro",
]

# Letters in lower case; digits and signs that stand in for a letter; 0 for all others.
_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[0x80:] = np.arange(0x80, 0x100)
_LETTER[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTER[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_PLAIN = _LETTER > 0
for _sign, _letter in zip("013457@", "oieasta"):
    _LETTER[ord(_sign)] = ord(_letter)

_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[ord("A") : ord("Z") + 1] = True
_SHOUT = np.zeros(256, dtype=bool)
_SHOUT[list(b"!?")] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[list(b"#*$%&|<>@^~_=+")] = True


def _word_keys(found: W.Words) -> np.ndarray:
    """A hash of each word by its letters alone, in lower case and with stand-ins undone."""
    letters = _LETTER[found.data]
    keep = letters > 0
    at = np.append(0, np.cumsum(keep))
    return W.rolling(W._BYTE_VALUES[letters[keep]], at[found.starts], at[found.ends])


def word_key(word: str) -> int:
    data, offsets = W.utf8(pa.array([word]))
    return int(_word_keys(W.find_words(data, offsets))[0].view(np.int64))


@F.arrow_udf(ArrayType(LongType()))
def _vocabulary(texts: pa.Array) -> pa.Array:
    """The distinct words of each text, as hashes."""
    data, offsets = W.utf8(texts)
    out = []
    for a, b in W.blocks(offsets):
        found = W.find_words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        keys = _word_keys(found).view(np.int64)
        out += [W.distinct(keys[x:y]) for x, y in zip(found.first[:-1], found.first[1:])]
    return pa.array(out, pa.list_(pa.int64()))


def _features(data: np.ndarray, offsets: np.ndarray, lexicon: np.ndarray, pronouns: np.ndarray) -> np.ndarray:
    """One row of features per text."""
    found = W.find_words(data, offsets)
    keys, text = _word_keys(found).view(np.int64), found.text_of_word
    hit = np.isin(keys, lexicon)
    # Words close to a pronoun of the same text.
    said = np.flatnonzero(np.isin(keys, pronouns))
    close = np.zeros(len(keys), dtype=bool)
    for step in range(-NEAR_WORDS, NEAR_WORDS + 1):
        at = said + step
        inside = (at >= 0) & (at < len(keys))
        at, by = at[inside], said[inside]
        close[at[text[at] == text[by]]] = True
    plain, capital = _PLAIN[data], _CAPITAL[data]
    # A sign or digit between letters of one word disguises it.
    between = np.zeros(len(data), dtype=bool)
    between[1:-1] = ~plain[1:-1] & ~W.WHITE[data[1:-1]] & plain[:-2] & plain[2:]
    inner = np.append(0, np.cumsum(between))
    disguised = inner[found.ends] > inner[found.starts]
    n_words = np.maximum(np.diff(found.first), 1)
    n_letters = np.maximum(W.sum_by(plain, offsets), 1)
    n_bytes = np.maximum(np.diff(offsets), 1)
    hits = W.sum_by(hit, found.first)
    return np.stack(
        [
            hits / n_words,
            np.minimum(hits, 20),
            W.sum_by(hit & close, found.first) / n_words,
            W.sum_by(capital, offsets) / n_letters,
            W.sum_by(_SHOUT[data], offsets) / n_bytes,
            W.sum_by(_SIGN[data], offsets) / n_bytes,
            W.sum_by(disguised, found.first) / n_words,
            W.sum_by(hit & disguised, found.first) / n_words,
            np.log1p(np.diff(found.first)),
        ],
        axis=1,
    )


N_FEATURES = 9


def features(text: Column, lexicon: list[int]) -> Column:
    """The features of a text, as an array; null counts as empty."""
    known = np.array(sorted(lexicon), dtype=np.int64)
    pronouns = np.array([word_key(w) for w in PRONOUNS], dtype=np.int64)

    @F.arrow_udf(ArrayType(DoubleType()))
    def dense(texts: pa.Array) -> pa.Array:
        data, offsets = W.utf8(texts)
        parts = [np.zeros((0, N_FEATURES))]
        for a, b in W.blocks(offsets):
            parts.append(_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], known, pronouns))
        rows = np.concatenate(parts)
        starts = pa.array(np.arange(len(rows) + 1) * N_FEATURES, pa.int32())
        return pa.ListArray.from_arrays(starts, pa.array(rows.ravel(), pa.float64()))

    return dense(text)


def learn_lexicon(labelled: DataFrame) -> list[int]:
    """Words, as hashes, that mark toxic texts; ``labelled`` has text and toxic (0 or 1)."""
    toxic, others = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not toxic or not others:
        return []
    per_word = (
        labelled.select("toxic", F.explode(_vocabulary("text")).alias("word"))
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o"))
        .filter(F.col("t") >= max(LEXICON_TEXTS, LEXICON_SHARE * toxic))
    )
    odds = F.log((F.col("t") + 0.5) / (F.lit(toxic + 0.5) - F.col("t"))) - F.log(
        (F.col("o") + 0.5) / (F.lit(others + 0.5) - F.col("o"))
    )
    chosen = per_word.withColumn("odds", odds).filter(F.col("odds") >= LEXICON_ODDS)
    return [r["word"] for r in chosen.orderBy(F.desc(F.col("t") * F.col("odds")), "word").limit(LEXICON_WORDS).collect()]


@dataclass
class ToxicityModel:
    """A lexicon, the trees, and the steps that map their output to probabilities."""

    lexicon: list[int]
    trees: GBTClassificationModel | None
    outputs: list[float]
    chances: list[float]

    def score(self, docs: DataFrame, text: str = "text", name: str = "score") -> DataFrame:
        """``docs`` with the chance, 0 to 1, that a text is toxic; an input column ``name`` is replaced."""
        docs = docs.drop(name)
        if self.trees is None:
            return docs.withColumn(name, F.lit(self.chances[0]))
        raw = free_name(docs, "features")
        taken = [raw]
        for column in ("rawPrediction", "probability", "prediction"):
            taken.append(free_name(docs, column))
        trees = self.trees.copy()
        trees.setFeaturesCol(raw).setRawPredictionCol(taken[1]).setProbabilityCol(taken[2]).setPredictionCol(taken[3])
        scored = trees.transform(docs.withColumn(raw, array_to_vector(features(F.col(text), self.lexicon))))
        return scored.withColumn(name, self._calibrated(F.get(vector_to_array(taken[2]), F.lit(1)))).drop(*taken)

    def _calibrated(self, output: Column) -> Column:
        """The probability between the two nearest steps, in proportion."""
        at = F.array(*map(F.lit, self.outputs))
        chance = F.array(*map(F.lit, self.chances))
        last = len(self.outputs) - 1

        def between(x: Column) -> Column:
            below = F.size(F.filter(at, lambda step: step <= x))
            low, high = F.greatest(below - 1, F.lit(0)), F.least(below, F.lit(last))
            width = F.get(at, high) - F.get(at, low)
            part = F.when(width > 0, (x - F.get(at, low)) / width).otherwise(F.lit(0.0))
            part = F.greatest(F.least(part, F.lit(1.0)), F.lit(0.0))
            return F.get(chance, low) + part * (F.get(chance, high) - F.get(chance, low))

        return let(output, between)


def train(spark: SparkSession, labelled: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from ``labelled``: doc_id, text and toxic (0 or 1; rows with a null are left out).

    About ``rows`` of them are used, chosen by a hash of doc_id.  With labels of one kind
    only, or none, every text gets the same score: 0, or 1 if all are toxic.
    """
    labelled = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    pick = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    share = min(1.0, rows / max(labelled.count(), 1))
    sample = materialize(spark, labelled.filter(pick < int(share * (1 << 20))), "toxicity-texts")
    kinds = {r["toxic"] for r in sample.select("toxic").distinct().collect()}
    if kinds != {0, 1}:
        return ToxicityModel([], None, [], [1.0 if kinds == {1} else 0.0])
    lexicon = learn_lexicon(sample)
    held = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(CALIBRATION_PART)) == 0
    dense = sample.select(F.col("toxic").cast("double").alias("label"), features(F.col("text"), lexicon).alias("f"), held.alias("held"))
    dense = materialize(spark, dense.coalesce(4), "toxicity-features").withColumn("features", array_to_vector("f"))
    fitted, kept = dense.filter("not held"), dense.filter("held")
    if len({r["label"] for r in fitted.select("label").distinct().collect()}) < 2:
        fitted = dense
    trees = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=7, cacheNodeIds=False).fit(fitted.select("label", "features"))
    outputs = trees.transform(kept.select("label", "features")).select("label", F.get(vector_to_array("probability"), F.lit(1)).alias("output"))
    if outputs.isEmpty():
        return ToxicityModel(lexicon, trees, [0.0, 1.0], [0.0, 1.0])
    steps = IsotonicRegression(featuresCol="output", labelCol="label").fit(outputs)
    return ToxicityModel(lexicon, trees, [float(x) for x in steps.boundaries], [float(x) for x in steps.predictions])
