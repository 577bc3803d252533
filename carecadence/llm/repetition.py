"""Repetition rules: how much of a text lies inside phrases and lines that it repeats.

Texts are measured in batches: rolling hashes of every run of n words, for several n, are
sorted within their text, and the characters of all words inside a repeated run are counted
once.  Nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from carecadence.llm import words as W

#: Largest share of word characters inside repeated runs of n words, and inside repeated lines.
#: Long runs are copied passages rather than set phrases, so less of them is let through.  A
#: short text that says one line twice stays below these.
MAX_PHRASE_SHARE = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
MAX_LINE_SHARE = 0.25
#: Largest share of symbols among the characters of words.
MAX_SYMBOL_SHARE = 0.05
MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]
PHRASES = [f"dup_chars_{n}" for n in MAX_PHRASE_SHARE]

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Bytes that begin a character of UTF-8.
_LEADING = (np.arange(256) & 0xC0) != 0x80


def in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return W.scramble(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns COUNTS and PHRASES for a block of texts."""
    found = W.find_words(data, offsets)
    text, hashes = found.text_of_word, found.hashes()
    leading = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_LEADING[data], out=leading[1:])
    chars = leading[found.ends] - leading[found.starts]

    def inside(size: int, first_too: bool = False) -> np.ndarray:
        runs = found.windows(size)
        keys = in_text(W.rolling(hashes, runs, runs + size), text[runs])
        again = np.flatnonzero(repeated(keys))
        if not first_too:
            again = np.delete(again, np.unique(keys[again], return_index=True)[1])
        return W.cover(runs[again], size, len(hashes))

    starts, ends, line_text = W.find_lines(data, offsets)
    filled = np.searchsorted(found.starts, starts) < np.searchsorted(found.starts, ends)
    starts, ends, line_text = starts[filled], ends[filled], line_text[filled]
    keys = in_text(W.line_hashes(data, starts, ends), line_text)
    earlier = np.ones(len(keys), dtype=bool)
    earlier[np.unique(keys, return_index=True)[1]] = False
    word_chars = np.append(0, np.cumsum(chars))
    line_chars = word_chars[np.searchsorted(found.starts, ends)] - word_chars[np.searchsorted(found.starts, starts)]
    n = len(offsets) - 1
    return [
        np.diff(found.first),
        W.sum_by(chars, found.first),
        W.sum_by(_SYMBOL[data], offsets),
        np.bincount(line_text[earlier], minlength=n),
        W.sum_by(inside(3, first_too=True), found.first),
        np.bincount(line_text[earlier], weights=line_chars[earlier], minlength=n).astype(np.int64),
        *(W.sum_by(np.where(inside(size), chars, 0), found.first) for size in MAX_PHRASE_SHARE),
    ]


@F.arrow_udf(StructType([StructField(name, LongType()) for name in [*COUNTS, *PHRASES]]))
def _measures(texts: pa.Array) -> pa.Array:
    data, offsets = W.utf8(texts)
    parts = [_measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in W.blocks(offsets)]
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len([*COUNTS, *PHRASES])
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], [*COUNTS, *PHRASES])


def repetition_measures(text: Column | str) -> Column:
    """Counts of a text, as a struct.

    n_words: words between white space; word_chars: their characters; n_symbols: characters
    among ``#*$%&|<>``; n_dup_lines: lines with a word that equal an earlier line;
    n_repeat_words: words in runs of three that the text holds twice or more;
    dup_line_chars: word characters in such lines; dup_chars_N: word characters in runs of N
    words that occurred earlier in the text.  A null or empty text has all counts at zero.
    """
    return _measures(text)


def too_short_or_repetitive(m: Column) -> Column:
    """The plain rule: under 50 words, or over half of the words in repeated runs of three."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_WORDS_PERCENT)


def acceptable(m: Column) -> Column:
    """Whether a text passes the plain rule and every limit on repeated characters."""
    limits = [m[f"dup_chars_{n}"] <= m["word_chars"] * most for n, most in MAX_PHRASE_SHARE.items()]
    limits += [m["dup_line_chars"] <= m["word_chars"] * MAX_LINE_SHARE, m["n_symbols"] <= m["word_chars"] * MAX_SYMBOL_SHARE]
    verdict = ~too_short_or_repetitive(m)
    for limit in limits:
        verdict = verdict & limit
    return verdict


def measure_repetition(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures as a struct column ``repetition``, and ``acceptable``.

    Columns of these names in the input are replaced.
    """
    measured = docs.withColumn("repetition", repetition_measures(F.col(text)))
    return measured.withColumn("acceptable", acceptable(F.col("repetition")))
