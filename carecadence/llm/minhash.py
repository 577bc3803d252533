"""Document fingerprints by one-permutation MinHash, as plain column expressions.

Every run of five words is hashed once.  The top bits of the hash choose a bin, and a bin
keeps its smallest hash.  An empty bin borrows from another one: it tries bins in a fixed
pseudo-random order of its own until one is filled, so two texts borrow alike.  Of each bin
four bits are stored; :func:`likeness` corrects for bits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carecadence.llm.columns import let, words

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Bins that an empty bin tries before it ranks all filled ones.
TRIES = 12

_REST = 64 - BIN_BITS
_EMPTY = (1 << _REST) - 1


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words; a shorter text, even an empty one, is one run."""
    return let(
        words(text),
        lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)),
        ),
    )


def _bins(hashes: Column) -> Column:
    """The smallest hash of each bin, null where it is empty."""
    # A mark above all hashes of its bin gives each bin an entry; sorting puts the least first.
    marks = F.array(*(F.lit(_signed(b << _REST | _EMPTY)) for b in range(BINS)))
    first = lambda s: F.filter(
        s, lambda x, i: (i == 0) | (F.shiftright(x, _REST) != F.shiftright(F.get(s, i - 1), _REST))
    )
    least = let(F.sort_array(F.concat(hashes, marks)), first)
    return F.transform(least, lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, x))


def _densified(bins: Column) -> Column:
    """``bins`` with each empty one filled from another.

    A borrowed hash is mixed with the number of its new bin; else the stored bits of a short
    text, all borrowed from one hash, would agree by chance all at once.
    """

    def tried(i: Column, n: int) -> Column:
        return F.get(bins, F.pmod(F.xxhash64(i, F.lit(n)), F.lit(BINS)).cast("int"))

    def ranked(i: Column) -> Column:
        rank = lambda x, j: F.when(x.isNotNull(), F.struct(F.xxhash64(i, j).alias("rank"), x.alias("hash")))
        return F.array_min(F.transform(bins, rank))["hash"]

    return F.transform(
        bins, lambda x, i: F.coalesce(x, F.xxhash64(F.coalesce(*(tried(i, n) for n in range(TRIES)), ranked(i)), i))
    )


def fingerprint(text: Column) -> Column:
    """256 hexadecimal digits, four bits of each bin.

    Equal texts have equal fingerprints.  Null, empty and blank texts share one.
    """
    digit = lambda x: F.hex(x.bitwiseAND(F.lit(15)))
    return F.lower(F.array_join(F.transform(let(_bins(shingle_hashes(text)), _densified), digit), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common runs of five words, from two fingerprints; 0 to 1."""
    same = F.size(
        F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(one, i, F.lit(1)) == F.substr(other, i, F.lit(1)))
    )
    by_chance = 1 / 16
    return F.greatest(F.lit(0.0), (same / BINS - by_chance) / (1 - by_chance))
