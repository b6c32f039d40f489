"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A sketch holds every hash below a threshold, so its size follows the text's.
Sketches of texts of any lengths can be compared and merged: which hashes are
kept doesn't depend on what else a text holds.  All of it is column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
#: A hash is kept if so many of its leading bits are 0, one in four here.
ZERO_BITS = 2


def sketch(text: Column | str, shingle_words: int = SHINGLE_WORDS, zero_bits: int = ZERO_BITS) -> Column:
    """The sorted hashes kept of a whole text's word shingles.

    Words are runs without ASCII white space; a text with fewer than a shingle
    is one shingle.  If no hash is below the threshold the least is kept, so
    only NULL texts and texts without words have an empty sketch.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def kept(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle_words)]))
        return bounded(hashes)

    def bounded(hashes: Column) -> Column:
        return once(hashes, lambda h: once(F.filter(h, lambda x: F.shiftrightunsigned(x, 64 - zero_bits) == 0), lambda low: F.when(
            F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(h)))))

    return once(words, lambda w: F.when(F.size(w) > 0, kept(w)).otherwise(F.array().cast("array<long>")))


def once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(left: Column | str, right: Column | str) -> Column:
    """The sketch of two texts together, but for shingles across their border."""
    return F.array_sort(F.array_union(left, right))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimated share of common shingles among those of either text; 1 for two empty texts."""
    common = F.size(F.array_intersect(left, right))
    return F.coalesce(common / F.nullif(F.size(left) + F.size(right) - common, F.lit(0)), F.lit(1.0))


def containment(part: Column | str, whole: Column | str, zero_bits: int = ZERO_BITS) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 for an empty text.

    Only hashes below the threshold are compared, as a longer text keeps no others.  NULL
    if the first text has none, which is likely for very short ones.
    """
    low = F.filter(part, lambda h: F.shiftrightunsigned(h, 64 - zero_bits) == 0)
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.try_divide(F.size(F.array_intersect(low, whole)), F.size(low)))


def as_text(kept: Column | str) -> Column:
    """A sketch as a string of 16 hex digits for each hash."""
    return F.array_join(F.transform(kept, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")
