"""Order MinHash: text fingerprints that tell how close two texts are in edit distance.

A text's pairs of neighbouring words are numbered by occurrence, so that a repeated pair counts as often as it
stands there. A hash gives each of them a place on a circle. From each of ``DRAWS`` evenly spaced points on, the next
two are taken, put back into the order of the text and hashed together: the minimal elements under the hash
function that starts counting at that point. Two texts agree in a draw when they share those elements in the same
order, so moving parts around lowers their likeness, which plain MinHash does not see. One sort answers all draws.

Everything here is a column expression, without Python workers. Places are 64-bit integers, the upper 40 bits a hash
and the lower 24 the position in the text, so that arrays of plain numbers are sorted.

Defined results for odd input: null and blank texts have no words and share one signature, unlike any other; a single
word counts as a pair without a second; repeated rows get equal signatures; positions wrap after 8 million words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS = 64
BLANK = "[ \\t-\\r]+"
POSITION = (1 << 24) - 1


def _element(hashed: Column, position: Column) -> Column:
    """A place on the circle; no word's position is zero, which marks the points."""
    return hashed.bitwiseAND(~POSITION).bitwiseOR(position)


def with_signature(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """``rows`` with the signature of a text column as ``name``: array<int>, one hash for each draw."""
    step = (1 << 64) // DRAWS
    points = F.array(*[F.lit(i * step) for i in range(-DRAWS // 2, DRAWS // 2)]).cast("array<long>")
    words, circle, again, near, merged = (F.col(f"{name} {part}") for part in ("words", "circle", "again", "near", "merged"))
    group = lambda x: F.shiftright(x, 24)
    place = lambda x: x.bitwiseAND(POSITION)
    repeats = lambda array, x, i: group(x.bitwiseXOR(F.get(array, i - 1))) == 0

    # Each step is a column of its own, so that it is computed once however often the next one reads it.
    rows = rows.withColumn(f"{name} words", F.array_remove(F.split(F.coalesce(text_col, F.lit("")), BLANK), ""))
    rows = rows.withColumn(f"{name} circle", F.sort_array(F.transform(
        words, lambda w, i: _element(F.xxhash64(w, F.get(words, i + 1)), F.shiftleft(i.bitwiseAND(POSITION >> 1), 1).bitwiseOR(1)))))
    # Sorted, equal pairs are neighbours in text order. All but the first get a new place, which depends on their number.
    rows = rows.withColumn(f"{name} again", F.filter(circle, lambda x, i: repeats(circle, x, i)))
    starts = F.filter(F.transform(again, lambda x, i: F.when(~F.coalesce(repeats(again, x, i), F.lit(False)), i)),
                      lambda i: i.isNotNull())
    numbered = F.transform(F.array(starts), lambda own: F.flatten(F.transform(own, lambda start, k: F.transform(
        F.slice(again, start + 1, F.coalesce(F.get(own, k + 1), F.size(again)) - start),
        lambda x, nth: _element(F.xxhash64(group(x), nth), place(x))))))[0]
    rows = rows.withColumn(f"{name} circle", F.when(F.size(again) == 0, circle).otherwise(
        F.sort_array(F.concat(F.array_except(circle, again), numbered))))
    # Only the first two elements behind each point can be drawn.
    arc = lambda x: F.shiftright(x, 64 - (DRAWS - 1).bit_length())
    rows = rows.withColumn(f"{name} near", F.filter(circle, lambda x, i: ~arc(x).eqNullSafe(arc(F.get(circle, i - 2)))))
    rows = rows.withColumn(f"{name} merged", F.sort_array(F.concat(near, points)))
    rows = rows.withColumn(f"{name} near", F.concat(near, F.slice(near, 1, 2)))
    # Of the elements before the k-th point, k are points themselves.
    at = F.filter(F.transform(merged, lambda x, i: F.when(place(x) == 0, i)), lambda i: i.isNotNull())

    def draw(a: Column, b: Column) -> Column:
        hashed = F.when(place(a) > place(b), F.xxhash64(group(b), group(a))).otherwise(F.xxhash64(group(a), group(b)))
        return F.shiftright(hashed, 32).cast("int")

    rows = rows.withColumn(name, F.transform(at, lambda i, k: draw(F.get(near, i - k), F.get(near, i - k + 1))))
    return rows.drop(*(f"{name} {part}" for part in ("words", "circle", "again", "near", "merged")))


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal digits, eight for each draw."""
    digits = F.transform(signature, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(a: Column, b: Column) -> Column:
    """The share of draws in which two signatures agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / DRAWS
