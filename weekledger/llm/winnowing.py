"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of `gram` code points is hashed, and the minimum of each sliding window of `window`
hashes is selected (the rightmost on ties). Two texts with a common substring of `gram + window - 1`
code points therefore share a hash, whose positions locate the match. The expected density of
selected hashes is 2 / (`window` + 1).

Fingerprinting takes a single pass over the texts, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekledger.llm.batches import to_list_array, values
from weekledger.llm.hashing import MAX_WINDOW, Minima, window_minima
from weekledger.llm.texts import sanitize_text

# Matches under 24 code points are ignored as noise; matches of 50 or more are always detected.
GRAM_SIZE = 24
WINDOW_SIZE = 27


def fingerprint(
    text: Column | str, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return a text's selected `hashes` and their `positions` as zero-based code point offsets.

    A text shorter than one window keeps its minimum hash, and a text shorter than one k-gram is
    hashed in full. Null and empty texts have no hashes.
    """
    if gram < 1 or not 1 <= window <= MAX_WINDOW:
        raise ValueError(
            f"gram must be positive, and window between 1 and {MAX_WINDOW}"
        )

    @F.arrow_udf("hashes array<long>, positions array<int>")
    def winnow_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [_winnow(text, gram, window) for text in values(texts)]
        hashes = to_list_array([minima.hashes for minima in fingerprints], np.int64)
        positions = to_list_array(
            [minima.positions for minima in fingerprints], np.int32
        )
        return pa.StructArray.from_arrays([hashes, positions], ["hashes", "positions"])

    return winnow_udf(sanitize_text(text))


def build_fingerprint_index(
    docs: DataFrame, gram: int = GRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Build a passage lookup index with one (`doc_id`, `hash`, `position`) row per selected k-gram.

    Rows are processed independently, even with null or duplicate ids. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", gram, window).alias("chosen")
    )
    entries = F.inline(F.arrays_zip("chosen.hashes", "chosen.positions"))
    return fingerprints.select("doc_id", entries.alias("hash", "position"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    union_size = F.size(F.array_union(left["hashes"], right["hashes"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def _winnow(text: str, gram: int, window: int) -> Minima:
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    length = max(len(text), 1)
    gram = min(gram, length)
    return window_minima(code_points, gram, min(window, length - gram + 1))
