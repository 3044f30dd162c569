"""Text column expressions shared by several operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from weekledger.llm.words import iter_word_batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Python: replace null with an empty string and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def vectorized_word_count(text: Column | str) -> Column:
    """Compute `word_count` by splitting bytes in NumPy, which is cheaper for whole documents."""

    @F.arrow_udf("long")
    def count_words(column: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [np.diff(words.bounds) for words in iter_word_batches(column)]
            )
        )

    return count_words(to_utf8_bytes(text))


def size_or_word_count(size: Column | None) -> Column:
    """Return `size` if given, else the word count of `text`. Null and negative values become 0."""
    return F.greatest(word_count("text") if size is None else size, F.lit(0)).cast(
        "long"
    )


def digest(value: Column | str) -> Column:
    """Hash a string or bytes to 128 bits, which is cheap to shuffle and unlikely to collide."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))
