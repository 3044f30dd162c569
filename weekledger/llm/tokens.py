"""Exact token counts for byte-level BPE tokenizers, with a fast path for whole tokens.

A tokenizer splits a text into pre-tokens and applies BPE merges to each. Most pre-tokens are in
the vocabulary, but that doesn't guarantee that the merges produce a single token. Every vocabulary
entry is therefore encoded once up front, and those that yield one token are *whole tokens*. In the
corpus these are counted by a set lookup, and BPE runs only on the remaining distinct pre-tokens.

Counting takes a single pass over the texts, with no shuffle.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weekledger.llm.batches import run_start_mask, values
from weekledger.llm.texts import sanitize_text

_BATCH_CHARACTERS = 2**20
_PRE_TOKEN_CACHE_SIZE = 200_000
_MAX_CACHED_PRE_TOKEN_BYTES = 64

# Character classes that determine pre-token boundaries. `_END` is the end-of-text sentinel.
_LETTER, _NUMBER, _SYMBOL, _SPACE, _END = range(5)
_CONTRACTION_PATTERN = re.compile(r"'(?:s|t|re|ve|m|ll|d)")


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer and its precomputed lookup tables."""

    definition: str
    whole_tokens: list[bytes]
    special_tokens: list[str]
    classes: np.ndarray
    """Character classes, indexed by code point."""


@lru_cache(maxsize=4)
def prove_vocabulary(path: str) -> Vocabulary:
    """Load a `tokenizers` file and find the vocabulary entries that encode to a single token."""
    tokenizer = Tokenizer.from_file(path)
    definition = tokenizer.to_str()
    config = json.loads(definition)
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    byte_decoder = {ord(char): byte for byte, char in _bytes_to_unicode().items()}
    whole_tokens = [
        token.translate(byte_decoder).encode("latin-1")
        for token in config["model"]["vocab"]
        if len(tokenizer.model.tokenize(token)) == 1
    ]
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return Vocabulary(
        definition, whole_tokens, special_tokens, _classify_code_points(tokenizer)
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `n_tokens`, the number of tokens in each `text`.

    No special tokens are added, and a special token that appears in the text counts as one token.
    Null and empty texts have zero tokens. Each row is counted independently.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(Vocabulary(**broadcast_vocab.value))
        for texts in batches:
            yield pa.array(counter.count(values(texts)), pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf(sanitize_text("text")))


class TokenCounter:
    """Per-task token counter with a bounded cache of token counts by pre-token."""

    def __init__(self, vocabulary: Vocabulary):
        self._classes = vocabulary.classes
        self._whole = pa.array(vocabulary.whole_tokens, pa.large_binary())
        self._model = Tokenizer.from_str(vocabulary.definition).model
        self._letters = _bytes_to_unicode()
        longest_first = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._merged: dict[bytes, int] = {}

    def count(self, texts: Iterable[str]) -> list[int]:
        """Return the number of tokens in each text."""
        counts, batch, batch_chars = [], [], 0
        for text in texts:
            if batch_chars > _BATCH_CHARACTERS:
                counts += self._count_together(batch)
                batch, batch_chars = [], 0
            batch.append(text)
            batch_chars += len(text)
        return counts + self._count_together(batch) if batch else counts

    def _count_together(self, texts: list[str]) -> list[int]:
        """Count tokens for a batch, representing each special token by a one-token sentinel."""
        parts_by_text = [self._special.split(text) for text in texts]
        pre_tokens, sentinels = self._split(
            [part for parts in parts_by_text for part in parts]
        )
        needs_bpe = pc.invert(pc.is_in(pre_tokens, self._whole))
        misses = pre_tokens.filter(needs_bpe).dictionary_encode()
        get_cached = self._merged.get
        bpe_counts = np.array(
            [
                get_cached(raw) or self._merge(raw)
                for raw in misses.dictionary.to_pylist()
            ]
        )
        counts = np.ones(len(pre_tokens), np.int64)
        counts[needs_bpe.to_numpy(zero_copy_only=False)] = bpe_counts[
            misses.indices.to_numpy()
        ]
        text_ends = sentinels[np.cumsum([len(parts) for parts in parts_by_text]) - 1]
        return (np.diff(counts.cumsum()[text_ends], prepend=0) - 1).tolist()

    def _split(self, parts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all parts and the index of the sentinel that ends each part."""
        text = "\0".join([*parts, ""])
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classes.take(code_points)
        sentinels = np.cumsum([len(part) + 1 for part in parts]) - 1
        classes[sentinels] = _END
        is_start = run_start_mask(classes) | (classes == _END)
        # Split off the last whitespace character before other text; a space attaches to that text.
        (last_spaces,) = np.nonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
        is_start[last_spaces] = True
        is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")
        for match in _CONTRACTION_PATTERN.finditer(text):
            if is_start[match.start()]:
                is_start[match.start() + 1], is_start[match.end()] = False, True

        data = text.encode()
        (byte_offsets,) = np.nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        (starts,) = is_start.nonzero()
        offsets = np.append(byte_offsets[starts], len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        return pre_tokens, np.searchsorted(starts, sentinels)

    def _merge(self, pre_token: bytes) -> int:
        count = len(
            self._model.tokenize(pre_token.decode("latin-1").translate(self._letters))
        )
        if len(self._merged) >= _PRE_TOKEN_CACHE_SIZE:
            self._merged.clear()
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_BYTES:
            self._merged[pre_token] = count
        return count


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        == (True, False)
        and not any(model[name] for name in model_options)
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
        and set(_bytes_to_unicode().values()) <= model["vocab"].keys()
    )


def _bytes_to_unicode() -> dict[int, str]:
    """Map bytes to vocabulary characters: printable ones unchanged, the rest from U+0100 up."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        byte: chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    }


def _classify_code_points(tokenizer: Tokenizer) -> np.ndarray:
    """Classify code points by probing the tokenizer, as classes depend on its Unicode version."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    code_points = np.r_[0:0x20, 0x21:0xD800, 0xE000:0x110000]
    text = code_points.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.full(0x110000, _SPACE, np.uint8)
    for offset in range(0, len(text), 2**14):
        for _, (start, end) in pre_tokenize(text[offset : offset + 2**14]):
            for char_class, probe in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
                if len(pre_tokenize(probe + text[offset + start])) == 1:
                    classes[code_points[offset + start : offset + end]] = char_class
    return classes
