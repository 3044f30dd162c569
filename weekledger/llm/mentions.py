"""Find mentions of lexicon terms in text and score them by context, such as direct use or quotes."""

from collections.abc import Collection, Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from weekledger.llm.batches import values
from weekledger.llm.lexicon import TermMatcher
from weekledger.llm.texts import sanitize_text

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
WINDOW_CHARACTERS = 120
WINDOW_WORDS = 4

# Multipliers applied to a term's weight, based on its context window.
QUOTED, REPORTED, ADDRESSED = 0.15, 0.4, 1.5

# English, German, French and Spanish cue words for reported speech and for direct address.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quoted word words term insult "
    "sagte schrieb nannte wort begriff beleidigung "
    "dit écrit traité mot terme insulte "
    "dijo escribió llamó palabra término insulto".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself du dich dir dein deine tu toi vous tú usted eres".split()
)

_WORD_REGEX = regex.compile(WORD_PATTERN)
_QUOTATION_REGEX = regex.compile(
    r"""(?<!\w)"\S[^"]*"|(?<!\w)'\S[^']*'(?!\w)|“.*?”|„.*?“|«.*?»|‘.*?’"""
)
_MAX_CACHED_WORDS = 200_000

_MENTION_ARROW_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "word": pa.string(),
        "distance": pa.int32(),
        "term": pa.string(),
        "context": pa.float64(),
    }
)
_MENTIONS_TYPE = (
    "array<struct<start: int, end: int, word: string, distance: int, term: string, "
    "context: double>>"
)


def context_score(text: str, start: int, end: int) -> float:
    """Return a mention's multiplier: 1 by default, less if quoted or reported, more if targeted."""
    window_start = max(start - WINDOW_CHARACTERS, 0)
    _, line_break, before = text[window_start:start].rpartition("\n")
    after = text[end : end + WINDOW_CHARACTERS].partition("\n")[0]
    quotations = _QUOTATION_REGEX.finditer(before + text[start:end] + after)
    is_reply_quote = before.startswith(">") and bool(line_break or window_start == 0)
    is_quoted = is_reply_quote or any(
        quote.start() < len(before) < quote.end() for quote in quotations
    )

    context_words = _WORD_REGEX.findall(before.lower())[-WINDOW_WORDS:]
    context_words += _WORD_REGEX.findall(after.lower())[:WINDOW_WORDS]
    is_reported = not REPORTING_WORDS.isdisjoint(context_words)
    if is_quoted or is_reported:
        return QUOTED**is_quoted * REPORTED**is_reported
    return 1.0 if ADDRESSING_WORDS.isdisjoint(context_words) else ADDRESSED


def find_mentions(
    text: Column | str, terms: Collection[str], allowlist: Collection[str]
) -> Column:
    """Return exact and fuzzy term matches with code point offsets, edit distance and context score.

    `allowlist` holds ordinary words that happen to be close to a term; they are never reported.
    """

    @F.arrow_udf(_MENTIONS_TYPE)
    def extract_mentions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(terms)
        negative_cache = set(allowlist)
        for texts in batches:
            mentions = []
            for text in values(texts):
                if len(negative_cache) > _MAX_CACHED_WORDS + len(allowlist):
                    negative_cache = set(allowlist)
                mentions.append(_find_mentions_in_text(text, matcher, negative_cache))
            yield pa.array(mentions, pa.list_(_MENTION_ARROW_TYPE))

    return extract_mentions(sanitize_text(text))


def _find_mentions_in_text(
    text: str, matcher: TermMatcher, negative_cache: set[str]
) -> list[tuple]:
    """Return the mentions in one text, adding unmatched words to `negative_cache` in place."""
    candidates = set(_WORD_REGEX.findall(text.lower())) - negative_cache
    matches = {word: match for word in candidates if (match := matcher.match(word))}
    negative_cache |= candidates.difference(matches)
    if not matches:
        return []
    return [
        (*token.span(), word, *matches[word], context_score(text, *token.span()))
        for token in _WORD_REGEX.finditer(text)
        if (word := token[0].lower()) in matches
    ]
