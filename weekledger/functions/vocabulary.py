"""Normalisation of job statuses, agent types and event names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps trimmed, lower-case job statuses to their canonical values.
STATUS_SYNONYMS = {
    "create": "created",
    "creating": "created",
    "start": "started",
    "starting": "started",
    "stopping": "stopped",
}

# The agent type used for the review's lines-of-code metrics, and its known misspelling.
TRANSFORMATION = "transformation"
AGENT_TYPE_TYPOS = {"transfomration": TRANSFORMATION}

# Lower-case event names that mark the start and the completion of a job.
START_NAMES = ("job_started", "job start", "started")
COMPLETION_NAMES = ("job_finished", "job complete", "completed")

# Canonical terminal statuses, after which no further events are expected for a job.
COMPLETED = "completed"
FINAL_STATUSES = (COMPLETED, "failed", "stopped")


def fold(text: Column | str) -> Column:
    """Trim spaces and convert to lower case. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def is_padded(text: Column | str) -> Column:
    """Return whether the text has a leading or trailing space."""
    return F.startswith(text, F.lit(" ")) | F.endswith(text, F.lit(" "))


def look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in a small mapping, returning null if it is absent."""
    map_col = F.create_map(*[F.lit(text) for pair in mapping.items() for text in pair])
    return F.try_element_at(map_col, key)


def _normalise_spelling(text: Column | str, replacements: Mapping[str, str]) -> Column:
    normalised = fold(text)
    return F.coalesce(look_up(normalised, replacements), normalised)


def standard_status(status: Column | str) -> Column:
    """Trim and lower-case the status, then map synonyms to their canonical value."""
    return _normalise_spelling(status, STATUS_SYNONYMS)


def standard_agent_type(agent_type: Column | str) -> Column:
    """Trim and lower-case the agent type, then correct known typos."""
    return _normalise_spelling(agent_type, AGENT_TYPE_TYPOS)


def is_timeout(error: Column | str) -> Column:
    """Return whether the error message contains 'timeout' (case-insensitive)."""
    return F.lower(error).contains("timeout")
