"""Detect and redact secrets, including multipart credentials, without Python UDFs.

A credential can consist of an identifier, a secret and an endpoint. *Strong* matches are always
reported. *Weak* matches, such as a short password, an opaque string, a username or a URL, are
inconclusive on their own. They are reported only if a complementary match appears in the same
scope, which is a paragraph or a `[section]`. Secrets complement identifiers and endpoints, and
vice versa.

Only documents that match a secret or access key pattern go through the joins, and linking uses
only match offsets. All other documents pass through without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekledger.llm.staging import stage
from weekledger.llm.texts import null_to_empty

_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGNMENT_PATTERN = rf"(?i:(password|passwd|secret|token|api_?key)){_ASSIGNMENT_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_strong: boolean>>"


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a credential part or scope break. Matches are leftmost, non-overlapping."""

    kind: str
    role: str
    pattern: str
    is_strong: Callable[[Column], Column] = lambda match: F.lit(False)


def _has_long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8


# Detection rules. Their order breaks ties between spans with the same start offset.
SECRET_PATTERNS = (
    SecretPattern("assign", "secret", _ASSIGNMENT_PATTERN, _has_long_value),
    SecretPattern("access", "identifier", r"AKIA[A-Z0-9]{12,}", F.isnotnull),
    SecretPattern("hex", "secret", r"(?<![0-9a-f])[0-9a-f]{32,}", F.isnotnull),
    SecretPattern(
        "opaque",
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{20})(?=[\w+/-]*?[A-Z])(?=[\w+/-]*?[a-z])(?=[\w+/-]*?\d)"
        r"[\w+/-]++={0,2}",
    ),
    SecretPattern(
        "login",
        "identifier",
        rf"(?i:user(?:_?name)?|login|(?:client|account|app|key)_?s?id){_ASSIGNMENT_OPERATOR_PATTERN}[\w.@-]+",
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        r"""(?<![a-z])[a-z][a-z0-9+]{1,15}://[^\s"'<>]+"""
        rf"|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_OPERATOR_PATTERN}[\w-]+\.[\w.:-]+",
    ),
    SecretPattern("break", "break", r"\n[ \t\r]*\n|\n(?=\[[\w .-]{1,80}\][ \t\r]*\n)"),
)


def scan_secrets(
    docs: DataFrame, reach: int | None = None, mask: str = "[REDACTED]"
) -> DataFrame:
    """Add the `secrets` found in `text`, and a `redacted` copy that replaces them with `mask`.

    Each secret has a `kind`, `is_strong`, and zero-based code point offsets `start` and `end`
    (exclusive). Secrets are sorted by start, then by `SECRET_PATTERNS` order. Non-overlapping
    complementary matches in a scope are linked at any distance, unless `reach` sets a maximum gap
    in code points. Overlapping secrets are replaced by a single mask.

    Null or empty text has no secrets and is returned unchanged. Each row is scanned independently,
    regardless of its other columns. Existing `secrets` and `redacted` columns are replaced.
    """
    if reach is not None and reach < 1:
        raise ValueError("reach must be positive")
    docs = docs.drop("secrets", "redacted")
    prefilters = [
        rule.pattern
        for rule in SECRET_PATTERNS
        if rule.role == "secret" or rule.kind == "access"
    ]
    is_candidate = null_to_empty("text").rlike("|".join(prefilters))

    row_with_id = F.struct("*").alias("row"), F.monotonically_increasing_id().alias(
        "doc"
    )
    candidates = stage(docs.where(is_candidate).select(*row_with_id))
    matches = stage(_explode_matches(candidates.select("doc", "row.text")))
    flagged = (
        _flag_linked_in_scope(matches)
        if reach is None
        else _flag_linked_within_distance(matches, reach)
    )
    findings = flagged.where("is_strong OR is_linked")

    no_secrets = F.array().cast(_SPANS_TYPE)
    scanned = candidates.join(
        _aggregate_secrets_by_document(findings), "doc", "left"
    ).select(
        "row",
        F.coalesce("secrets", no_secrets).alias("secrets"),
        F.coalesce(_apply_mask(F.col("row.text"), mask), "row.text").alias("redacted"),
    )
    clean = docs.where(~is_candidate).withColumns(
        {"secrets": no_secrets, "redacted": F.col("text")}
    )
    return scanned.select("row.*", "secrets", "redacted").union(clean)


def redact_secrets(
    docs: DataFrame, reach: int | None = None, mask: str = "[REDACTED]"
) -> DataFrame:
    """Redact the `text` column with `scan_secrets`, preserving all rows and other columns."""
    passthrough = F.struct("*").withField("text", F.lit("")).alias("others")
    scanned = scan_secrets(docs.select("text", passthrough), reach, mask)
    row = F.col("others").withField("text", F.col("redacted"))
    return scanned.select(row.alias("row")).select("row.*")


def _extract_matches(rule_index: int, rule: SecretPattern) -> Column:
    """Return one struct per match, with its length and the gap since the previous match."""

    def build_match_struct(gap: Column, match: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("order"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            rule.is_strong(match).alias("is_strong"),
        )

    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0)
    return F.zip_with(F.split("text", rule.pattern), matches, build_match_struct)


def _explode_matches(docs: DataFrame) -> DataFrame:
    """Return one row per match with its scope and its offsets, computed from cumulative lengths."""
    matches = F.concat(
        *[_extract_matches(index, rule) for index, rule in enumerate(SECRET_PATTERNS)]
    )
    rule_window = Window.partitionBy("doc", "order").orderBy("number")
    doc_window = Window.partitionBy("doc").orderBy("start")
    return (
        docs.select("doc", F.posexplode(matches).alias("number", "match"))
        .select("doc", "number", "match.*")
        .where(F.col("length").isNotNull())
        .repartition("doc")
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(rule_window).cast("int")
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn(
            "role", F.lit([rule.role for rule in SECRET_PATTERNS])[F.col("order")]
        )
        .withColumn("scope", F.count_if(F.col("role") == "break").over(doc_window))
        .where(F.col("role") != "break")
        .withColumn("is_secret", F.col("role") == "secret")
        .select("doc", "scope", "order", "start", "end", "is_strong", "is_secret")
    )


def _flag_linked_in_scope(matches: DataFrame) -> DataFrame:
    """Add `is_linked`: whether the same scope contains a non-overlapping complementary match.

    Only the minimum end and maximum start of those matches are needed, which avoids a self-join.
    """
    scope_window = Window.partitionBy("doc", "scope")

    def has_complement(is_complement: Column) -> Column:
        min_end = F.min(F.when(is_complement, F.col("end"))).over(scope_window)
        max_start = F.max(F.when(is_complement, F.col("start"))).over(scope_window)
        return (min_end <= F.col("start")) | (max_start >= F.col("end"))

    is_secret = F.col("is_secret")
    is_linked = F.when(is_secret, has_complement(~is_secret)).otherwise(
        has_complement(is_secret)
    )
    return matches.withColumn("is_linked", is_linked)


def _flag_linked_within_distance(matches: DataFrame, reach: int) -> DataFrame:
    """Set `is_linked` on weak matches that have a complementary match within `reach` code points.

    Uses a binned range join. Matches per bin are bounded, so cost stays linear in large scopes.
    """
    start, end = F.col("start"), F.col("end")

    def explode_bins(df: DataFrame, *positions: Column) -> DataFrame:
        bins = F.array_distinct(
            F.array(*[F.floor(position / reach) for position in positions])
        )
        return df.withColumn("bin", F.explode(bins))

    weak = explode_bins(
        matches.where(~F.col("is_strong")), start - reach, start, end, end + reach
    )
    others = explode_bins(matches, start, end)
    others = others.toDF(*[f"other_{name}" for name in others.columns])
    distance = F.greatest(F.col("other_start") - end, start - F.col("other_end"))
    conditions = [
        F.col(name) == F.col(f"other_{name}") for name in ("doc", "scope", "bin")
    ]
    conditions += [
        F.col("is_secret") != F.col("other_is_secret"),
        distance.between(0, reach),
    ]
    join_keys = ["doc", "order", "start"]
    linked = weak.join(others, conditions, "left_semi").select(join_keys).distinct()
    return matches.join(linked.withColumn("is_linked", F.lit(True)), join_keys, "left")


def _aggregate_secrets_by_document(findings: DataFrame) -> DataFrame:
    """Collect each document's sorted `secrets`, the ranges `before` each mask, and `last_end`."""
    doc_window = Window.partitionBy("doc").orderBy("start", "order")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    kinds = F.lit([rule.kind for rule in SECRET_PATTERNS])
    spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "order", "end", "is_strong"))),
        lambda span: F.struct(
            kinds[span["order"]], span["start"], span["end"], span["is_strong"]
        ),
    )
    unmasked_range = F.when(
        F.col("covered") <= F.col("start"), F.struct("covered", "start")
    )
    return (
        findings.withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy("doc")
        .agg(
            spans.cast(_SPANS_TYPE).alias("secrets"),
            F.sort_array(F.collect_list(unmasked_range)).alias("before"),
            F.max("end").alias("last_end"),
        )
    )


def _apply_mask(text: Column, mask: str) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text, start + 1, end - start)

    unmasked = F.transform(
        "before", lambda span: slice_text(span["covered"], span["start"])
    )
    return F.array_join(
        F.array_append(unmasked, slice_text(F.col("last_end"), F.length(text))), mask
    )
