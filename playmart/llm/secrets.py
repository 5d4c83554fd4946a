"""Scan for secrets and distinguish live credentials from examples by owner count.

Regex rules extract candidates, then distinct repositories and owners are counted per value hash
across the corpus. A value shared by many owners is treated as a copied example, while one with
few owners is likely live. The scan uses only built-in SQL functions, and values leave it only as
hashes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import balanced_join
from playmart.sources.scratch import materialize

EXAMPLE_OWNER_THRESHOLD = 3


class _Rule(NamedTuple):
    pattern: str
    value_group: int = 0
    min_value_length: int = 0


# Detection rules by kind. Their order breaks ties between spans with the same start.
_RULES = {
    "assign": _Rule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"""([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_length=6,
    ),
    "access": _Rule(r"AKIA[A-Z0-9]{16,}"),
    "hex": _Rule(r"[0-9a-f]{24,}"),
    "opaque": _Rule(r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{20,}+"),
}
KINDS = tuple(_RULES)

# These kinds are reported regardless of owner count. Opaque strings must pass additional checks.
BASE_KINDS = ("assign", "access", "hex")

# Minimum number of letter-to-digit transitions for a string to be considered random.
_MIN_CHAR_CLASS_TRANSITIONS = 3


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
) -> DataFrame:
    """Scan the full ``text`` of each input row and return its ``doc_id`` and ``findings``.

    Each finding has a ``kind``, the match's ``start`` and ``end``, the secret's ``value_start``
    (zero-based code point offsets, end exclusive), the ``n_repositories`` and ``n_owners`` sharing
    the value, and ``live``, which is true when ``n_owners < example_owner_threshold``. Findings
    are sorted by start, then by ``KINDS`` order. Matches of one kind are leftmost and disjoint.

    ``BASE_KINDS`` findings are always reported. A random-looking ``opaque`` string is reported
    only if it is live and overlaps none of them.

    Null or empty text yields no findings. Null counts as a single owner or repository, and
    duplicate rows do not increase the counts. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(owner, repository).alias("repository"),
        F.array(*(_extract_matches(text, rule) for rule in _RULES.values())).alias(
            "matches"
        ),
    )
    scanned_df = materialize(scanned_df, "secrets")
    candidates_df = materialize(_extract_candidates(scanned_df), "secrets")

    secret_repos_df = candidates_df.select("secret", "owner", "repository").distinct()
    repo_counts_df = secret_repos_df.groupBy("secret", "owner").count()
    ownership_df = repo_counts_df.groupBy("secret").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    enriched_df = balanced_join(
        candidates_df, ownership_df, "secret", spread_by=["row"]
    )
    findings_df = _aggregate_findings(
        enriched_df.withColumn("live", F.col("n_owners") < example_owner_threshold)
    )
    return (
        scanned_df.select("row", "doc_id")
        .join(findings_df, "row", "left")
        .select("doc_id", F.coalesce("findings", F.array()).alias("findings"))
    )


def format_spans(findings: Column) -> Column:
    """Format findings as comma-separated ``kind:start:end`` spans."""
    spans = F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end))
    return F.array_join(spans, ",")


def _extract_matches(text: Column, rule: _Rule) -> Column:
    """Extract each match's lengths, filter flags, value hash and ``gap`` from the previous one."""
    pattern = F.lit(rule.pattern)

    def build_match_struct(pair: Column) -> Column:
        value = F.regexp_extract(pair.match, rule.pattern, rule.value_group)
        return F.struct(
            F.length(pair.gap).alias("gap"),
            F.length(pair.match).alias("length"),
            F.length(value).alias("value_length"),
            (F.length(value) >= rule.min_value_length).alias("passes"),
            (
                F.regexp_count(value, F.lit("[A-Za-z][0-9]"))
                >= _MIN_CHAR_CLASS_TRANSITIONS
            ).alias("is_random"),
            F.unhex(F.sha2(value, 256)).alias("secret"),
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        pairs = F.arrays_zip(matches.alias("match"), gaps.alias("gap"))
        return F.when(F.size(matches) > 0, F.transform(pairs, build_match_struct))

    # Bind the matches to a lambda variable so that text with no matches is scanned only once.
    return F.transform(
        F.array(F.regexp_extract_all(text, pattern, 0)), annotate_matches
    )[0]


def _extract_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return one row per valid match, with offsets from a running sum of gap and match lengths."""
    id_columns = ("row", "owner", "repository")
    matches_df = (
        scanned_df.select(*id_columns, F.posexplode("matches").alias("rule", "found"))
        .select(*id_columns, "rule", F.posexplode("found").alias("number", "match"))
        .select(*id_columns, "rule", "number", "match.*")
    )
    running_window = Window.partitionBy("row", "rule").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(running_window)
    return (
        matches_df.withColumns({"end": end, "kind": F.get(F.lit(list(KINDS)), "rule")})
        .filter(
            F.col("passes") & (F.col("kind").isin(*BASE_KINDS) | F.col("is_random"))
        )
        .select(
            *id_columns,
            "secret",
            "rule",
            "kind",
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            (F.col("end") - F.col("value_length")).alias("value_start"),
        )
    )


def _aggregate_findings(candidates_df: DataFrame) -> DataFrame:
    """Collect the reportable candidates into a sorted array per ``row``."""
    is_base = F.col("kind").isin(*BASE_KINDS)
    row_window = Window.partitionBy("row")
    prev_end = F.max(F.when(is_base, F.col("end"))).over(row_window.orderBy("start"))
    next_start = F.min(F.when(is_base, F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    finding = F.struct(
        "kind", "start", "end", "value_start", "n_repositories", "n_owners", "live"
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rule", finding.alias("finding")))
    )
    return (
        candidates_df.withColumn("overlaps", overlaps)
        .filter(is_base | (F.col("live") & ~F.col("overlaps")))
        .groupBy("row")
        .agg(sorted_findings["finding"].alias("findings"))
    )
