"""Detect credentials in a corpus and distinguish live secrets from examples using ownership statistics.

A tutorial key appears under many unrelated owners, while a real key belongs to one owner, however many of that owner's
repositories contain it. Each candidate is therefore hashed, and distinct repositories and owners are counted per hash
across the whole corpus. Texts are read once and never shuffled, and no secret is stored or returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.frames import join_salted, with_salt, collect_salts, stage
from ordersight.llm.secret_patterns import DETECTORS, Detector, find_candidates

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class OwnershipRule:
    """A value is an example if it has at least ``min_owners`` owners, none above ``max_share`` of its repositories."""

    min_owners: int = 3
    max_share: float = 0.75

    def verdict(self) -> Column:
        """Classify a candidate from its :func:`ownership_stats` and ``looks_live`` flag."""
        is_widespread = (F.col("n_owners") >= self.min_owners) & (
            F.col("top_owner_share") <= self.max_share
        )
        return (
            F.when(is_widespread, EXAMPLE)
            .when(F.col("looks_live"), LIVE)
            .otherwise(PLACEHOLDER)
        )


def ownership_stats(occurrences: DataFrame) -> DataFrame:
    """Return distinct owner and repository counts per ``digest``, with the top owner's share of the repositories."""
    per_owner = (
        occurrences.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner.groupBy("digest").agg(
        F.count("*").alias("n_owners"),
        F.sum("count").alias("n_repositories"),
        (F.max("count") / F.sum("count")).alias("top_owner_share"),
    )


def scan_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repository_col: str = "doc_id",
    *,
    detectors: Sequence[Detector] = DETECTORS,
    rule: OwnershipRule = OwnershipRule(),
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start, then ``detectors`` order.

    A finding has the ``kind``, ``start`` and ``end`` of the match, ``value_start`` and ``value_end`` of the secret in
    it (code points, ends exclusive), ``n_owners``, ``n_repositories`` and a ``verdict``: live, example or placeholder.
    Matches from base detectors are always reported. Other matches are reported only when the verdict is live.

    By default, each document is treated as a repository owned by its source. Null counts as a single owner in
    ``owner_col``, and as a single repository per owner in ``repository_col``. Null or empty texts have no findings,
    and long texts are scanned in full. Duplicate rows are all returned but count once toward ownership. Other columns
    are ignored, and empty input produces an empty result.
    """
    scanned = stage(
        docs.select(
            "doc_id",
            F.col(owner_col).alias("owner"),
            F.col(repository_col).alias("repository"),
            find_candidates("text", detectors).alias("candidates"),
        ).withColumn("row", F.monotonically_increasing_id())
    )
    occurrences = with_salt(
        scanned.select("row", "doc_id", "owner", "repository", F.inline("candidates")),
        ["row"],
    )
    digest_stats = ownership_stats(occurrences).join(
        occurrences.groupBy("digest").agg(collect_salts()), "digest"
    )
    labeled = join_salted(occurrences, digest_stats, ["digest"]).withColumn(
        "verdict", rule.verdict()
    )

    kind = F.get(F.lit([detector.kind for detector in detectors]), "detector").alias(
        "kind"
    )
    is_base = F.get(F.lit([detector.is_base for detector in detectors]), "detector")
    finding = F.struct(
        kind,
        "start",
        "end",
        "value_start",
        "value_end",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    reported = F.when(
        is_base | (F.col("verdict") == LIVE),
        F.struct("start", "detector", finding.alias("finding")),
    )
    matched = labeled.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(reported))["finding"].alias("findings")
    )
    unmatched = scanned.where(F.size("candidates") == 0).select(
        "doc_id", F.array().alias("findings")
    )
    return matched.drop("row").union(unmatched)


def format_spans(findings: Column | str) -> Column:
    """Format findings as comma-separated ``kind:start:end`` spans."""
    spans = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return F.array_join(spans, ",")
