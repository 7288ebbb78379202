"""Filter URLs by explicit rules, falling back to host reputation when no rule matches.

Trust propagates from trusted hosts along outgoing links (personalised PageRank; Gyöngyi et al., 2004).
Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan and Raj, 2006).
Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    every,
    explode,
    greatest,
    isnotnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    when,
)

from starmart.llm.words import ascii_lower
from starmart.operators.joins import lookup_join, pinned
from starmart.workspace import (
    CHECKPOINT_INTERVAL,
    LoopState,
    leaves_one_table,
    materialize,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for every ``(page_id, url)`` row, without a shuffle.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. Both are
    empty if the URL is null or has no ``://``. The longest matching rule wins; ties go to the longer host,
    then to block rules. If no rule matches, rule and verdict are null. Rules are inlined in the query
    plan, so they suit small curated lists; pass large host lists as seeds instead.
    """
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    parsed = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    rule_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    best_match = coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed.withColumn("fitting", best_match).select(
        "page_id", "host", "path", "fitting.*"
    )


def host_links(pages: DataFrame, subdomain_weight: float = 0.25) -> DataFrame:
    """Build the host graph as ``(source, target, weight)`` edges from ``pages (url, html)``.

    All links from one host to another are deduplicated into a single edge of weight 1. Each host is also
    chained to its parent domains, excluding the TLD, by bidirectional edges of ``subdomain_weight``, so a
    subdomain farm shares a reputation even without links. Set it to 0 to omit those edges.
    """
    source = ascii_lower(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)).alias(
        "source"
    )
    source_pages = pages.select(source, "html").filter("source != ''")
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    links = source_pages.select("source", explode(targets).alias("target"))
    links = links.select(
        "source", ascii_lower(col("target")).alias("target"), lit(1.0).alias("weight")
    )
    if subdomain_weight:
        depth = size(split("source", r"\."))
        # A DNS name has at most 127 labels, and an IP address has no parent domain.
        subdomains = (
            source_pages.select("source")
            .distinct()
            .filter(depth.between(3, 127) & ~col("source").rlike(r"^[\d.:]+$"))
        )
        hierarchy = subdomains.select(
            "source", explode(sequence(lit(3), depth)).alias("depth")
        ).selectExpr(
            "substring_index(source, '.', -depth) AS child",
            "substring_index(source, '.', 1 - depth) AS parent",
        )
        subdomain_edges = hierarchy.selectExpr("stack(2, child, parent, parent, child)")
        links = links.union(
            subdomain_edges.withColumn("weight", lit(float(subdomain_weight)))
        )
    return (
        links.filter("source != target")
        .groupBy("source", "target")
        .agg(F.max("weight").alias("weight"))
    )


@leaves_one_table
def host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``(host, trust, distrust)`` for the hosts reached by random walks from ``seeds (host, verdict)``.

    Every seed has a base score of 1, so scores do not shrink as the graph grows. A host propagates the
    fraction ``damping`` of its score, split by edge weight; if its weights sum to less than 1, it
    propagates proportionally less. A blocked seed neither receives nor propagates trust.

    Iteration stops when each walk's total is within the relative ``tolerance`` of its limit. Seeds
    without a host or verdict are ignored, and the result is empty if there are no seeds.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the damping lies from 0 to below 1, and the tolerance above 0"
        )
    valid_seeds = seeds.filter(isnotnull("host") & col("verdict").isin(ALLOW, BLOCK))
    valid_seeds = materialize(
        valid_seeds.groupBy("host").agg(
            every(col("verdict") == ALLOW).alias("is_trust")
        ),
        "seeds",
    )
    links = materialize(links, "host-links")
    # Run both walks on a single graph, with nodes keyed by (is_trust, host).
    forward = links.select(_node(True, "source"), _node(True, "target"), "weight")
    backward = links.select(_node(False, "target"), _node(False, "source"), "weight")
    edges = forward.union(backward).toDF("source", "target", "weight")
    out_weights = edges.groupBy("source").agg(
        greatest(F.sum("weight"), lit(1.0)).alias("outflow")
    )
    blocked_targets = valid_seeds.filter(~col("is_trust")).select(
        _node(True, "host").alias("target")
    )
    edges = lookup_join(edges, out_weights, "source").join(
        blocked_targets, "target", "anti"
    )
    edges = materialize(
        edges.withColumn("weight", damping * col("weight") / col("outflow")),
        "walk-edges",
    )
    base_scores = valid_seeds.select(
        struct("is_trust", "host").alias("source"), lit(1.0).alias("score")
    )

    with pinned(edges.drop("outflow"), "source") as join_edges:

        def propagate(scores: DataFrame) -> DataFrame:
            contributions = join_edges(scores).select(
                "target", col("score") * col("weight")
            )
            return (
                base_scores.union(contributions)
                .groupBy("source")
                .agg(F.sum("score").alias("score"))
            )

        scores = _propagate_until_converged(
            base_scores, propagate, damping, tolerance
        ).select("source.*", "score")
    trust, distrust = _sums_by_walk(col("is_trust"))
    return scores.groupBy("host").agg(
        F.round(trust, 9).alias("trust"), F.round(distrust, 9).alias("distrust")
    )


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule],
    reputation: DataFrame,
    threshold: float = 0.25,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, trust, distrust)`` for every ``(page_id, url)`` row.

    A matching rule takes precedence (see ``apply_rules``). Otherwise a page is blocked if its host's
    distrust is at least ``threshold`` and exceeds its trust; unknown and empty hosts are allowed. Duplicate
    rows are classified independently, other columns are ignored, and empty input returns no rows.
    """
    scored = (
        apply_rules(pages, rules)
        .join(reputation, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    is_distrusted = (col("distrust") >= threshold) & (col("distrust") > col("trust"))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def _propagate_until_converged(
    scores: DataFrame,
    propagate: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Propagate scores until both walks converge to within ``tolerance``.

    Scores never decrease, and each iteration adds at most ``damping`` times the previous increment. The
    change in a walk's total therefore bounds the remaining error, which avoids joining successive states.
    """
    state, decay, prev_totals = (
        LoopState(scores.sparkSession, "reputation"),
        damping**CHECKPOINT_INTERVAL,
        (0.0, 0.0),
    )
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            scores = propagate(scores)
        scores, totals = state.store_measured(
            scores, array(*_sums_by_walk(col("source.is_trust")))
        )
        if all(
            (total - prev) * decay / (1 - decay) <= tolerance * total
            for total, prev in zip(totals, prev_totals)
        ):
            return scores
        prev_totals = totals


def _sums_by_walk(is_trust: Column) -> list[Column]:
    return [
        coalesce(F.sum(when(is_trust == flag, col("score"))), lit(0.0))
        for flag in (True, False)
    ]


def _node(is_trust: bool, host_col: str) -> Column:
    return struct(lit(is_trust).alias("is_trust"), col(host_col).alias("host"))
