"""URL filtering using explicit rules and a learnt tree of path templates.

Each host's paths form a prefix tree, which is generalised top-down. Numbers, identifiers and rare segments become
wildcards, and sibling branches with statistically similar labels are merged, so that their subtrees pool their
label counts. A template is blocked when its smoothed fraction of unwanted pages is high.

The tree is learnt from counts per distinct normalised path (``shape``), so it tolerates skew such as one host
holding a third of the pages. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.frames import pack_row, unpack_with_results, materialise_to_parquet
from tripmetrics.llm.text import lower_ascii, text_or_empty
from tripmetrics.operators.joins import join_lookup
from tripmetrics.session import checkpoint

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = (
    r"(?<=/)(?=[a-fA-F-]*+[0-9])(?=[0-9]*+[a-fA-F-])[0-9a-fA-F-]{16,}+"
)
_NODE_KEY = ("host", "template")
_LABEL_COUNT_COLUMNS = ("labelled", "unwanted")
_COUNT_COLUMNS = ("pages", *_LABEL_COUNT_COLUMNS)

# Keywords that indicate gambling, pharmacy and adult spam.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning and scoring path templates.

    A segment seen on fewer than ``min_pages`` pages becomes a wildcard. A branch merges with the sibling that has
    the most labels unless their fractions of unwanted pages differ by more than ``max_z`` standard errors; the
    remaining siblings merge among themselves in the same way. Depth is unlimited unless ``max_depth`` is set, in
    which case the rest of the path is treated as one segment at that depth. A template's purity is smoothed towards
    its host's fraction with a pseudo-count of ``prior_pages``, and the host's likewise towards the global fraction.
    Templates with a purity of at least ``block_purity`` are blocked.
    """

    min_pages: int = 3
    max_z: float = 2.0
    max_depth: int | None = None
    prior_pages: float = 2.0
    block_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_unwanted: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add or replace each page's ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The verdict comes from the longest matching rule (``block`` wins ties), or from the template if none matches.
    ``is_unwanted`` labels a page as true or false, or null if unknown; a rule's verdict overrides that label.
    Without any labels nothing is blocked. A ``url`` that is null or lacks ``://`` has an empty host and path.
    All rows and other columns are preserved, duplicate rows are each counted, and empty input gives empty output.
    """
    url = text_or_empty("url")
    parsed = pages.select(
        "page_id",
        pack_row(pages),
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        is_unwanted.cast("boolean").alias("label"),
    ).withColumns(
        {"fit": _match_longest_rule(rules), "shape": _normalise_path(F.col("path"))}
    )

    label = F.coalesce(F.col("fit.verdict") == "block", F.col("label"))
    counts = (
        F.count("*").alias("pages"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("unwanted"),
    )
    shapes = checkpoint(parsed.groupBy("host", "shape").agg(*counts))
    scored_shapes = checkpoint(
        _with_purity(_with_templates(shapes, settings), settings)
    )

    template_verdict = F.when(
        F.col("purity") >= settings.block_purity, "block"
    ).otherwise("allow")
    verdicts = join_lookup(
        parsed, scored_shapes, ["host", "shape"], spread_by="page_id"
    ).withColumns(
        {
            "rule": F.col("fit.rule"),
            "verdict": F.coalesce("fit.verdict", template_verdict),
        }
    )
    return unpack_with_results(
        verdicts, "host", "path", "rule", "verdict", "template", "purity"
    )


def contains_spam_words(html: Column) -> Column:
    """Return whether any of ``SPAM_WORDS`` occurs, as a weak label for unlabelled pages. Null for null input."""
    return html.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the longest ``rule`` matching the ``host`` and ``path`` columns with its ``verdict``, or null if none."""

    def match_rule(rule: Rule) -> Column:
        hit = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            hit,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _normalise_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _with_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each shape's ``template``, descending one branch point of the tree per iteration."""
    segments = F.split(
        "shape", "/", -1 if settings.max_depth is None else settings.max_depth + 1
    )
    frontier = shapes.withColumns(
        {"template": F.lit(""), "rest": F.slice(segments, 2, F.size(segments))}
    )
    num_remaining = F.size("rest")
    finished = []
    while frontier.agg(F.max(num_remaining)).first()[0]:
        frontier = materialise_to_parquet(
            _advance_to_next_branch(frontier, settings), "templates"
        )
        finished.append(frontier.filter(num_remaining == 0))
        active = frontier.filter(num_remaining > 0).withColumn(
            "segment", F.get("rest", 0)
        )
        named = join_lookup(
            active,
            _assign_branch_names(active, settings),
            [*_NODE_KEY, "segment"],
            spread_by="shape",
        )
        updates = {
            "template": F.concat_ws("/", "template", "name"),
            "rest": F.slice("rest", 2, num_remaining),
        }
        frontier = materialise_to_parquet(
            named.withColumns(updates).drop("segment", "name"), "templates"
        )
    return reduce(DataFrame.union, finished, frontier).drop("rest")


def _advance_to_next_branch(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Consume all segments that need no sibling comparison in one step, so long paths take few iterations.

    These are the common prefix of the paths below a node, or all segments below a node with fewer than
    ``min_pages`` pages, which become wildcards.
    """
    rest_size = F.size("rest")
    matches = F.zip_with(
        F.min("rest"), F.max("rest"), lambda first, last: first.eqNullSafe(last)
    )
    length = (F.array_position(F.array_append(matches, False), False) - 1).cast("int")
    is_rare = F.sum("pages") < settings.min_pages
    nodes = checkpoint(
        shapes.filter(rest_size > 0)
        .groupBy(*_NODE_KEY)
        .agg(length.alias("shared"), is_rare.alias("is_rare"))
    )
    names = F.when(F.col("is_rare"), F.array_repeat(F.lit("*"), rest_size))
    names = names.otherwise(F.slice("rest", 1, F.zeroifnull("shared")))
    updates = {
        "template": F.concat_ws("/", "template", names),
        "rest": F.slice("rest", F.size(names) + 1, rest_size),
    }
    return (
        join_lookup(shapes, nodes, _NODE_KEY, spread_by="shape")
        .withColumns(updates)
        .select(shapes.columns)
    )


def _assign_branch_names(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``name`` of each node's segments: ``*``, a merged branch like ``{en|...}``, or the segment itself."""
    branches = checkpoint(_sum_counts(shapes, *_NODE_KEY, "segment"))
    is_frequent = F.col("pages") >= settings.min_pages
    merged = _merge_branches(
        branches.filter(is_frequent & (F.col("labelled") > 0)), settings
    )
    name = F.coalesce(F.when(~is_frequent, "*"), "merged", "segment").alias("name")
    named = join_lookup(
        branches,
        checkpoint(merged),
        [*_NODE_KEY, *_LABEL_COUNT_COLUMNS],
        spread_by="segment",
    )
    return named.select(*_NODE_KEY, "segment", name)


def _merge_branches(branches: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return the ``merged`` branch name per node and label counts, omitting branches that do not merge.

    In descending order of labelled pages, each branch joins the first similar cluster head (two-proportion z-test)
    or becomes a new head. Siblings with equal counts are grouped first, so each node collects only its distinct
    counts, regardless of how many branches it has.
    """

    def is_similar(a: Column, b: Column) -> Column:
        pooled_rate = (a["unwanted"] + b["unwanted"]) / (a["labelled"] + b["labelled"])
        std_error = F.sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / a["labelled"] + 1 / b["labelled"])
        )
        return (
            F.abs(a["unwanted"] / a["labelled"] - b["unwanted"] / b["labelled"])
            <= settings.max_z * std_error
        )

    def update_heads(acc: Column, x: Column) -> Column:
        return F.when(F.exists(acc, lambda head: is_similar(x, head)), acc).otherwise(
            F.concat(acc, F.array(x))
        )

    branch_stats = F.struct("labelled", "segment", "unwanted", "branches")
    cluster_head = F.get(
        F.filter("mains", lambda head: is_similar(F.col("kind"), head)), 0
    )
    return (
        branches.groupBy(*_NODE_KEY, *_LABEL_COUNT_COLUMNS)
        .agg(F.max("segment").alias("segment"), F.count("*").alias("branches"))
        .groupBy(*_NODE_KEY)
        .agg(F.sort_array(F.collect_list(branch_stats), asc=False).alias("kinds"))
        .withColumn("mains", F.aggregate("kinds", F.slice("kinds", 1, 1), update_heads))
        .select(*_NODE_KEY, "mains", F.explode("kinds").alias("kind"))
        .groupBy(
            *_NODE_KEY,
            F.concat(F.lit("{"), cluster_head["segment"], F.lit("|...}")).alias(
                "merged"
            ),
        )
        .agg(
            F.sum("kind.branches").alias("members"),
            F.collect_list("kind").alias("kinds"),
        )
        .filter("members > 1")
        .select(*_NODE_KEY, "merged", F.inline("kinds"))
        .select(*_NODE_KEY, *_LABEL_COUNT_COLUMNS, "merged")
    )


def _with_purity(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Return each shape with its ``template`` and ``purity``, the template's smoothed fraction of unwanted pages."""

    def smoothed_rate(prior: Column) -> Column:
        return (F.col("unwanted") + settings.prior_pages * prior) / (
            F.col("labelled") + settings.prior_pages
        )

    templates = checkpoint(_sum_counts(shapes, "host", "template"))
    base_rate = (
        templates.agg(
            F.sum("unwanted") / (F.sum("labelled") + settings.prior_pages)
        ).first()[0]
        or 0.0
    )
    hosts = checkpoint(
        _sum_counts(templates, "host").select(
            "host", smoothed_rate(F.lit(base_rate)).alias("host_share")
        )
    )
    purities = join_lookup(templates, hosts, ["host"], spread_by="template").select(
        "host", "template", smoothed_rate(F.col("host_share")).alias("purity")
    )
    return join_lookup(
        shapes.drop(*_COUNT_COLUMNS), purities, ["host", "template"], spread_by="shape"
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
