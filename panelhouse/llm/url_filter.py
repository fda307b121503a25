"""Filter URLs with manual rules, falling back to a per-host tree of path templates when no rule matches.

The tree is built one level at a time across all hosts, so a host's URLs never have to be collected in one place.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelhouse.llm.documents import alias_input_columns, restore_input_columns
from panelhouse.operators.joins import join_lookup
from panelhouse.scratch import checkpoint, run_with_metrics, new_scratch_path

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_OPAQUE_ID_PATTERN = r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}"
_COUNT_COLUMNS = "n_urls", "n_labelled", "n_bad"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Parameters for building and scoring path templates."""

    # Minimum URL count for a segment to stay literal, and minimum label count for a branch to be compared.
    min_support: int = 5
    # Branches are merged unless their proportions of bad URLs differ by more than this many standard errors.
    max_z_score: float = 1.96
    # Additive smoothing: the number of pseudo-labels added to each template, half of them bad.
    smoothing: float = 2.0
    min_purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each `url` as allowed or blocked, adding `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    The longest matching rule sets the verdict. If none matches, a URL is blocked when its template's `purity` (the
    smoothed proportion of bad labels) is at least `min_purity`. A URL's label comes from its matching rule, falling
    back to `is_bad` where that is not null. Templates without labels have purity 0.5.

    A null URL or one without `://` has an empty host and path. Duplicate rows are each counted, and ties in rule
    length go to the first rule. Other columns are passed through unless their names collide with an output column.
    Paths may be of any depth. Empty input produces empty output.
    """
    host, path = parse_host_and_path(F.col("url").cast("string"))
    urls = alias_input_columns(
        pages, host=host, path=path, label=F.lit(None) if is_bad is None else is_bad
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", _OPAQUE_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    urls = urls.withColumns(
        {"fit": _longest_matching_rule(rules), "shape": F.btrim(shape, F.lit("/"))}
    )

    label = F.coalesce(F.col("fit.verdict") == BLOCK, F.col("label").cast("boolean"))
    shapes = urls.select("host", "shape", label.alias("label")).groupBy("host", "shape")
    shapes = shapes.agg(F.count("*"), F.count("label"), F.count_if("label")).toDF(
        "host", "shape", *_COUNT_COLUMNS
    )
    scored = join_lookup(
        urls.drop("label"), learn_templates(shapes, settings), ["host", "shape"], "left"
    )

    template_verdict = F.when(F.col("purity") >= settings.min_purity, BLOCK).otherwise(
        ALLOW
    )
    scored = scored.withColumns(
        {
            "rule": F.col("fit.rule"),
            "verdict": F.coalesce("fit.verdict", template_verdict),
        }
    )
    return restore_input_columns(
        scored, pages, "host", "path", "rule", "verdict", "template", "purity"
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first `://` up to `/`, `?` or `#`) and the path that follows."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def learn_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign a `template` and its `purity` to each `host` and `shape`, based on URL and label counts."""
    pending = checkpoint(
        shapes.withColumns({"segments": F.split("shape", "/+"), "template": F.lit("")})
    )
    completed, n_remaining = [], F.size("segments")
    while True:
        extended, metrics = run_with_metrics(
            _materialize,
            _extend_templates(pending, settings),
            most_left=F.max(n_remaining),
        )
        if (metrics["most_left"] or 0) > 1:
            extended, metrics = run_with_metrics(
                checkpoint,
                _complete_unbranched_templates(extended, settings),
                most_left=F.max(n_remaining),
            )
        completed.append(extended.filter(n_remaining == 0))
        pending = extended.filter(n_remaining > 0)
        if not metrics["most_left"]:
            break
    leaves = reduce(DataFrame.unionByName, completed)
    purity = F.try_divide(
        F.sum("n_bad") + settings.smoothing / 2,
        F.sum("n_labelled") + settings.smoothing,
    )
    templates = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    return join_lookup(leaves, templates, ["host", "template"]).select(
        "host", "shape", "template", "purity"
    )


def _materialize(rows: DataFrame) -> DataFrame:
    """Write rows to Parquet and read them back. A checkpoint would keep Spark's size estimate, which each level's joins multiply."""
    scratch_path = new_scratch_path(rows.sparkSession, "templates")
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def _complete_unbranched_templates(
    shapes: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Complete templates with no branches left to compare in one step, so deep paths need no extra iterations."""
    parent_keys = ["host", "template"]
    segments = F.col("segments")
    subtrees = shapes.filter(F.size(segments) > 0).groupBy(*parent_keys)
    subtree_stats = subtrees.agg(
        (F.sum("n_urls") < settings.min_support).alias("is_rare"),
        F.count("*").alias("n_shapes"),
    )
    unbranched = subtree_stats.filter(F.col("is_rare") | (F.col("n_shapes") == 1)).drop(
        "n_shapes"
    )
    suffix = F.when(
        F.col("is_rare"), F.array_repeat(F.lit("*"), F.size(segments))
    ).when(~F.col("is_rare"), segments)
    remaining_segments = F.when(F.col("is_rare").isNull(), segments).otherwise(
        F.array()
    )
    updated_columns = {
        "template": F.concat_ws("/", "template", suffix),
        "segments": remaining_segments,
    }
    return (
        join_lookup(shapes, unbranched, parent_keys, "left")
        .withColumns(updated_columns)
        .drop("is_rare")
    )


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template by one segment, using `*` for rare segments and `~name` for those merged with `name`.

    Under each parent, branches are grouped by majority label and tested against the group's leader, the sibling with the most labels.
    """
    parent_keys = ["host", "template"]
    segments = F.col("segments")
    shapes = shapes.withColumns(
        {"segment": segments[0], "segments": F.slice(segments, 2, F.size(segments))}
    )
    branches = shapes.groupBy(*parent_keys, "segment").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    is_mostly_bad = F.when(
        F.col("n_labelled") >= settings.min_support,
        2 * F.col("n_bad") >= F.col("n_labelled"),
    )
    frequent_branches = checkpoint(
        branches.filter(F.col("n_urls") >= settings.min_support).withColumn(
            "leans_bad", is_mostly_bad
        )
    )

    leader_candidate = F.struct(
        *(
            F.col(name).alias(f"leader_{name}")
            for name in ("n_labelled", "n_bad", "segment")
        )
    )
    leaders = frequent_branches.filter(F.col("leans_bad").isNotNull()).groupBy(
        *parent_keys, "leans_bad"
    )
    leaders = leaders.agg(
        F.max(leader_candidate).alias("leader"), F.count("*").alias("n_siblings")
    )
    leaders = leaders.filter(F.col("n_siblings") > 1).select(
        *parent_keys, "leans_bad", "leader.*"
    )
    merged_node = F.when(
        _passes_z_test(settings.max_z_score), F.concat(F.lit("~"), "leader_segment")
    )
    nodes = join_lookup(frequent_branches, leaders, [*parent_keys, "leans_bad"], "left")
    nodes = nodes.select(
        *parent_keys, "segment", F.coalesce(merged_node, "segment").alias("node")
    )

    extended_template = F.concat("template", F.lit("/"), F.coalesce("node", F.lit("*")))
    return (
        join_lookup(shapes, nodes, [*parent_keys, "segment"], "left")
        .withColumn("template", extended_template)
        .drop("segment", "node")
    )


def _passes_z_test(max_z_score: float) -> Column:
    """Return whether a two-proportion z-test finds no significant difference between a branch and its leader."""
    n_branch = F.col("n_labelled")
    n_leader = F.col("leader_n_labelled")
    pooled_rate = (F.col("n_bad") + F.col("leader_n_bad")) / (n_branch + n_leader)
    rate_diff = F.col("n_bad") / n_branch - F.col("leader_n_bad") / n_leader
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_leader)
    )
    return F.when(
        n_leader.isNotNull(), F.abs(rate_diff) <= max_z_score * standard_error
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
