"""Classify URLs using explicit rules and a tree of path templates learned per host.

Variable path segments are replaced with placeholders. Each host's tree is built top-down, merging
branches whose labels do not differ significantly from their siblings'. A template is blocked if its
bad-label rate, smoothed towards its parent's, reaches a threshold.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    translate,
    try_divide,
    when,
)

from offerlink.llm.frames import store
from offerlink.operators.hot_keys import look_up

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"
_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Applied in order: hexadecimal ids and UUIDs first, then any remaining digit sequences.
_PLACEHOLDER_PATTERNS = {
    r"\b(?=[a-fA-F-]*[0-9])[0-9a-fA-F-]{16,}\b": "{id}",
    r"[0-9]+": "{n}",
}
_COUNT_COLUMNS = ("labelled", "bad")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for learning and classifying path templates.

    A branch is kept separate if it has at least `min_labels` labels and its bad-label rate differs
    from its siblings' by more than `min_z` standard errors. A node's purity is its bad-label rate,
    smoothed towards its parent's purity with a pseudocount of `smoothing`; host nodes are smoothed
    towards `prior`. At the maximum `depth`, the rest of the path is treated as one segment.
    """

    min_purity: float = 0.8
    prior: float = 0.1
    smoothing: float = 2.0
    min_labels: int = 5
    min_z: float = 3.0
    depth: int = 6


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    is_bad: Column | None = None,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` per input row.

    `rules` maps a host and path prefix, such as `example.com/en/`, to `allow` or `block`. A rule
    matches its host and all subdomains. The longest match wins, with ties broken by the longer host.
    If no rule matches, the template determines the verdict. `is_bad` is the page's label, or null if
    unknown; unlabelled pages take their label from the matching rule. To classify new URLs, pass
    them together with labelled ones.

    The host is parsed after the first `://`, with ASCII letters lowercased. A URL that is null or has
    no `://` gets an empty host and path. Duplicate rows are counted separately, and hosts without
    labels keep the prior. Empty input returns no rows.
    """
    url = coalesce("url", lit(""))
    urls = pages.select(
        "page_id",
        translate(
            regexp_extract(url, _URL_PATTERN, 1), _UPPERCASE, _UPPERCASE.lower()
        ).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        (lit(None) if is_bad is None else is_bad).cast("boolean").alias("is_bad"),
    )
    urls = _with_matching_rule(urls, rules).withColumns(
        {
            "is_bad": coalesce("is_bad", col("verdict") == BLOCK),
            "shape": _normalize_path(col("path")),
        }
    )
    urls = store(urls, "urls")
    template_verdict = when(col("purity") >= config.min_purity, BLOCK).otherwise(ALLOW)
    return look_up(urls, _learn_templates(urls, config), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _with_matching_rule(urls: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the longest matching `rule` for the host or its parent domains, and its `verdict`."""
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError("A rule is a host and a path, and says allow or block")
    columns = {"rule": list(rules), "verdict": list(rules.values())}
    rule_table = pa.table(columns, pa.schema(dict.fromkeys(columns, pa.string())))
    domain = substring_index("rule", "/", 1)
    entry = struct(
        length("rule").alias("length"),
        length(domain).alias("domain_length"),
        substr("rule", length(domain) + 1).alias("prefix"),
        "rule",
        "verdict",
    )
    rule_table = urls.sparkSession.createDataFrame(rule_table)
    rule_table = rule_table.select(domain.alias("domain"), entry.alias("entry"))

    urls = store(urls, "urls")
    max_domain_parts = max(
        (rule.partition("/")[0].count(".") + 1 for rule in rules), default=1
    )
    domains = array(
        [substring_index("host", ".", -n) for n in range(1, max_domain_parts + 1)]
    )
    rules_by_host = (
        urls.select("host")
        .distinct()
        .select("host", explode(array_distinct(domains)).alias("domain"))
        .join(rule_table, "domain")
        .groupBy("host")
        .agg(sort_array(collect_list("entry"), asc=False).alias("entries"))
    )
    best_match = get(
        F.filter("entries", lambda entry: col("path").startswith(entry.prefix)), 0
    )
    with_rules = look_up(urls, rules_by_host, ["host"], "left").withColumn(
        "best", best_match
    )
    return with_rules.select(*urls.columns, "best.rule", "best.verdict")


def _normalize_path(path: Column) -> Column:
    for pattern, placeholder in _PLACEHOLDER_PATTERNS.items():
        path = regexp_replace(path, pattern, placeholder)
    return path


def _learn_templates(urls: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Learn the `template` and `purity` for each `host` and normalised path (`shape`).

    Each tree level takes a few aggregations.
    """
    path_counts = urls.groupBy("host", "shape").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    purity = _smoothed_bad_rate(lit(config.prior), config).alias("purity")
    roots = _sum_counts(path_counts, "host").select(
        "host", lit("").alias("template"), purity
    )
    segments = F.slice(split("shape", "/", config.depth + 1), 2, config.depth)
    paths = store(
        look_up(path_counts, roots, ["host"]).withColumn("rest", segments), "paths"
    )
    finished = paths.filter(size("rest") == 0)
    while not (paths := paths.filter(size("rest") > 0)).isEmpty():
        paths = store(_descend_one_level(paths, config), "paths")
        finished = finished.unionByName(paths.filter(size("rest") == 0))
    return finished.select("host", "shape", "template", "purity")


def _descend_one_level(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Advance each path to the child node for its next segment, or to the merged `*` node."""
    parent_keys = ["host", "template"]
    paths = paths.withColumn("segment", col("rest")[0])
    parent_counts = _sum_counts(paths, *parent_keys).toDF(
        *parent_keys, "all_labelled", "all_bad"
    )
    branches = look_up(
        _sum_counts(paths, *parent_keys, "segment"), parent_counts, parent_keys
    )
    branches = branches.withColumn(
        "child", when(_differs_from_siblings(config), col("segment")).otherwise("*")
    )
    child_counts = _sum_counts(branches, *parent_keys, "child").toDF(
        *parent_keys, "child", "its_labelled", "its_bad"
    )
    transitions = look_up(
        branches.select(*parent_keys, "segment", "child"),
        child_counts,
        [*parent_keys, "child"],
    )
    return look_up(paths, transitions, [*parent_keys, "segment"]).select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        concat_ws("/", "template", "child").alias("template"),
        _smoothed_bad_rate(col("purity"), config, "its_").alias("purity"),
        F.slice("rest", 2, config.depth).alias("rest"),
    )


def _sum_counts(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _differs_from_siblings(config: TemplateTreeConfig) -> Column:
    """Run a two-proportion z-test of a branch against all its siblings combined."""
    n_branch = col("labelled")
    n_siblings = col("all_labelled") - col("labelled")
    rate_diff = try_divide("bad", n_branch) - try_divide(
        col("all_bad") - col("bad"), n_siblings
    )
    pooled = try_divide("all_bad", "all_labelled")
    variance = try_divide(
        pooled * (1 - pooled) * (n_branch + n_siblings),
        n_branch.cast("double") * n_siblings,
    )
    return (n_branch >= config.min_labels) & (
        rate_diff * rate_diff > config.min_z**2 * variance
    )


def _smoothed_bad_rate(
    parent_rate: Column, config: TemplateTreeConfig, col_prefix: str = ""
) -> Column:
    bad = col(f"{col_prefix}bad")
    labelled = col(f"{col_prefix}labelled")
    return (bad + config.smoothing * parent_rate) / (labelled + config.smoothing)
