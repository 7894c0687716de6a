"""Allow or block pages using host and path rules, without joins or Python UDFs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    from_json,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from tallyhouse.llm.bloom_cascade import Cascade

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (after the first `://`, up to `/`, `?` or `#`), or ''."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`)."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page's `url` against the rules and add `host`, `path`, `rule` and `verdict`.

    A rule (`RULE_SCHEMA`) matches URLs on its host or any subdomain whose path starts with the
    rule's path. Its key concatenates host and path, e.g. `example.org/es/`. The longest matching
    rule applies, with ties broken by the longer host. Unmatched pages get the `default` verdict.

    Each combination of host suffix and path prefix that could be a rule is a candidate key. One
    Bloom filter cascade, built over the keys of all pages, identifies exactly which keys are rules;
    a second identifies the block rules. Pages are only scanned, so skewed hosts add no cost.

    A URL that is null or lacks `://` has an empty host and path and matches no rule. All rows are
    preserved, including duplicates and null ids. Existing columns pass through unless overwritten
    by the four new ones. A rule listed with both verdicts blocks. Malformed rules raise ValueError.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    rules = _build_rule_keys(rules)
    pages = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    keys = _candidate_keys(rules)
    rule_filter = Cascade.build(rules, pages.select(inline(keys)))
    block_filter = Cascade.build(rules.filter(col("verdict") == BLOCK), rules)

    matched_rule = get(F.filter(keys["key"], lambda key: rule_filter.contains(key)), 0)
    verdict = (
        when(col("rule").isNull(), default)
        .when(block_filter.contains(col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return pages.withColumn("rule", matched_rule).withColumn("verdict", verdict)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    host = col("host")
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & host.rlike(r"\A[^/]+\z")
        & ((path == "") | path.startswith("/"))
    )
    if malformed := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(
            f"a rule needs a verdict, a host and a path from the root: {malformed}"
        )
    return rules.select(
        concat(_ascii_lower(host), path).alias("key"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
        "verdict",
    )


def _candidate_keys(rules: DataFrame) -> Column:
    """Build a page's candidate keys, using only the label counts and path lengths in `rules`."""
    shape = struct("labels", "path_length")
    shapes_json = rules.agg(to_json(collect_set(shape))).first()[0]
    shapes = from_json(lit(shapes_json), "array<struct<labels: int, path_length: int>>")

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape["labels"])
        key = concat(host, left("path", shape["path_length"]))
        return struct(length(key).alias("length"), length(host), key.alias("key"))

    applicable_shapes = F.filter(
        shapes, lambda shape: shape["path_length"] <= length("path")
    )
    return sort_array(transform(applicable_shapes, build_candidate), asc=False)
