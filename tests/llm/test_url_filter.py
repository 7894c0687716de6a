import random

import duckdb
import pytest
from pyspark.sql.functions import col

from tallyhouse.crosscheck import build_statement
from tallyhouse.llm import bloom_cascade, jobs
from tallyhouse.llm.bloom_cascade import Cascade
from tallyhouse.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tallyhouse.sources.inputs import create_literal_df
from tests.llm.corpora import sort_rows, with_conflicting_columns


# All URLs in this module are synthetic test data.
def run_url_filter(spark, urls, rules=jobs.STARTER_URL_RULES, **options):
    pages = with_conflicting_columns(
        create_literal_df(spark, [(url,) for url in urls], "url string")
    )
    return apply_url_rules(
        pages, create_literal_df(spark, rules, RULE_SCHEMA), **options
    )


def test_parses_urls_and_applies_starter_rules(spark):
    expected = [
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("example.org/es/1", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?a=/es/", "example.org", "", None, "allow"),
        ("http://org/", "org", "/", "org/", "allow"),
        (
            "HTTP://A.Example.ORG/es/#x",
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org/es", "example.org", "/es", "org/", "allow"),
        (
            "http://example.org/en/19?q",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://É.com/fr/\n://x", "É.com", "/fr/\n://x", "com/fr/", "allow"),
        ("://.com/de/", ".com", "/de/", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://telecom/de/", "telecom", "/de/", None, "allow"),
        (f"x://{'a.' * 9000}com/de/", f"{'a.' * 9000}com", "/de/", "com/de/", "block"),
    ]
    result = run_url_filter(spark, [row[0] for row in expected])
    assert sort_rows(
        result.select("url", "host", "path", "rule", "verdict").collect()
    ) == sort_rows(expected)
    assert result.select("key").distinct().collect() == [("key",)]


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices("abcdef", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xyz/", k=rng.randint(1, 5)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(700)
    }
    pages = [generate_host_and_path() for _ in range(1500)]
    expected = []
    for host, path in pages:
        matching_rules = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                host,
                path,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    rule_rows = [(verdict, *rule) for rule, verdict in rules.items()]
    urls = [f"http://{host}{path}" for host, path in pages]
    result = run_url_filter(spark, urls, rule_rows, default="block").select(
        "host", "path", "rule", "verdict"
    )
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_bloom_cascade_corrects_first_level_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "_ERROR_RATE", 1 / 4)
    universe = spark.range(5000).select("id", col("id").cast("string").alias("key"))
    is_member = col("id") % 25 == 0
    cascade = Cascade.build(universe.filter(is_member), universe)
    assert len(cascade.levels) > 2
    assert not universe.filter(
        cascade.levels[0].may_contain(col("key")) != is_member
    ).isEmpty()
    assert universe.filter(cascade.contains(col("key")) != is_member).isEmpty()


def test_handles_empty_inputs_and_conflicting_rules(spark):
    assert run_url_filter(spark, []).isEmpty()
    assert run_url_filter(spark, ["http://a.org/"], []).select(
        "rule", "verdict"
    ).first() == (None, "allow")
    conflict = run_url_filter(
        spark, ["http://a.org"], [("allow", "A.org", None), ("block", "a.org", "")]
    )
    assert conflict.select("rule", "verdict").first() == ("a.org", "block")


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", None, "/"), ("block", "a", "b")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        run_url_filter(spark, [], [rule])


def test_job_matches_reference_sql_without_joins_shuffles_or_python_udfs(
    spark, larger_sample_dir
):
    result = jobs.url_verdicts(spark, larger_sample_dir)
    conn = duckdb.connect()
    conn.read_parquet(f"{larger_sample_dir}/pages.parquet").create_view("pages")
    expected = conn.sql(build_statement("url_verdicts")).fetchall()
    assert sort_rows(result.collect()) == sort_rows(expected)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in plan for operator in ("Join", "Exchange", "Python", "Arrow")
    )
