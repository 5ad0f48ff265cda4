import random
import re

import pytest
from pyspark.sql import functions as F

from tableferry.llm.bloom_cascade import BloomCascade
from tableferry.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.helpers import assert_rows, frame, get_executed_plan
from tests.llm.corpus import lower_ascii

# All URLs are synthetic.
EDGE_CASE_URLS = [
    None,
    "",
    "a.net/",
    "://",
    "http://net",
    "http://net/",
    "http://net/",
    "HTTP://B.A.NET/X/?q=/y#/z",
    "http://a.net?x/y",
    "http://a.net#/x",
    "http://aa.net:80/x/",
    "http://user@É.a.net/x/é\n",
    "http://.net/x",
    "http://internet/x",
    "redirect?to=http://a.net/x/://b.org/",
]


def brute_force(url, rules):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, verdict


def run_url_filter(spark, urls, rules, **options):
    pages_df = frame(spark, "url string", [(url,) for url in urls])
    return apply_url_rules(pages_df, frame(spark, RULES_SCHEMA, rules), **options)


def test_applies_longest_matching_rule_without_join_or_shuffle(spark):
    rng = random.Random(1)

    def random_host_and_path():
        labels = rng.choices("abcd", k=rng.randrange(4))
        host = ".".join([*labels, rng.choice(["net", "org"])])
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(80)
    ]
    rules += [
        ("block", "a.net", ""),
        ("allow", "a.net", "/x/"),
        ("block", "a.net", "/x/"),
    ]
    urls = EDGE_CASE_URLS + [
        "https://" + "".join(random_host_and_path()) for _ in range(2000)
    ]
    result = run_url_filter(spark, urls, rules)
    assert_rows(result, [brute_force(url, rules) for url in urls])
    assert "Join" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)


def test_edge_case_and_malformed_rules(spark):
    url = "http://a.net/x"
    rules = [("allow", "A.net", None), ("allow", "A.net", None), ("block", None, "/x")]
    allowed_df = run_url_filter(spark, [url], rules, default="block")
    assert_rows(allowed_df, [(url, "a.net", "/x", "a.net", "allow")])
    assert_rows(
        run_url_filter(spark, [url], [], default="block"),
        [(url, "a.net", "/x", None, "block")],
    )
    for malformed in [(None, "net", "/"), ("block", "net", "x")]:
        with pytest.raises(ValueError):
            run_url_filter(spark, [url], [malformed])


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("key"), "id"
    )
    is_member = F.col("id") % 20 == 0
    cascade = BloomCascade.build(universe_df.filter(is_member), universe_df)
    assert cascade.depth >= 3
    assert universe_df.filter(
        cascade.contains(F.array("key"))[0] != is_member
    ).isEmpty()
    with pytest.raises(ValueError, match="max_bytes"):
        BloomCascade.build(universe_df.filter(is_member), universe_df, max_bytes=100)
