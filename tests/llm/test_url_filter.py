"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from plumbledger.llm import reports
from plumbledger.llm.recipe import URL_RULES
from plumbledger.llm.url_filter import classify_urls, train_url_model
from plumbledger.operators.frames import summary_table
from tests.llm.corpus import index_by_id, lower_ascii, read_table_rows

LABELLED_URL_SCHEMA = "url string, verdict string"


def by_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower_ascii(host)
    matching_rules = [
        rule
        for rule in URL_RULES
        for domain, prefix in [rule.split("/", 1)]
        if (host == domain or host.endswith(f".{domain}"))
        and path.startswith(f"/{prefix}")
    ]
    return host, path, max(matching_rules, key=len, default=None)


def test_report_applies_url_rules(spark, sample):
    pages = read_table_rows(sample, "pages")
    results_by_id = index_by_id(reports.url_verdicts(spark, sample), "page_id")
    assert len(results_by_id) == len(pages)
    for page in pages:
        row = results_by_id[page["page_id"]]
        assert row[1:4] == by_rule(page["url"])
        predicted_label = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == URL_RULES.get(row.rule, predicted_label)


def test_edge_case_urls_without_labels(spark):
    urls = [
        None,
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://borg/",
    ]
    urls += [
        "HTTP://A.Example.ORG/en/12?x#y",
        "x://example.org/EN/1",
        "x://notexample.org/es/",
    ]
    urls += [
        "x://É.com/de/\n😀",
        "x://a.com:80/de/",
        "x://a.com?u=y://b.org/",
        "x://a.com#/de/",
    ]
    urls += ["x:///es/", "x://a.com/fr/" + "é" * 200_000]
    pages_df = summary_table(spark, zip(urls), "url string")
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "verdict", "features"], F.lit("mine"))
    )
    predictions = classify_urls(
        pages_df, train_url_model(pages_df), URL_RULES
    ).collect()
    assert [(row.host, row.path, row.rule) for row in predictions] == [
        *map(by_rule, urls)
    ]
    assert all(row.verdict == URL_RULES.get(row.rule, "allow") for row in predictions)
    assert (
        classify_urls(pages_df.limit(0), train_url_model(pages_df.limit(0)), {}).count()
        == 0
    )


def test_model_generalises_to_unseen_urls(spark):
    rng = random.Random(0)

    def generate_labelled_url(label):
        topic = rng.choice(
            ["casino", "pills"] if label == "block" else ["library", "garden"]
        )
        segments = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(3)
        ]
        segments[rng.randrange(3)] += topic
        return "https://{}.example/{}/{}".format(*segments), label

    rows = [
        generate_labelled_url(rng.choice(["allow", "allow", "block"]))
        for _ in range(900)
    ]
    weights = train_url_model(
        summary_table(spark, rows[:600], LABELLED_URL_SCHEMA), max_urls=500
    )
    holdout_df = summary_table(spark, rows[600:], LABELLED_URL_SCHEMA).toDF(
        "url", "truth"
    )
    predictions_df = classify_urls(holdout_df.repartition(2), weights, {})
    assert predictions_df.filter("verdict = truth").count() >= 0.97 * 300
    assert (
        "Python" not in predictions_df._jdf.queryExecution().executedPlan().toString()
    )
