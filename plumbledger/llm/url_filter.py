"""Allow or block pages by URL using explicit rules, with a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of host and path. Features,
gradients and scores are all Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.llm.training_samples import sample_training_rows
from plumbledger.operators.frames import with_column_no_inline
from plumbledger.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
HASH_BUCKETS = 1 << 13

# The model is trained on at most this many labelled URLs, sampled by hash.
MAX_TRAINING_URLS = 2000
TRAINING_STEPS = 25
LEARNING_RATE = 4.0
MOMENTUM = 0.9
L2_PENALTY = 1e-4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column | str = "url") -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z.

    Returns an empty string if the URL is null or has no `://`.
    """
    return F.translate(_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column | str = "url") -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return _url_part(url, 2)


def match_longest_rule(rules: Mapping[str, str], url: Column | str = "url") -> Column:
    """Return the longest matching rule as a (`rule`, `verdict`) struct, or null if none matches.

    `rules` maps `host/path` to a verdict. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. Ties in length go to the lexicographically greater rule.
    """
    host = F.concat(F.lit("."), url_host(url))
    path = url_path(url)
    rule_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: (len(rule), rule), reverse=True):
        domain, slash, prefix = rule.partition("/")
        rule_match = rule_match.when(
            host.endswith(f".{domain}") & path.startswith(slash + prefix),
            F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")),
        )
    return rule_match


def train_url_model(
    labelled: DataFrame, max_urls: int = MAX_TRAINING_URLS
) -> list[float]:
    """Train on (`url`, `verdict`) rows and return the weights, with the bias last.

    Uses gradient descent with momentum. Rows are deduplicated, and verdicts other than allow or
    block are ignored. With no labels, all weights are 0 and the model allows every URL.
    """
    valid = (
        labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    sample = sample_training_rows(valid, max_urls, valid.columns)
    label = (F.col("verdict") == BLOCK).cast("double").alias("blocked")
    examples = materialize(
        sample.select(_extract_features("url").alias("features"), label), "urls"
    )
    size = examples.count()

    weights = [0.0] * (HASH_BUCKETS + 1)
    velocity = [0.0] * (HASH_BUCKETS + 1)
    for _ in range(TRAINING_STEPS if size else 0):
        error = _predict_probability(F.col("features"), weights) - F.col("blocked")
        # Decimal sums are exact, so the weights do not depend on row order.
        row_grad = (error / F.sqrt(F.size("features"))).cast("decimal(12, 10)")
        with_grad = with_column_no_inline(examples, "pull", row_grad)
        grads = with_grad.select(F.explode("features").alias("bucket"), "pull")
        gradient = dict(
            grads.groupBy("bucket").agg(F.sum("pull").cast("double") / size).collect()
        )
        for bucket, grad in gradient.items():
            velocity[bucket] = (
                MOMENTUM * velocity[bucket] + grad + L2_PENALTY * weights[bucket]
            )
            weights[bucket] -= LEARNING_RATE * velocity[bucket]
    return weights


def classify_urls(
    pages: DataFrame,
    weights: Sequence[float],
    rules: Mapping[str, str],
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` columns based on `url`.

    The longest matching rule sets the verdict. If none matches, the URL is blocked when the model's
    probability exceeds `threshold`. A null or malformed URL has an empty host and path, matches no
    rule, and is scored by the model as usual.
    """
    rule_match = match_longest_rule(rules)
    probability = _predict_probability(_extract_features("url"), weights)
    model_verdict = F.when(probability > threshold, BLOCK).otherwise(ALLOW)
    return pages.withColumns(
        {
            "host": url_host(),
            "path": url_path(),
            "rule": rule_match.rule,
            "block_probability": probability,
            "verdict": F.coalesce(rule_match.verdict, model_verdict),
        }
    )


def _url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _extract_features(url: str) -> Column:
    """Return the hash buckets of all host and path n-grams, followed by the bias bucket."""

    def hash_ngrams(part: Column, name: str) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = [
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in NGRAM_LENGTHS
        ]
        return F.transform(
            F.concat(*ngrams),
            lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(HASH_BUCKETS)),
        )

    host = hash_ngrams(url_host(url), "host")
    path = hash_ngrams(url_path(url), "path")
    return F.concat(host, path, F.array(F.lit(HASH_BUCKETS)))


def _predict_probability(features: Column, weights: Sequence[float]) -> Column:
    """Return the predicted probability that a URL should be blocked.

    Features are scaled to unit length so that long URLs do not get more extreme scores.
    """
    weights_col = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")

    def logit(buckets: Column, coefs: Column) -> Column:
        total = F.aggregate(
            buckets, F.lit(0.0), lambda acc, bucket: acc + F.get(coefs, bucket)
        )
        return total / F.sqrt(F.size(buckets))

    # Pass the features and weights as lambda arguments so each is evaluated only once.
    return 1 / (
        1 + F.exp(-F.zip_with(F.array(features), F.array(weights_col), logit)[0])
    )
