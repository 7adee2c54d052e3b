"""Compare the name similarity jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from difflib import SequenceMatcher

import pyarrow.parquet as pq

from plumbledger.plans.billing.spend import review_queue_by_exposure
from plumbledger.plans.billing.sql import COMPANY_CONTRACT_TOTALS
from plumbledger.plans.vendors import review, scoring
from plumbledger.plans.vendors.resolution import REVIEW_QUEUE, vendor_resolve
from plumbledger.sources.releases import Release
from tests.support import models
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.exports import read_rows, write_exports


def get_entities_with_brn(source: str) -> set[int]:
    return {
        n
        for n, row in models.entities(source).items()
        if row["cluster_key"].startswith("BRN:")
    }


def test_queue_is_complete_and_written_in_descending_similarity_order(
    spark, source, tmp_path
):
    queue_df = review.vendor_review_queue(spark, source, str(tmp_path))
    assert_same_rows(queue_df.collect(), models.review_queue(source))
    files = sorted(tmp_path.glob(f"{REVIEW_QUEUE}/*/*.parquet"))
    scores = [
        score
        for file in files
        for score in pq.read_table(file)["similarity"].to_pylist()
    ]
    assert scores == sorted(
        (row[-1] for row in models.review_queue(source)), reverse=True
    )


def test_resolution_publishes_review_queue_and_counts_blank_keys(
    spark, awkward, tmp_path
):
    vendor_resolve(spark, awkward, str(tmp_path))
    release = Release(spark, tmp_path)
    assert_same_rows(release.read(REVIEW_QUEUE).collect(), models.review_queue(awkward))
    blank_count = sum(
        row["norm_key"] == "" for row in models.resolved(awkward).values()
    )
    assert release.report["blank_name_keys"] == blank_count > 0


def test_approx_queue_has_high_recall_and_is_flagged_possibly_incomplete(
    spark, source, tmp_path
):
    approx = collect_rows(review.approx_review_queue(spark, source, str(tmp_path)))
    exact = set(models.review_queue(source))
    assert len(set(approx)) == len(approx) >= int(0.9 * len(exact))
    assert {row for row in exact if row[-1] == 1} <= set(approx) <= exact
    assert Release(spark, tmp_path).report["possibly_incomplete"]


def test_approx_queue_handles_industry_terms_branch_suffixes_and_long_names(
    spark, tmp_path
):
    # Synthetic company names.
    rng = random.Random(2)
    stems = [
        "".join(rng.choices("bdgkmnrstaeiou", k=rng.randint(4, 7))) for _ in range(60)
    ]
    notes = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=150))
    suffixes = ["", " Busan Branch", " North", f" {notes}", f" {notes * 2}"]
    names = [
        f"{stem} Construction{suffix}"
        for stem in stems
        for suffix in rng.sample(suffixes, 2)
    ]
    source = write_exports(tmp_path, vendor_registry=enumerate(names))
    exact = models.review_queue(source)
    assert len(exact) > 300
    assert_same_rows(review.approx_review_queue(spark, source).collect(), exact)


def test_similarity_of_reviewed_pairs(spark, source):
    keys = {record: row["norm_key"] for record, row in models.resolved(source).items()}
    expected = {
        (
            decision,
            *(
                SequenceMatcher(None, keys[x], keys[y]).ratio()
                for x, y in ((a, b), (b, a))
            ),
        )
        for decision, a, b, *_ in read_rows(source, "review_decisions")
        if a in keys and b in keys
    }
    assert_same_rows(review.name_pair_similarity(spark, source).collect(), expected)


def test_review_cases_are_connected_components(spark, source):
    pairs = models.queue_scores(source)
    cases = models.find_connected_components(
        {entity for pair in pairs for entity in pair}, pairs
    )
    sizes = Counter(cases.values())
    pair_counts = Counter(cases[a] for a, _ in pairs)
    expected = [
        (
            entity,
            models.entities(source)[entity]["vendor_name"],
            case_id,
            sizes[case_id],
            pair_counts[case_id],
        )
        for entity, case_id in cases.items()
    ]
    assert_same_rows(review.review_case_groups(spark, source).collect(), expected)


def test_constrained_merge_is_valid_and_reports_unapplied_acceptances(
    spark, source, tmp_path
):
    merged = dict(
        review.review_constrained_merge(spark, source, str(tmp_path)).collect()
    )
    decisions = models.effective_decisions(source)
    assert merged.keys() == models.entities(source).keys()
    models.assert_valid_merge(merged, decisions, get_entities_with_brn(source))
    unapplied_df = Release(spark, tmp_path).read(review.UNAPPLIED_ACCEPTANCES)
    assert_same_rows(
        unapplied_df.select("entity_a", "entity_b").collect(),
        {
            (min(a, b), max(a, b))
            for a, b, accepted in decisions
            if accepted and merged[a] != merged[b]
        },
    )


def test_threshold_sweep(spark, source):
    labels = models.entity_labels(source)
    expected = []
    for percent in (78, 80, 85, 90, 95):
        pairs = [
            pair
            for pair, score in models.queue_scores(source).items()
            if score >= percent / 100
        ]
        matches = [
            labels[a] == labels[b] for a, b in pairs if a in labels and b in labels
        ]
        precision = sum(matches) / len(matches) if matches else None
        expected.append(
            (percent, len(pairs), matches.count(True), matches.count(False), precision)
        )
    assert_same_rows(scoring.review_threshold_sweep(spark, source).collect(), expected)


def test_queue_by_exposure(spark, source):
    totals = Counter(
        {row[1]: int(row[4]) for row in run_sql(COMPANY_CONTRACT_TOTALS, source)[1]}
    )
    entities_with_brn = get_entities_with_brn(source)
    rows = [
        (
            a,
            b,
            score,
            totals[a],
            totals[b],
            totals[a] + totals[b],
            {a, b} <= entities_with_brn,
        )
        for a, _, b, _, score in models.review_queue(source)
    ]
    rows.sort(key=lambda row: (-row[5], row[0], row[1]))
    expected = [(*row, rank) for rank, row in enumerate(rows, 1)]
    assert_same_rows(review_queue_by_exposure(spark, source).collect(), expected)


def test_fuzzy_clusters(spark, source):
    clusters = models.fuzzy_clusters(source)
    sizes = Counter(clusters.values())
    expected = [
        (record, cluster_id, sizes[cluster_id])
        for record, cluster_id in clusters.items()
    ]
    assert_same_rows(scoring.fuzzy_name_clusters(spark, source).collect(), expected)


def test_contaminated_clusters(spark, source):
    names = models.raw_names(source)
    labels = models.record_labels(source)
    members = defaultdict(list)
    for record, cluster_id in models.fuzzy_clusters(source).items():
        members[cluster_id].append(record)
    expected = []
    for cluster_id, records in members.items():
        companies = [labels[record] for record in records if record in labels]
        examples = list(dict.fromkeys(names[record] for record in records))[:5]
        if len(set(companies)) > 1:
            expected.append(
                (
                    cluster_id,
                    len(records),
                    len(companies),
                    len(set(companies)),
                    examples,
                )
            )
    assert_same_rows(
        scoring.fuzzy_contaminated_clusters(spark, source).collect(), expected
    )


def test_scoreboard(spark, source):
    names = models.raw_names(source)
    labels = models.record_labels(source)
    groupings = {
        "exact": names,
        "lower_strip": {record: name.strip().lower() for record, name in names.items()},
        "fuzzy": models.fuzzy_clusters(source),
        "deterministic": {
            record: row["entity_id"] for record, row in models.resolved(source).items()
        },
    }
    true_pairs = models.count_matching_pairs(labels.values())
    expected = []
    for strategy, groups in groupings.items():
        predicted = models.count_matching_pairs(groups[record] for record in labels)
        correct = models.count_matching_pairs(
            (groups[record], labels[record]) for record in labels
        )
        metrics = [
            correct / total if total else 1.0 for total in (predicted, true_pairs)
        ]
        expected.append(
            (
                strategy,
                len(set(groups.values())),
                predicted,
                true_pairs,
                correct,
                *metrics,
            )
        )
    assert_same_rows(
        scoring.vendor_strategy_scoreboard(spark, source).collect(), expected
    )
