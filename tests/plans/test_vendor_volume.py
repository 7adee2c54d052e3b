"""Raw name matching jobs do not shuffle signatures for short names. All names are synthetic."""

import pytest

from plumbledger.operators.similarity_join import SimilarityJoin
from plumbledger.plans.ledger import shortcuts
from plumbledger.plans.vendors import scoring
from tests.support.exports import write_exports


@pytest.fixture
def exports(tmp_path) -> str:
    names = ["Garamsol Steel", "Garamsol Steel Co", "Garamsil Steel", "누리벌전기"]
    labels = [(0, 1), (1, 1), (2, 2), (3, 3)]
    return write_exports(
        tmp_path, vendor_registry=list(enumerate(names)), vendor_labels=labels
    )


@pytest.fixture
def joined_signatures(monkeypatch) -> list[int]:
    counts, original_meet = [], SimilarityJoin._meet

    def count_and_join(join, sides, crowded):
        counts.extend(side.count() for side in sides)
        return original_meet(join, sides, crowded)

    monkeypatch.setattr(SimilarityJoin, "_meet", count_and_join)
    return counts


def test_fuzzy_clusters_join_no_signatures(spark, exports, joined_signatures):
    actual = scoring.fuzzy_name_clusters(spark, exports).collect()
    assert sorted(actual) == [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1)]
    assert sum(joined_signatures) == 0


def test_fuzzy_merge_guard_joins_no_signatures(spark, exports, joined_signatures):
    guards_df = shortcuts.rejected_shortcut_guards(spark, exports)
    assert ("fuzzy_merge", 2.0, 0.0, True) in guards_df.collect()
    assert sum(joined_signatures) == 0


def test_scoreboard_joins_no_signatures(spark, exports, joined_signatures):
    fuzzy = (
        scoring.vendor_strategy_scoreboard(spark, exports)
        .filter("strategy = 'fuzzy'")
        .first()
    )
    assert (fuzzy.clusters, fuzzy.predicted_pairs, fuzzy.agreed_pairs) == (2, 3, 1)
    assert sum(joined_signatures) == 0


def test_contaminated_clusters_join_no_signatures(spark, exports, joined_signatures):
    [cluster] = scoring.fuzzy_contaminated_clusters(spark, exports).collect()
    assert (cluster.cluster_id, cluster.records, cluster.companies) == (0, 3, 2)
    assert sum(joined_signatures) == 0


@pytest.fixture
def partly_labelled(tmp_path) -> str:
    names = ["Garamsol Steel", "Garamsol Steel Co", "Garamsil Steel", "Garamsol Steel"]
    names += ["누리벌전기", "NURI", "nuri ", None]
    labels = [(0, 1), (2, 2), (3, None), (99, 1)]
    return write_exports(
        tmp_path, vendor_registry=list(enumerate(names)), vendor_labels=labels
    )


@pytest.fixture
def looked_up_by_name(monkeypatch) -> list[int]:
    counts, original_lookup = [], scoring.lookup

    def count_and_look_up(df, lookup_df, on, *args, **kwargs):
        if on == "text":
            counts.append(df.count())
        return original_lookup(df, lookup_df, on, *args, **kwargs)

    monkeypatch.setattr(scoring, "lookup", count_and_look_up)
    return counts


def test_scoreboard_counts_unlabelled_groups_without_joining_their_records(
    spark, partly_labelled, looked_up_by_name
):
    scores = scoring.vendor_strategy_scoreboard(spark, partly_labelled).collect()
    assert {row.strategy: (row.clusters, row.predicted_pairs) for row in scores} == {
        "exact": (7, 0),
        "lower_strip": (6, 0),
        "fuzzy": (5, 1),
        "deterministic": (6, 0),
    }
    assert looked_up_by_name == [2]


def test_examples_are_ranked_for_contaminated_clusters_only(
    spark, partly_labelled, no_broadcast, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    ranked_names = []
    original_with_column = dataframe_cls.withColumn

    def capture_ranked_names(df, col_name, col):
        if col_name == "place":
            ranked_names.extend(row.text for row in df.collect())
        return original_with_column(df, col_name, col)

    monkeypatch.setattr(dataframe_cls, "withColumn", capture_ranked_names)
    examples = ["Garamsol Steel", "Garamsol Steel Co", "Garamsil Steel"]
    actual = scoring.fuzzy_contaminated_clusters(spark, partly_labelled).collect()
    assert actual == [(0, 4, 2, 2, examples)]
    assert sorted(ranked_names) == sorted(examples)


def test_contaminated_clusters_count_unlabelled_records_without_joining_them(
    spark, partly_labelled, no_broadcast, looked_up_by_name
):
    [cluster] = scoring.fuzzy_contaminated_clusters(spark, partly_labelled).collect()
    assert cluster[:4] == (0, 4, 2, 2)
    assert looked_up_by_name == [3]
