"""Tests for candidate entity lookup. All company names are fictional."""

from plumbledger.incremental import look_alikes
from plumbledger.operators.frames import summary_table
from plumbledger.sources.releases import Release


def test_bulk_upsert_skips_signatures_but_names_remain_searchable(
    spark, tmp_path, small_partitions, monkeypatch
):
    def make_entities(*names: str):
        return summary_table(
            spark, zip(names, names), "cluster_key string, norm_key string"
        )

    def find_candidate_keys(df) -> set[str]:
        return {
            row.norm_key
            for row in look_alikes.find_candidate_entities(release, df).collect()
        }

    monkeypatch.setattr(look_alikes, "BULK_NAMES", 1)
    release = Release(spark, tmp_path)
    release.write(
        look_alikes.ENTITIES, make_entities("가람솔건설", "누리벌전기", "도담터화학")
    )
    assert find_candidate_keys(make_entities("가람솔건설사")) == {"가람솔건설"}

    signature_paths = set(tmp_path.glob("*.signatures/*"))
    bulk_df = make_entities("마루한철강", "바다온물류")
    assert len(find_candidate_keys(bulk_df)) == 3
    look_alikes.upsert_entities(release, bulk_df, delete=bulk_df)
    assert set(tmp_path.glob("*.signatures/*")) == signature_paths
    assert find_candidate_keys(make_entities("마루한철강사")) == {"마루한철강"}
