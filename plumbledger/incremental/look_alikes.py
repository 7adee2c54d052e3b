"""A persistent signature index for fuzzy matching new names against a large entity table."""

from __future__ import annotations

import json
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.operators.entities import REVIEW_THRESHOLD
from plumbledger.operators.frames import union_by_name, summary_table
from plumbledger.operators.signatures import SignatureScheme
from plumbledger.operators.skew import lookup
from plumbledger.sources.releases import Release, by_value
from plumbledger.sources.workspace import materialize

ENTITIES = "vendor_entities"

_SIGNATURES = f"{ENTITIES}.signatures"
_SCHEME = f"{ENTITIES}.scheme"

# Each name has hundreds of signatures. When a batch exceeds both this name count and this fraction
# of the entities, a single search over all entities moves less data than probing the index.
BULK_NAMES, BULK_SHARE = 10_000, 0.01


def find_candidate_entities(release: Release, names: DataFrame) -> DataFrame:
    """Return a superset of the stored entities whose `norm_key` is a near match to one of `names`.

    The signature index is built once the entities span multiple partitions. It is append-only; a
    stale signature only costs an extra comparison. A bulk batch of `names` is compared with all
    entities instead, and the index is dropped, to be rebuilt for the next small batch.
    """
    release.partition(by_value("cluster_key"), ENTITIES)
    if not release.is_partitioned(ENTITIES):
        return release.read(ENTITIES)
    name_count = names.count()
    if (
        name_count > BULK_NAMES
        and name_count > BULK_SHARE * release.read(ENTITIES).count()
    ):
        release.drop(_SIGNATURES)
        release.drop(_SCHEME)
        return release.read(ENTITIES)
    query_signatures = _build_signatures(
        _get_or_refit_scheme(release), names, to_store=False
    ).select("signature")
    query_signatures = materialize(query_signatures.distinct(), "wanted")
    release.partition(by_value("signature"), _SIGNATURES)
    stored = release.read(_SIGNATURES, touching=query_signatures)
    matches = lookup(
        stored, query_signatures, "signature", "left_semi", row_id="cluster_key"
    )
    keys = materialize(matches.select("cluster_key").distinct(), "look_alikes")
    return release.read(ENTITIES, touching=keys).join(keys, "cluster_key", "left_semi")


def upsert_entities(release: Release, entities: DataFrame, delete: DataFrame) -> None:
    """Upsert entities by `cluster_key` and append to the signature index, if it exists."""
    written = release.upsert(ENTITIES, entities, ["cluster_key"], delete)
    if _SIGNATURES in release:
        release.append(
            _SIGNATURES,
            _build_signatures(_read_scheme(release), written, to_store=True),
        )


def _get_or_refit_scheme(release: Release) -> SignatureScheme:
    """Return the scheme, refitting and reindexing if it is missing or the table size has doubled."""
    entities = release.read(ENTITIES)
    if (
        _SCHEME in release
        and release.size(ENTITIES) < 2 * release.read(_SCHEME).first().bytes
    ):
        return _read_scheme(release)
    fitted = SignatureScheme.fit(
        entities.selectExpr("norm_key AS text"), REVIEW_THRESHOLD, None
    )
    scheme = replace(fitted, has_long_texts=True)
    release.write(_SIGNATURES, _build_signatures(scheme, entities, to_store=True))
    row = json.dumps(asdict(scheme)), release.size(ENTITIES)
    release.write(
        _SCHEME, summary_table(release.spark, [row], "scheme string, bytes bigint")
    )
    return scheme


def _read_scheme(release: Release) -> SignatureScheme:
    return SignatureScheme(**json.loads(release.read(_SCHEME).first().scheme))


def _build_signatures(
    scheme: SignatureScheme, entities: DataFrame, to_store: bool
) -> DataFrame:
    """Hash signatures with a role flag so stored and query names match whichever is longer."""
    sides = scheme.signatures(entities.selectExpr("cluster_key", "norm_key AS text"))
    return union_by_name(
        df.select(
            "cluster_key", F.xxhash64("signature", F.lit(role)).alias("signature")
        )
        for df, role in zip(sides, (to_store, not to_store))
    )
