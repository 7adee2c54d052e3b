"""Independent DuckDB SQL reference implementations of the vendor jobs, used by the tests.

DuckDB supports neither NFKC nor case folding, so `build_name_key_sql` explicitly handles the cases
that occur in company names. Jobs that need name similarity are tested against plain Python instead.
"""

from plumbledger.plans.costs.sql import WHITE_SPACE

_ASCII = "".join(chr(code) for code in range(0x21, 0x7F) if chr(code) != "'")
_FULL_WIDTH = "".join(chr(ord(character) + 0xFEE0) for character in _ASCII)

# Legal-form markers, in removal order.
_LEGAL_FORM_MARKERS = (
    "주식회사 (주) 유한회사 (유) co.,ltd co.ltd coltd ltd inc corp llc".split()
)


def build_name_key_sql(name_expr: str) -> str:
    """Build the SQL expression that normalizes a name to its match key."""
    expr = f"lower(nfc_normalize(translate(coalesce({name_expr}, ''), '{_FULL_WIDTH}', '{_ASCII}')))"
    for old, new in {
        "㈜": "(주)",
        "ß": "ss",
        "&": "and",
        **dict.fromkeys(_LEGAL_FORM_MARKERS, ""),
    }.items():
        expr = f"replace({expr}, '{old}', '{new}')"
    return f"regexp_replace({expr}, '[^0-9a-z가-힣]', '', 'g')"


KEYED = f"""
keyed AS (
    SELECT record_id, registered_at, coalesce(vendor_name_raw, '') AS name,
           {build_name_key_sql("vendor_name_raw")} AS norm_key,
           if(regexp_matches(business_no, '[^{WHITE_SPACE}]'), business_no, NULL) AS number
    FROM vendor_registry
)"""


def build_resolution_sql(table: str, key: str = "norm_key") -> str:
    """Build a subquery adding `cluster_key`, `brn_inferred` and `entity_id` to normalized records."""
    return f"""(
    WITH matched AS (SELECT *, {key} AS match_key FROM {table}),
    winners AS (
        SELECT match_key, number AS chosen_no FROM matched WHERE number IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY count(*) DESC, number) = 1
    ),
    clustered AS (
        SELECT *, coalesce('BRN:' || coalesce(number, chosen_no), match_key) AS cluster_key,
               number IS NULL AND chosen_no IS NOT NULL AS brn_inferred
        FROM matched LEFT JOIN winners USING (match_key)
    )
    SELECT *, dense_rank() OVER (ORDER BY first_record_id) AS entity_id
    FROM (SELECT *, min(record_id) OVER (PARTITION BY cluster_key) AS first_record_id
          FROM clustered)
)"""


def build_components_sql(edges_table: str) -> str:
    """Build CTEs that compute connected `components` (node, component) from an edge table (a, b)."""
    return f"""
steps AS (SELECT a, b FROM {edges_table} UNION SELECT b, a FROM {edges_table}),
reached (node, other) AS (
    SELECT a, a FROM steps UNION SELECT node, b FROM reached JOIN steps ON other = a
),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY 1)"""


RESOLVED = f"{KEYED}, resolved AS {build_resolution_sql('keyed')}"

_LABELLED = f"""{RESOLVED},
labelled AS (FROM resolved JOIN vendor_labels USING (record_id) WHERE entity_id_true IS NOT NULL)"""

VENDOR_NAME_KEYS = (
    f"WITH {KEYED} SELECT record_id, norm_key, norm_key = '' AS is_blank FROM keyed"
)

VENDOR_RESOLVE = f"""
WITH {RESOLVED} SELECT record_id, norm_key, cluster_key, brn_inferred, entity_id FROM resolved"""

VENDOR_ENTITY_DIMENSION = f"""
WITH {RESOLVED}
SELECT entity_id, cluster_key, first_record_id,
       regexp_replace(arg_min(name, record_id), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')
           AS vendor_name,
       arg_min(norm_key, record_id) AS norm_key,
       count(*) AS records, count(DISTINCT name) AS spellings
FROM resolved GROUP BY 1, 2, 3"""

VENDOR_RESOLVE_BLANK_SAFE = f"""
WITH {KEYED}
SELECT record_id, cluster_key, entity_id, norm_key = '' AND number IS NULL AS isolated
FROM {build_resolution_sql("keyed", "if(norm_key = '', 'REC:' || record_id, norm_key)")}"""

_FAMILIES = f"""{KEYED},
links AS (
    SELECT {build_name_key_sql("alias_name")} AS a, {build_name_key_sql("official_name")} AS b
    FROM vendor_aliases WHERE a <> '' AND b <> ''
),
{build_components_sql("links")},
families AS (
    SELECT *, coalesce(component, norm_key) AS family_key
    FROM keyed LEFT JOIN components ON node = norm_key
)"""

VENDOR_ALIAS_RESOLVE = f"""
WITH RECURSIVE {_FAMILIES}
SELECT record_id, family_key, cluster_key, brn_inferred, entity_id
FROM {build_resolution_sql("families", "family_key")}"""

VENDOR_ALIAS_CONFLICTS = f"""
WITH RECURSIVE {_FAMILIES}
SELECT family_key, count(DISTINCT norm_key) AS numbered_keys,
       count(DISTINCT chosen_no) AS distinct_numbers,
       min(chosen_no) AS smallest_no, max(chosen_no) AS greatest_no
FROM {build_resolution_sql("families")}
WHERE chosen_no IS NOT NULL GROUP BY 1 HAVING distinct_numbers > 1"""

BUSINESS_NO_SPELLINGS = """
WITH numbered AS (
    SELECT business_no, regexp_replace(business_no, '[^0-9]', '', 'g') AS digits,
           count(*) OVER (PARTITION BY business_no) AS uses
    FROM vendor_registry
)
SELECT digits, count(DISTINCT business_no) AS spellings, count(*) AS records,
       first(business_no ORDER BY uses DESC, business_no) AS usual_no,
       count(*) - max(uses) AS stray_records
FROM numbered WHERE digits <> '' GROUP BY 1 HAVING spellings > 1"""

BUSINESS_NO_CONFLICTS = f"""
WITH {RESOLVED},
voted AS (SELECT *, count(number) OVER (PARTITION BY norm_key, number) AS votes FROM resolved)
SELECT norm_key, count(DISTINCT number) AS distinct_numbers, count(number) AS numbered_records,
       chosen_no, max(votes) AS chosen_records,
       max(votes) FILTER (number <> chosen_no) = max(votes) AS tied,
       count(*) FILTER (brn_inferred) AS inferred_records
FROM voted GROUP BY norm_key, chosen_no HAVING distinct_numbers > 1"""

REVIEW_DECISIONS_MERGE = f"""
WITH RECURSIVE {RESOLVED},
standing AS (
    SELECT x.entity_id AS a, y.entity_id AS b, lower(same_company) = 'true' AS accepted
    FROM review_decisions
    JOIN resolved x ON x.record_id = record_a JOIN resolved y ON y.record_id = record_b
    WHERE lower(same_company) IN ('true', 'false')
    QUALIFY row_number() OVER (PARTITION BY least(record_a, record_b), greatest(record_a, record_b)
                               ORDER BY decided_at DESC, decision_id DESC) = 1
),
links AS (FROM standing WHERE accepted),
{build_components_sql("links")},
merged AS (
    SELECT DISTINCT entity_id, cluster_key, coalesce(component, entity_id) AS merged_id
    FROM resolved LEFT JOIN components ON node = entity_id
),
broken AS (
    SELECT x.merged_id, count(*) AS rejections
    FROM standing JOIN merged x ON x.entity_id = a JOIN merged y ON y.entity_id = b
    WHERE NOT accepted AND a <> b AND x.merged_id = y.merged_id GROUP BY 1
)
SELECT entity_id, merged_id, count(*) OVER together AS group_entities,
       count(*) FILTER (cluster_key LIKE 'BRN:%') OVER together AS group_numbers,
       coalesce(rejections, 0) AS broken_rejections
FROM merged LEFT JOIN broken USING (merged_id) WINDOW together AS (PARTITION BY merged_id)"""

VENDOR_REGISTRY_PROFILE = f"""
WITH {RESOLVED}
SELECT count(*) AS records, count(DISTINCT name) AS spellings, count(number) AS numbered_records,
       count(*) FILTER (brn_inferred) AS inferred_records,
       count(*) FILTER (norm_key = '') AS blank_key_records,
       count(DISTINCT entity_id) AS entities, count(DISTINCT entity_id_true) AS labelled_companies,
       count(DISTINCT name) FILTER (entity_id_true IS NOT NULL) / nullif(labelled_companies, 0)
           AS spellings_per_company
FROM resolved LEFT JOIN vendor_labels USING (record_id)"""

VENDOR_FALSE_MERGES = f"""
WITH {_LABELLED},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id)
              - count(*) OVER (PARTITION BY entity_id, entity_id_true) AS strangers
    FROM labelled
)
SELECT entity_id, cluster_key, count(*) AS labelled_records,
       count(DISTINCT entity_id_true) AS companies, (sum(strangers) // 2)::BIGINT AS false_pairs,
       CASE WHEN count(DISTINCT entity_id_true) FILTER (number IS NOT NULL) > 1 THEN 'shared_number'
            WHEN bool_or(number IS NULL AND norm_key = '') THEN 'blank_key'
            ELSE 'same_name' END AS cause
FROM counted GROUP BY 1, 2 HAVING companies > 1"""

VENDOR_SPLIT_COMPANIES = f"""
WITH {_LABELLED},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY entity_id_true)
              - count(*) OVER (PARTITION BY entity_id, entity_id_true) AS elsewhere
    FROM labelled
)
SELECT entity_id_true, count(*) AS records, count(DISTINCT name) AS spellings,
       count(DISTINCT norm_key) AS name_keys, count(DISTINCT entity_id) AS entities,
       count(*) * (count(*) - 1) // 2 AS true_pairs, (sum(elsewhere) // 2)::BIGINT AS lost_pairs,
       count(number) > 0 AS has_number
FROM counted GROUP BY 1"""
