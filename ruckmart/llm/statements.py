"""Reference DuckDB queries for results expressible in SQL. Tests check the operators against them; they don't scale."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"


def _build_substring_dedup_sql(window: int) -> str:
    return f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format("text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelled
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window - 1} FOLLOWING)
    QUALIFY count(*) OVER ahead = {window}
),
repeats AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY spelled ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + {window})) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


REPEATED_PASSAGES_SQL = _build_substring_dedup_sql(50)

REPEATED_WINDOWS_SQL = _build_substring_dedup_sql(20)

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS words
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT doc_id, count(words) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM (SELECT * FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (SELECT * FROM shingles JOIN sizes USING (doc_id)) AS b ON a.words = b.words AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

# Reads `turns` and computes the columns of `conversation_digests` that don't depend on the template.
CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    sum(length(target))::BIGINT AS loss_chars,
    sha256(string_agg(target, '' ORDER BY place)) AS loss_sha256
FROM (
    SELECT *, if(role = 'assistant', text, '') AS target,
        row_number() OVER (ORDER BY turn NULLS LAST, role <> 'system', role, text) AS place
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM turns)
)
GROUP BY conv_id
"""
