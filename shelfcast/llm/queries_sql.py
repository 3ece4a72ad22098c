"""DuckDB SQL reference implementations of three corpus queries, used as test oracles."""

CONTAMINATED_WORDS_SQL = r"""
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 13) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM item_words WHERE width > 0
), passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM doc_words, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
        FROM passages JOIN windows USING (width, passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS newest,
        payload_bytes >= 1000 AND page_id < newest AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN newest END AS refers_to
FROM payloads
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS filters(letter)
    WHERE NOT contains(filter_order, letter)
), tested AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY coalesce(text, '')), 'E', '')
        ) AS failed
    FROM documents
), fates AS (
    SELECT part, filter_order, step::INT AS step, filter_order[step] AS letter, failed, good, toxic,
        coalesce(list_min([n FOR n IN range(1, 6) IF contains(failed, filter_order[n])]), 6) AS ends
    FROM tested
    LEFT JOIN (
        SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic
        FROM labels GROUP BY doc_id
    ) USING (doc_id), orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    count(*) FILTER (ends > step) AS kept,
    count(*) FILTER (ends = step) AS removed,
    count(*) FILTER (ends < step AND contains(failed, letter)) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (ends = step AND good) AS good_lost,
    count(*) FILTER (ends = step AND toxic) AS toxic_lost,
    sum(count(*) FILTER (ends = step)) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
"""
