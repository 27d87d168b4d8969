"""DuckDB queries for the corpus results that can be expressed in SQL, written without hashing."""

URL_VERDICTS = r"""
WITH rules(rule_host, rule_path, rule_verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parsed AS (
    SELECT page_id, row_number() OVER () AS row_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(rule_verdict, if(list_has_any(
           regexp_extract_all(host, '[a-z0-9]+'),
           ['ads', 'adult', 'bets', 'betting', 'casino', 'poker', 'porn', 'xxx']
       ), 'block', 'allow')) AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY length(rule) DESC) = 1
"""

LINE_QUALITY = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words, md5(body) AS digest
    FROM documents
), phrases AS (
    SELECT row_id, start, string_agg(word, ' ') OVER eight AS phrase
    FROM (SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW eight AS (PARTITION BY row_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), windows AS (
    SELECT row_id, start FROM phrases QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
), repeats AS (
    SELECT row_id, count(DISTINCT place) AS covered
    FROM (SELECT row_id, unnest(range(start, start + 8)) AS place FROM windows)
    GROUP BY row_id
), lines AS (
    SELECT row_id, line, len(line_words) AS size, count(DISTINCT digest) OVER (
        PARTITION BY source,
            regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g')
    ) > 10 AS goes
    FROM (
        SELECT *, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS line_words
        FROM (SELECT row_id, source, digest, unnest(string_split(body, chr(10))) AS line FROM texts)
    )
    WHERE len(line_words) > 0
), line_sums AS (
    SELECT row_id, count(*) - count(DISTINCT line) AS doubled, count_if(goes) AS gone,
           sum(size) FILTER (goes) AS gone_words
    FROM lines GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(doubled, 0) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND n_words - coalesce(gone_words, 0) >= greatest(20, 0.3 * n_words) AS kept,
       coalesce(gone, 0)::BIGINT AS n_removed_lines,
       coalesce(gone_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN repeats USING (row_id) LEFT JOIN line_sums USING (row_id)
"""
