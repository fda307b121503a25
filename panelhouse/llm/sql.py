"""DuckDB reference queries for the corpus job outputs expressible in plain SQL, over views named after the tables."""

RULE_VERDICTS = """
    WITH rules(verdict, rule_host, rule_path) AS (
        VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
               ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
    ), urls AS (
        SELECT page_id, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host,
               regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
    FROM urls JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

RECORD_TYPES = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, largest_id, NULL) AS refers_to
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest_id,
               strlen(payload) >= 1000 AND page_id < largest_id AS is_revisit
        FROM pages
    )
"""

REPETITION_RATES = """
    SELECT source, sqrt(size) / sum(sqrt(size)) OVER () AS target_weight,
           target_weight * sum(size) OVER () / size AS repetition_rate
    FROM (SELECT source, sum(length(text)) AS size FROM documents GROUP BY source HAVING size > 0)
"""

INFILLING_EXAMPLES = """
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
               len(units) AS n, [('0x' || sha256('1:' || doc_id)[i:i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS draws
        FROM documents
    ), cut AS (
        SELECT doc_id, whole, n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
               coalesce(array_to_string(units[:cuts[1]], ''), '') AS head,
               coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
               coalesce(array_to_string(units[cuts[2] + 1:], ''), '') AS tail,
               CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                    WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn
    )
    SELECT doc_id, n, form, if(form = 'plain', NULL, length(head)) AS prefix_chars,
           if(form = 'plain', NULL, length(middle)) AS middle_chars,
           sha256(CASE form WHEN 'psm' THEN concat('<P>', head, '<S>', tail, '<M>', middle)
                            WHEN 'spm' THEN concat('<S>', tail, '<P>', head, '<M>', middle)
                            ELSE whole END) AS output_sha256,
           sha256(whole) AS restored_sha256
    FROM cut
"""

SPELLING_VARIANTS = """
    WITH RECURSIVE words AS (
        SELECT translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word, count(*) AS n
        FROM (SELECT unnest(regexp_extract_all(text, '[A-Za-zÀ-ÿ]+')) AS run FROM documents)
        WHERE length(run) >= 6 GROUP BY word HAVING n >= 5
    ), gaps AS (
        SELECT word, place, left(word, place - 1) || substr(word, place + 1) AS rest
        FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
    ), pairs AS (
        SELECT a.word, b.word AS other FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word <> b.word
        UNION SELECT word, rest FROM gaps UNION SELECT rest, word FROM gaps
    ), near AS (
        SELECT pairs.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS best, max(n) AS best_n
        FROM pairs JOIN words ON words.word = other GROUP BY pairs.word
    ), forms AS (
        SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 5 * n, best, NULL) AS form,
               if(best_n >= 5 * n, best_n, NULL) AS form_n
        FROM words LEFT JOIN near USING (word)
    ), roots AS (
        SELECT word, word AS root FROM forms WHERE form IS NULL
        UNION ALL SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
    )
    SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""
