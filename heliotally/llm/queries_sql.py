"""DuckDB reference implementations of the :mod:`heliotally.llm.queries` expressible in SQL.

The statements are written for clarity, not for scale, and share no code with the operators.
"""

# Bytes are handled as pairs of hexadecimal digits.
REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
windows AS (
    SELECT doc_id, unnest(range(strlen(text) - 199)) AS start,
           unnest([encode(text)[i + 1 : i + 200] FOR i IN range(strlen(text) - 199)]) AS bytes
    FROM documents
), repeated AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY bytes) > 1),
cuts AS (
    SELECT *, lag(start + 200) OVER (PARTITION BY doc_id ORDER BY start) AS earlier_end
    FROM repeated
), gaps AS (
    SELECT doc_id, max(start) + 200 AS last_end,
           list([coalesce(earlier_end, 0), start] ORDER BY start)
               FILTER (earlier_end IS NULL OR earlier_end < start) AS between_cuts
    FROM cuts GROUP BY doc_id
), remains AS (
    SELECT *, concat(array_to_string([digits[2 * g[1] + 1 : 2 * g[2]] FOR g IN between_cuts], ''),
                     digits[2 * coalesce(last_end, 0) + 1 :]) AS kept
    FROM texts LEFT JOIN gaps USING (doc_id)
)
SELECT doc_id, len(digits) // 2 AS n_bytes, (len(digits) - len(kept)) // 2 AS n_removed,
       coalesce(len(between_cuts), 0) AS n_spans, sha256(unhex(kept)) AS kept_sha256
FROM remains
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           nullif(min(page_id) FILTER (strlen(html) >= 100) OVER (PARTITION BY html), page_id)
               AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size,
           unnest([words[i : i + 12] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM items WHERE size > 0
), texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts),
runs AS (
    SELECT doc_id, size, unnest(range(len(words))) AS start,
           unnest([words[i + 1 : i + size] FOR i IN range(len(words))]) AS run
    FROM sized
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (size, run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
