"""Brute-force DuckDB SQL reference implementations of some ``queries`` reports, used in tests."""

REPEATED_WINDOWS = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM windows
), marked AS (
    SELECT row, place, word, coalesce(bool_or(repeats) OVER behind, false) AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY row ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN marked USING (row)
GROUP BY row, doc_id
"""

# Covers every report column except the three that describe the longest match.
BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), places AS (
    SELECT row, is_item, id, words, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS size,
           array_to_string(words[place:place + 9], ' ') AS phrase
    FROM places WHERE is_item AND (place = 1 OR place + 9 <= len(words))
), phrases AS (
    SELECT row, place, size, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM places, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT row, item, unnest(range(place, place + size)) AS hit
    FROM phrases JOIN windows USING (size, phrase)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row) WHERE NOT is_item
GROUP BY row, id
"""

IMPORTANCE_RANKS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_target, NULL AS doc_id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), words AS (
    SELECT row, is_target, unnest(words) AS word FROM texts
), bits AS (
    SELECT DISTINCT word, encode(word)::BIT::VARCHAR AS bits FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    -- CRC-32, one bit at a time, the lowest bit of each byte first.
    SELECT word, xor(4294967295, list_reduce(
        [4294967295] || [bits[xor(place, 7) + 1]::BIGINT FOR place IN range(length(bits))],
        lambda crc, next: xor(crc >> 1, 3988292384 * (xor(crc, next) & 1)))) % 10000 AS bucket
    FROM bits
), counts AS (
    SELECT bucket, count(*) FILTER (is_target) AS t, count(*) FILTER (NOT is_target) AS s
    FROM words JOIN buckets USING (word) GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln((t + 1e0) * (sum(s) OVER () + 10000)
                                   / ((s + 1e0) * (sum(t) OVER () + 10000)))) AS gain
    FROM counts
), scores AS (
    SELECT doc_id, count(word) AS n_features, coalesce(floor(avg(gain)), 0)::BIGINT AS weight,
           ('0x' || sha256('2024:' || doc_id)[:8])::BIGINT AS lot,
           weight + floor(-1000 * ln(-ln((lot + 5e-1) / 4294967296)))::BIGINT AS score
    FROM texts LEFT JOIN words USING (row, is_target)
    LEFT JOIN buckets USING (word) LEFT JOIN gains USING (bucket)
    WHERE NOT is_target GROUP BY row, doc_id
), placed AS (
    SELECT *, count(*) FILTER (n_features >= 20) OVER () * 10 // 100 AS drawn,
           row_number() OVER (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id) AS place
    FROM scores
)
SELECT doc_id, n_features, weight, score,
       CASE WHEN n_features >= 20 AND place <= drawn THEN place END AS rank
FROM placed
"""

COMMON_LINES = r"""
WITH split AS (
    SELECT row_number() OVER () AS row, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row, doc_id
"""
