WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text, row_number() OVER () AS number FROM documents
    UNION ALL
    SELECT 'item', item_id, text, row_number() OVER () FROM benchmark
), terms AS MATERIALIZED (
    SELECT kind, number, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT number, id AS doc_id, term, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY number))::BIGINT AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE kind = 'document' GROUP BY number, id, term
), corpus AS (
    SELECT count(DISTINCT number) AS size, sum(tf)::BIGINT AS total_length FROM counts
), scores AS (
    SELECT item.number AS item, item.id AS item_id, doc_id,
           sum(floor(1000 * ln((2 * size + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * size // total_length))))::BIGINT AS score
    FROM (SELECT DISTINCT number, id, term FROM terms WHERE kind = 'item') AS item JOIN counts USING (term), corpus
    GROUP BY item.number, item.id, counts.number, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 AND doc_id IS NOT NULL
QUALIFY rank <= 10
