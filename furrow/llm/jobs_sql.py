"""Results of corpus jobs restated in DuckDB SQL, over the tables of a folder registered as views."""

RANKED_SEARCH_SQL = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
item_terms AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
totals AS (SELECT count(DISTINCT doc_id) AS n_docs, count(*) AS n_terms FROM doc_terms),
lengths AS (SELECT doc_id, 75 + (25 * count(*) * any_value(n_docs)) // any_value(n_terms) AS m FROM doc_terms, totals GROUP BY 1),
weights AS (SELECT term, CAST(floor(1000 * ln((2.0::DOUBLE * any_value(n_docs) + 2) / (2 * count(DISTINCT doc_id) + 1))) AS BIGINT) AS w
            FROM doc_terms, totals GROUP BY 1),
frequencies AS (SELECT doc_id, term, count(*) AS tf FROM doc_terms GROUP BY 1, 2),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m))) AS BIGINT) AS score
    FROM item_terms JOIN weights USING (term) JOIN frequencies USING (term) JOIN lengths USING (doc_id) GROUP BY 1, 2)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20"""
