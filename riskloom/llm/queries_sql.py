"""Plain DuckDB definitions of the corpus queries whose results SQL can state. The tests compare the two."""

CHAT_TRANSCRIPTS = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations WHERE conv_id IS NOT NULL
), whole AS (
    SELECT conv_id, list([role, text] ORDER BY turn NULLS FIRST, role, text) AS said FROM turns GROUP BY conv_id
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM whole
    WHERE said NOT IN (SELECT said[:n] FROM whole, unnest(range(1, len(said))) AS lengths(n))
    GROUP BY said
), pieces AS (
    SELECT *, coalesce(turn, 0) // 1024 AS part, text || '<|im_end|>' || chr(10) AS body,
        '<|im_start|>' || role || chr(10) || body AS piece
    FROM turns JOIN maximal USING (conv_id)
), placed AS (
    SELECT *,
        (sum(length(piece)) OVER (PARTITION BY conv_id, part ORDER BY turn NULLS FIRST, role, text))::BIGINT AS stop
    FROM pieces
)
SELECT conv_id, part, count(*) AS n_turns, n_copies, string_agg(piece, '' ORDER BY stop) AS text,
    coalesce(list({'start': stop - length(body), 'end': stop} ORDER BY stop) FILTER (role = 'assistant'), [])
        AS loss_spans
FROM placed GROUP BY conv_id, part, n_copies
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item, n, unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0
), runs AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
), covered AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS word FROM runs JOIN windows USING (n, phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered, list_sort(list(DISTINCT item)) AS found
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_covered, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
    sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id != other.doc_id GROUP BY a, b
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON a = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain FROM documents)
WINDOW same AS (PARTITION BY plain)
"""
