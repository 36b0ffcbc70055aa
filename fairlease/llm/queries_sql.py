"""DuckDB equivalents of the corpus queries that can be expressed in SQL. Expects views named after the input tables."""

_LOWERCASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_TEMPLATE.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_LINE_KEY_SQL = _LOWERCASE_TEMPLATE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

REMAINING_LINES_SQL = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split),
keyed AS (SELECT *, {_LINE_KEY_SQL} AS key FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item, least(len(words), 13) AS size, array_to_string(words[start:start + 12], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS start FROM items WHERE len(words) > 0)
),
positions AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts),
phrases AS (
    SELECT doc_id, start, size, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, size ORDER BY start ROWS BETWEEN CURRENT ROW AND size - 1 FOLLOWING
    ) AS phrase
    FROM positions, (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item, unnest(range(start, start + size)) AS position
        FROM phrases JOIN windows USING (size, phrase)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

EMBEDDING_CLASSES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT one.vec_id, other.vec_id AS partner FROM usable AS one JOIN usable AS other USING (label)
    WHERE one.vec_id != other.vec_id AND CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.93 END
),
reached AS (
    SELECT vec_id, vec_id AS reaches FROM embeddings
    UNION SELECT reached.vec_id, partner FROM reached JOIN links ON reaches = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(reaches) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""

STRONGEST_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWERCASE_TEMPLATE.format("text")}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM (
        SELECT lang, size,
               unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM pieces, range(1, 4) AS sizes(size)
    ) GROUP BY ALL
),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 10),
cuts AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, first.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) AS whole
    JOIN counts AS first ON first.lang = whole.lang AND first.phrase = array_to_string(words[:k], ' ')
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
),
covers AS (
    SELECT lang, array_to_string(words[i:i + 1], ' ') AS phrase, max(f) AS covered
    FROM candidates, range(1, 3) AS starts(i) WHERE size = 3 GROUP BY 1, 2
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN totals USING (lang) LEFT JOIN covers USING (lang, phrase)
WHERE 100 * coalesce(covered, 0) < 50 * a QUALIFY rank <= 2000
"""

BEST_MATCHES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS terms FROM documents),
corpus AS (SELECT count(*) AS n_docs, sum(len(terms))::BIGINT AS total FROM texts WHERE len(terms) > 0),
postings AS (
    SELECT doc_id, n, term, count(*) AS tf FROM (SELECT doc_id, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_docs
),
scores AS (
    SELECT item_id, doc_id,
           sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // total))))::BIGINT AS score
    FROM (SELECT item_id, unnest({_WORDS_SQL}) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term), corpus GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
