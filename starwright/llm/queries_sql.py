"""Brute-force reference implementations of the corpus jobs in DuckDB SQL. Ids must be unique."""

_SPLIT_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_SPLIT_WORDS_SQL.format(text="text")} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT doc_id, place, word,
        CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, passage IS NOT NULL AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

TOP_SCORING_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_dot_product(query.weights, other.weights)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_SPLIT_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * size >= 75 * (one.n_shingles + other.n_shingles - size)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM split UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

_ASSIGNMENT_CTE = """chosen_{0} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((weight - centre) * (weight - centre)) AS distance
    FROM components JOIN books_{0} USING (place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""
_LLOYD_ITERATION_CTE = _ASSIGNMENT_CTE + """,
books_{1} AS MATERIALIZED (
    SELECT entry, place, coalesce(mean, centre) AS centre FROM books_{0} LEFT JOIN (
        SELECT entry, place, floor(sum(weight) / count(*))::BIGINT AS mean
        FROM components JOIN chosen_{0} USING (vec_id, part) GROUP BY ALL
    ) USING (entry, place)
)"""

VECTOR_CODES = f"""
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
components AS (
    SELECT vec_id, 16 * place // width AS part, place, weight::BIGINT AS weight FROM (
        SELECT vec_id, len(weights) AS width, unnest(range(len(weights))) AS place, unnest(weights) AS weight
        FROM vectors
    )
),
seeds AS (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM vectors QUALIFY entry < 64),
books_0 AS (SELECT entry, place, weight AS centre FROM components JOIN seeds USING (vec_id)),
{_LLOYD_ITERATION_CTE.format(0, 1)},
{_LLOYD_ITERATION_CTE.format(1, 2)},
{_ASSIGNMENT_CTE.format(2)},
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM chosen_2 GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place))
        FROM books_2 JOIN (SELECT DISTINCT part, place FROM components) USING (place)
    ) AS codebooks_sha256
FROM coded JOIN vectors USING (vec_id)
"""

TRAINING_TRIPLES = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
        list_dot_product(anchor.weights, other.weights)::BIGINT AS score
    FROM vectors anchor JOIN vectors other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 100 = 0
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT is_alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
"""

# Zstandard is not available in SQL, so this covers the counts and base rules but not the final filter result.
BASE_RULE_COUNTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_SPLIT_WORDS_SQL.format(text="text")} AS words,
        [line FOR line IN string_split(text, chr(10)) IF len({_SPLIT_WORDS_SQL.format(text="line")}) > 0] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
        unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, len(words) - 1)]) AS passage
    FROM split
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(3) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    coalesce(len(lines) - len(list_distinct(lines)), 0) AS n_dup_lines,
    coalesce(covered.n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(covered.n_repeat_words, 0) > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
),
whole AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS listing,
        coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '') AS loss,
        sum(length('<turn role=""></turn>' || chr(10) || role
            || replace(replace(text, '&', '&amp;'), '<', '&lt;')))::BIGINT AS formatted_chars
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(listing) AS turns_sha256, length(loss) AS loss_chars,
    sha256(loss) AS loss_sha256, formatted_chars
FROM whole
"""
