"""DuckDB reference implementations of the corpus queries expressible in SQL, used to cross-check the Spark code."""

from bidledger.llm import recipe

EXACT_COPIES = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(normalized) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized FROM documents)
WINDOW copies AS (PARTITION BY normalized)
"""

WITHOUT_BOILERPLATE = f"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT trimmed, true AS goes FROM (SELECT DISTINCT trimmed, source FROM lines WHERE trimmed <> '')
    GROUP BY trimmed HAVING count(*) >= {recipe.BOILERPLATE_SITES}
), cleaned AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY position) FILTER (goes IS NULL) AS rest,
           count(*) AS lines, count(goes) AS removed
    FROM lines LEFT JOIN boilerplate USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
       coalesce(lines, 0)::INT AS n_lines, coalesce(removed, 0)::INT AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, [floor({recipe.VECTOR_SCALE} * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % {recipe.QUERY_EVERY} = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= {recipe.NEIGHBOURS}
"""
