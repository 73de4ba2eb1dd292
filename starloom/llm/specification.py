"""DuckDB reference SQL that defines the expected results of selected queries for the tests."""

URL_FILTER_RESULTS_SQL = r"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), readings AS (
    SELECT page_id, host, path, true AS as_written FROM parts
    UNION ALL
    SELECT page_id, regexp_replace(regexp_replace(host, '^.*@', ''), '\.?(:\d*)?$', ''),
           coalesce(nullif(path, ''), '/'), false
    FROM parts
), winners AS (
    SELECT page_id, verdict, CASE WHEN as_written THEN site || prefix END AS rule
    FROM readings JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY as_written DESC, length(site || prefix) DESC
    ) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN winners USING (page_id)
"""

NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place,
           floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS value
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, sum(query.value * other.value)::BIGINT AS score
    FROM components query JOIN components other USING (place)
    WHERE query.vec_id % 50 = 0 AND other.vec_id != query.vec_id
    GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""
