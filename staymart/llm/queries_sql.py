"""Reference SQL for the corpus queries expressible in DuckDB. Uses naive pairwise joins, so suits only small tables."""

_COMPONENTS = """
reached(id, component_id) AS (
    SELECT id, id FROM items UNION SELECT other, component_id FROM reached JOIN links USING (id)),
groups AS (
    SELECT id, min(component_id) AS component_id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links
    FROM reached GROUP BY id)
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector, label FROM embeddings),
usable AS MATERIALIZED (
    FROM items WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
                 AND len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.id <> b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
{_COMPONENTS}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM groups
"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
items AS MATERIALIZED (
    SELECT id, list_distinct(list_transform(range(greatest(len(words) - 4, least(len(words), 1))),
                                            lambda n: array_to_string(words[n + 1:n + 5], ' '))) AS shingles
    FROM worded),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM items),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM postings a JOIN postings b USING (shingle) WHERE a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id FROM items JOIN groups USING (id)
"""

QUALITY_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
phrases AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start,
           unnest(list_transform(range(len(words) - 2), lambda n: array_to_string(words[n + 1:n + 3], ' '))) AS phrase
    FROM split),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
         unnest([start, start + 1, start + 2]) words(covered)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
       AND word_chars BETWEEN 3 * n_words AND 12 * n_words
       AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
       AND 2 * len(regexp_extract_all(body, '[[:digit:][:punct:]]')) <= word_chars AS kept
FROM split LEFT JOIN repeats USING (doc_id)
"""
