"""DuckDB reference queries for the corpus reports expressible in SQL, implemented independently of the operators."""

# Split the text into words, lowercasing only ASCII A-Z.
_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
items AS MATERIALIZED (SELECT row_number() OVER () AS item, item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, item_id, least(len(words), 10) AS width, unnest(range(len(words) - width + 1)) AS item_start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE len(words) > 0),
passages AS (
    SELECT doc, unnest(range(len(words) - width + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT *, start - row_number() OVER (PARTITION BY doc, item, start - item_start ORDER BY start) AS stretch
    FROM passages JOIN windows USING (passage)),
covered AS (
    SELECT doc, count(DISTINCT word) AS n_hit
    FROM (SELECT doc, unnest(range(start, start + width)) AS word FROM hits) GROUP BY doc),
found AS (
    SELECT doc, count(*) AS n_items, string_agg(id, ',' ORDER BY id) AS ids
    FROM (SELECT DISTINCT doc, item_id::VARCHAR AS id FROM hits) GROUP BY doc),
longest AS (
    SELECT doc, max(words) AS longest_match
    FROM (SELECT doc, count(*) + width - 1 AS words FROM hits GROUP BY doc, item, width, start - item_start, stretch)
    GROUP BY doc)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, covered.n_hit IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM docs LEFT JOIN covered USING (doc) LEFT JOIN found USING (doc) LEFT JOIN longest USING (doc)
"""

QUALITY_VERDICTS = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, [source] AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
lines AS MATERIALIZED (
    SELECT doc, host, md5(body) AS digest, line, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_replace(regexp_replace(lower(line), '[\x09-\x0D -/:-@\[-`{-~]', '', 'g'), '[0-9]', '0', 'g') AS form
    FROM (SELECT doc, host, body, unnest(string_split(body, chr(10))) AS line FROM docs)),
frequent AS (
    SELECT host, form
    FROM lines JOIN (SELECT host, count(DISTINCT body) AS host_texts FROM docs GROUP BY host) USING (host)
    WHERE form <> '' GROUP BY host, form, host_texts
    HAVING count(DISTINCT digest) > greatest(5, least(10000, 0.005 * host_texts))),
holders AS (
    SELECT DISTINCT doc, doc_id, host, form, 100 * sum(line_words) OVER (PARTITION BY doc) > 50 * len(words) AS depleted
    FROM lines JOIN frequent USING (host, form) JOIN docs USING (doc, host)),
removed AS (
    SELECT doc, form, true AS is_removed FROM holders
    QUALIFY NOT bool_and(depleted) OVER (PARTITION BY host, form)
        OR rank() OVER (PARTITION BY host, form ORDER BY doc_id NULLS LAST) > 1),
by_line AS (
    SELECT doc, count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
        count(is_removed) AS n_removed_lines,
        coalesce(sum(line_words) FILTER (is_removed), 0)::BIGINT AS n_removed_words
    FROM lines LEFT JOIN removed USING (doc, form) GROUP BY doc),
repeated AS (
    SELECT doc, start
    FROM (SELECT doc, unnest(range(len(words) - 2)) AS start,
        unnest([array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(len(words) - 2)]) AS run FROM docs)
    QUALIFY count(*) OVER (PARTITION BY doc, run) > 1),
by_run AS (
    SELECT doc, count(DISTINCT word) AS repeats
    FROM (SELECT doc, unnest(range(start, start + 3)) AS word FROM repeated) GROUP BY doc)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
    n_removed_lines, n_removed_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept
FROM docs JOIN by_line USING (doc) LEFT JOIN by_run USING (doc)
"""

# Covers only the mention-related columns of the license report.
LICENSE_MENTIONS = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents),
phrases(label, phrase) AS (VALUES
    ('gpl', ['gnu', 'general', 'public', 'license']), ('apache', ['apache', 'license']),
    ('cc-by', ['cc', 'by']), ('mit', ['mit', 'license'])),
places AS (
    SELECT doc, label, unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS start
    FROM docs, phrases)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc) GROUP BY doc, doc_id, n_words
"""

# Texts are hex-encoded, so each byte is two characters.
REPEATED_BYTES = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, hex(encode(coalesce(text, ''))) AS body, strlen(body) // 2 AS n_bytes
    FROM documents),
chunks AS (
    SELECT doc, doc_id, first, substring(body, 2 * first + 1, 2 * 249) AS chunk
    FROM (SELECT *, unnest(range(0, n_bytes - 49, 200)) AS first FROM docs)),
repeated AS (
    SELECT doc, first + step AS start
    FROM (SELECT *, unnest(range(strlen(chunk) // 2 - 49)) AS step FROM chunks)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY substring(chunk, 2 * step + 1, 100))),
spans AS (
    SELECT doc, min(start) AS start, max(start) + 50 AS stop
    FROM (
        SELECT doc, start, count(*) FILTER (opens) OVER (PARTITION BY doc ORDER BY start) AS span
        FROM (SELECT *, start > 50 + lag(start) OVER (PARTITION BY doc ORDER BY start) AS opens FROM repeated))
    GROUP BY doc, span
    UNION ALL SELECT doc, n_bytes, n_bytes FROM docs),
gaps AS (SELECT *, lag(stop, 1, 0) OVER (PARTITION BY doc ORDER BY start) AS kept_from FROM spans)
SELECT doc_id, n_bytes, sum(stop - start)::BIGINT AS n_removed, count(*) - 1 AS n_spans,
    sha256(unhex(string_agg(substring(body, 2 * kept_from + 1, 2 * (start - kept_from)), '' ORDER BY start)))
        AS kept_sha256
FROM docs JOIN gaps USING (doc) GROUP BY doc, doc_id, n_bytes
"""

# Covers only the exact integer columns of the whitened components report, with one row per vector.
EMBEDDING_DEVIATIONS = """
WITH entries AS (
    SELECT vector, vec_id, unnest(range(len(embedding))) AS dimension,
        floor(1024 * unnest(embedding)::DOUBLE)::BIGINT + 100000 AS x
    FROM (SELECT row_number() OVER () AS vector, * FROM embeddings)
    WHERE len([entry FOR entry IN embedding IF isfinite(entry)]) = len(embedding)),
totals AS (SELECT dimension, count(*) AS n, sum(x) AS total FROM entries GROUP BY dimension)
SELECT vec_id, n, sum((n * x - total) * (n * x - total))::BIGINT AS deviation
FROM entries JOIN totals USING (dimension) GROUP BY vector, vec_id, n
"""

GATHERED_TURNS = """
SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns
FROM (SELECT conv_id, turn, [coalesce(role, ''), coalesce(text, '')] AS said FROM conversations)
WHERE conv_id IS NOT NULL GROUP BY conv_id
"""

# Builds the trie from a table or CTE named ``gathered``, which must have the schema of ``GATHERED_TURNS``.
TRIE_NODES = r"""
WITH members AS (
    SELECT conv_id, depth, turns[1 : depth] AS prefix, len(turns) = depth AS ends_here
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM gathered)),
nodes AS MATERIALIZED (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        sha256(coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (ends_here), '')) AS ends_sha256
    FROM members GROUP BY prefix, depth),
families AS (SELECT prefix[1 : depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1),
subtrees AS (
    SELECT prefix[1 : top] AS prefix, count(*) FILTER (n_children IS NULL) AS n_leaves,
        sum((n_convs - 1) * len(regexp_extract_all(coalesce(prefix[-1][2], ''), '[^\x20\x09-\x0D]+'))) AS saved
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN families USING (prefix)) GROUP BY 1)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, coalesce(n_children, 0) AS n_children,
    n_leaves, saved::BIGINT AS saved_tokens, node.ends_sha256
FROM nodes AS node JOIN subtrees USING (prefix) LEFT JOIN families USING (prefix)
LEFT JOIN nodes AS parent ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[1 : node.depth - 1]
"""

CONVERSATION_PREFIXES = f"WITH gathered AS ({GATHERED_TURNS}) FROM ({TRIE_NODES})"
