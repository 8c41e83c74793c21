"""Reference DuckDB SQL for the expected results of the corpus queries, run over views named after the tables."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct(list_transform(
        range(1, if(len(words) = 0, 1, greatest(len(words) - 1, 2))),
        lambda start: concat_ws(' ', words[start], words[start + 1], words[start + 2])))) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS representative_id
FROM sets
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL)
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM referring
"""

QUALITY_VERDICTS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest(list_transform(range(1, len(words) - 1), lambda place: words[place : place + 2])) AS phrase
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), drawn AS (
    SELECT doc_id, max(toxic::BOOLEAN) AS toxic FROM labels WHERE doc_id IS NOT NULL AND toxic IS NOT NULL
    GROUP BY doc_id ORDER BY md5(doc_id::VARCHAR) LIMIT 10000
), labelled AS MATERIALIZED (
    SELECT doc_id, toxic, words,
        list_sort(list_distinct(list_transform(range(1, greatest(len(words) - 1, 2)),
            lambda start: md5(concat_ws(' ', words[start], words[start + 1], words[start + 2])))))[:32] AS sketch
    FROM (
        SELECT min(doc_id) AS doc_id, max(toxic) AS toxic, regexp_extract_all(lower(text), '\p{L}+') AS words
        FROM documents JOIN drawn USING (doc_id) WHERE text IS NOT NULL GROUP BY text
    )
), links AS MATERIALIZED (
    SELECT pairs.doc_id, min(earlier_id) AS earlier_id
    FROM (
        SELECT DISTINCT doc_id, min(doc_id) OVER (PARTITION BY toxic, hash) AS earlier_id
        FROM (SELECT doc_id, toxic, unnest(sketch) AS hash FROM labelled)
    ) AS pairs JOIN labelled a ON a.doc_id = pairs.doc_id JOIN labelled b ON b.doc_id = earlier_id
    WHERE earlier_id < pairs.doc_id
        AND 2 * len(list_intersect(a.sketch, b.sketch)) > greatest(len(a.sketch), len(b.sketch))
    GROUP BY pairs.doc_id
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM labelled
    UNION
    SELECT reached.doc_id, earlier_id FROM reached JOIN links ON reached.other_id = links.doc_id
), uses AS (
    SELECT DISTINCT original_id, toxic, unnest(words) AS word
    FROM labelled JOIN (SELECT doc_id, min(other_id) AS original_id FROM reached GROUP BY doc_id) USING (doc_id)
), votes AS (
    SELECT word, count_if(toxic) AS n_toxic, n_toxic - 3 * count_if(NOT toxic) AS lead, count(*) + 2 AS evidence
    FROM uses GROUP BY word
), weights AS (
    SELECT word, max(weight) AS weight
    FROM (
        SELECT word, 1000 * lead * lead // (evidence * evidence) AS weight FROM votes WHERE n_toxic >= 5 AND lead > 0
        UNION ALL SELECT unnest([
            'bastard', 'clown', 'cretin', 'disgusting', 'dumbass', 'idiot', 'imbecile', 'jerk', 'loser',
            'moron', 'pathetic', 'scum', 'scumbag', 'stupid', 'trash', 'worthless']), 500
    )
    GROUP BY word
), abuse AS (
    SELECT doc_id, sum(weight) AS points
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS word FROM texts)
    JOIN weights USING (word) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '[^\p{L}\p{M}\x20\x09-\x0D]')) AS n_non_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
        coalesce(points, 0) AS abuse_score
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN abuse USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND word_chars BETWEEN 2 * n_words AND 12 * n_words AND 10 * n_symbols <= n_words
        AND 2 * n_dup_lines <= n_lines AND 2 * greatest(n_non_letters, n_capitals) <= word_chars
        AND (abuse_score < 900 OR 2 * abuse_score < n_words) AS kept
FROM measured
"""

RENDERED_CHATS = """
WITH turns AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, sha256(text)) AS place
    FROM (
        SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
        FROM conversations WHERE conv_id IS NOT NULL
    )
), wholes AS (
    SELECT conv_id, list((role, text) ORDER BY place) AS said FROM turns GROUP BY conv_id
), superseded AS (
    SELECT a.conv_id FROM wholes a JOIN wholes b ON a.said[1] = b.said[1]
    WHERE a.said = b.said[1 : len(a.said)] AND (len(a.said) < len(b.said) OR a.conv_id > b.conv_id)
), rendered AS (
    SELECT *, 0 AS part,
        '<|im_start|>' || role || chr(10) AS head, text || '<|im_end|>' || chr(10) AS body
    FROM turns ANTI JOIN superseded USING (conv_id)
), placed AS (
    SELECT *, (sum(length(head || body)) OVER (PARTITION BY conv_id, part ORDER BY place))::BIGINT AS reach
    FROM rendered
)
SELECT conv_id, part, count(*) AS n_turns, string_agg(head || body, '' ORDER BY place) AS text,
    coalesce(list({'start': reach - length(body), 'end': reach} ORDER BY place) FILTER (role = 'assistant'), [])
        AS reply_spans,
    bool_or(regexp_matches(role || chr(10) || placed.text, '<[|]im_(start|end)[|]>')) AS has_markers
FROM placed
GROUP BY conv_id, part
"""

DEDUPLICATED_PASSAGES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word,
        unnest(list_transform(
            range(1, len(words) - 18), lambda start: array_to_string(words[start : start + 19], ' '))) AS phrase
    FROM worded
), windows AS (
    SELECT *, phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS again
    FROM places
), judged AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM windows
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_HITS = r"""
WITH worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE doc_id IS NULL AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda place: array_to_string(words[place : place + width - 1], ' '))) AS phrase
    FROM worded, widths
    WHERE doc_id IS NOT NULL OR width = least(len(words), 10)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT a.doc_id, b.item_id, unnest(range(a.start, a.start + a.width)) AS place
        FROM windows a JOIN windows b USING (phrase) WHERE a.doc_id IS NOT NULL AND b.doc_id IS NULL
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
"""

_KMEANS_ASSIGN_STEP = """
nearest{round} AS MATERIALIZED (
    SELECT row_no, part, points.v, min({{
        'error': (list_inner_product(points.v, points.v) - 2 * list_inner_product(points.v, book.v)
            + list_inner_product(book.v, book.v))::BIGINT,
        'entry': entry}}) AS best
    FROM points JOIN book{round} AS book USING (part) GROUP BY ALL
)"""

_KMEANS_UPDATE_STEP = """
book{next} AS MATERIALIZED (
    SELECT part, entry, coalesce(moved.v, book.v) AS v
    FROM book{round} AS book LEFT JOIN (
        SELECT part, entry, list(mean ORDER BY place) AS v
        FROM (
            SELECT part, entry, place, floor(sum(x) / count(*)) AS mean
            FROM (SELECT part, best.entry AS entry, unnest(v) AS x, unnest(range(len(v))) AS place FROM nearest{round})
            GROUP BY ALL
        )
        GROUP BY ALL
    ) AS moved USING (part, entry)
),"""

_KMEANS_ITERATIONS_SQL = "".join(
    f"{_KMEANS_ASSIGN_STEP},{_KMEANS_UPDATE_STEP}".format(round=n, next=n + 1)
    for n in range(4)
)

EMBEDDING_CODES = f"""
WITH kept AS MATERIALIZED (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS whole,
        row_number() OVER (ORDER BY vec_id NULLS LAST, embedding) - 1 AS row_no
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), points AS MATERIALIZED (
    SELECT row_no, part, whole[part * len(whole) // 4 + 1 : (part + 1) * len(whole) // 4] AS v
    FROM kept, range(4) AS parts(part)
), book0 AS (
    SELECT part, row_no AS entry, v FROM points WHERE row_no < 256
),{_KMEANS_ITERATIONS_SQL}{_KMEANS_ASSIGN_STEP.format(round=4)}, coded AS (
    SELECT row_no, string_agg(printf('%02x', best.entry), '' ORDER BY part) AS code, sum(best.error)::BIGINT AS error
    FROM nearest4 GROUP BY row_no
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(v::BIGINT[], ','), ',' ORDER BY part, entry)) FROM book4)
        AS codebooks_sha256
FROM kept JOIN coded USING (row_no)
"""
