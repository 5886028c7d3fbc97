"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from spindlewatch.llm.quality import STOP_WORDS

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT row_no, place, n_words,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM placed
), repeated AS (
    SELECT row_no, place FROM windows WHERE place + 7 <= n_words
    QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS covered_words
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY row_no
), counted AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
           len([word FOR word IN words IF regexp_matches(word, '\pL')]) AS n_letter_words,
           len([word FOR word IN words IF lower(word) IN {tuple(STOP_WORDS)}]) AS n_stop_words,
           len(list_filter(list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) AS n_echo_words,
           coalesce(covered_words, 0) AS n_repeat_words,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (row_no)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeated_passages' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
        CASE WHEN 100 * n_symbols > 10 * n_words THEN 'symbols' END,
        CASE WHEN 100 * n_capitals > 40 * word_chars THEN 'capitals' END,
        CASE WHEN 100 * n_letter_words < 70 * n_words THEN 'few_letters' END,
        CASE WHEN 100 * n_echo_words > 30 * n_words THEN 'stutter' END,
        CASE WHEN n_words >= 50 AND 100 * n_stop_words < 4 * n_words THEN 'few_stop_words' END,
        CASE WHEN 100 * n_dup_lines > 50 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 100 * n_bullet_lines > 90 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 100 * n_ellipsis_lines > 30 * n_lines THEN 'cut_off_lines' END) AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, arg_min(coalesce(text, ''), sha256(coalesce(text, ''))) AS body
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), split AS (
    SELECT doc_id, regexp_extract_all(
        translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM texts
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT *, list(word) OVER five AS shingle FROM placed
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))
    WHERE place = 1 OR place + 4 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT doc_id, target FROM reachable JOIN links ON source = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM reachable JOIN sizes USING (doc_id) GROUP BY ALL
"""

BENCHMARK_SEARCH = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, 0 AS row_no, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, row_number() OVER (), text FROM documents
), terms AS (
    SELECT is_item, id, row_no, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts WHERE id IS NOT NULL
), postings AS (
    SELECT id AS doc_id, row_no, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY row_no) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, row_no, term
), corpus AS (
    SELECT count(DISTINCT row_no) AS n_documents, sum(tf) AS n_terms FROM postings
), scored AS (
    SELECT item_id, doc_id, sum(floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * n_documents // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id, row_no
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
