"""DuckDB reference SQL that computes the expected corpus query results independently of the Spark code.

The statements assume `doc_id` is unique, and are intended for tables small enough for all-pairs comparison.
"""

from lakesteward.llm.quality import ALL_STOP_WORDS

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated)
    GROUP BY doc_id
), spellings AS (
    SELECT unnest([word, upper(word), upper(word[1]) || word[2:]]) AS word FROM unnest({list(ALL_STOP_WORDS)}) t(word)
), stops AS (
    SELECT doc_id, count(*) AS n FROM placed SEMI JOIN spellings USING (word) GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
        concat_ws(',',
            CASE WHEN n_words < 50 THEN 'length' END,
            CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
            CASE WHEN 10 * n_symbols > n_words THEN 'symbols' END,
            CASE WHEN 50 * coalesce(stops.n, 0) < n_words THEN 'stop_words' END,
            CASE WHEN 2 * n_dup_lines > len(lines) THEN 'repeated_lines' END,
            CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END) AS failed_rules
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM measures
"""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BACKOFF_SCORES = f"""
WITH split AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), ngrams AS (
    SELECT doc_id, place, word, lag(word) OVER w AS second, lag(word, 2) OVER w AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place, greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS total,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigrams,
        count(second) OVER (PARTITION BY word, second)
            - count(second) OVER (PARTITION BY word, second, doc_id) AS bigrams,
        count(third) OVER (PARTITION BY word, second, third)
            - count(third) OVER (PARTITION BY word, second, third, doc_id) AS trigrams
    FROM ngrams
), scored AS (
    SELECT doc_id, sign(unigrams) + sign(bigrams) + sign(trigrams) AS matched,
        pow(0.4::DOUBLE, least(place, 3) - matched) * CASE matched
            WHEN 3 THEN trigrams / lag(bigrams) OVER w
            WHEN 2 THEN bigrams / lag(unigrams) OVER w
            ELSE greatest(unigrams, 1) / total END AS score
    FROM elsewhere WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
    pow(10, -avg(log10(score))) AS perplexity, count(*) FILTER (matched = 1) AS n_unigram_words,
    count(*) FILTER (matched = 2) AS n_bigram_words, count(*) FILTER (matched = 3) AS n_trigram_words
FROM split LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_OVERLAP = f"""
WITH split AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id, width, unnest([words[head:head + width - 1] FOR head IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), placed AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
        AS onward
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), phrases AS (
    SELECT doc_id, place, onward[1:width] AS phrase FROM placed, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, place + unnest(range(width)) AS place FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), placed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), spread AS (
    SELECT content, content != '' AND count(DISTINCT source) >= 10 AS shared FROM placed GROUP BY content
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT shared), '') AS text,
        count(*) FILTER (shared) AS n_removed_lines
    FROM placed JOIN spread USING (content) GROUP BY doc_id
)
SELECT doc_id, text, coalesce(len(lines), 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM split LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
            AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM split
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""
