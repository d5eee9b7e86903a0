-- Each document's counts of words, symbols, repeated lines and words in repeated windows, and the
-- standard quality rules that it fails.
WITH parts AS (
  SELECT
    doc_id,
    coalesce(text, '') AS body,
    regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
    [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
),
places AS (
  SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM parts
),
windows AS (
  SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
  FROM places
  WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
  SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
  FROM (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (
      FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    )
  )
  GROUP BY doc_id
),
-- Common function words of English, German, French and Spanish.
stop_words AS (
  SELECT unnest(regexp_extract_all('
    the of and to a in is that it for was on with as be by this are at from
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur au
    el y los del se las por una con no su para al', '\S+')) AS word
),
stops AS (
  SELECT doc_id, count(*) AS n_stop_words
  FROM places
  WHERE word IN (FROM stop_words UNION SELECT upper(word[1]) || word[2:] FROM stop_words)
  GROUP BY doc_id
),
counts AS (
  SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    coalesce(n_stop_words, 0) AS n_stop_words,
    len(lines) AS n_lines,
    len([1 FOR line IN lines IF regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]')]) AS n_bullets,
    len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) AS n_ellipses
  FROM parts LEFT JOIN repeated USING (doc_id) LEFT JOIN stops USING (doc_id)
),
judged AS (
  SELECT
    *,
    concat_ws(
      ',',
      CASE WHEN n_words < 50 THEN 'n_words' END,
      CASE WHEN word_chars NOT BETWEEN 3 * greatest(n_words, 1) AND 12 * n_words
        THEN 'mean_word_length' END,
      CASE WHEN 10 * n_symbols > n_words THEN 'symbol_ratio' END,
      CASE WHEN 50 * n_stop_words < greatest(n_words, 1) THEN 'stop_word_ratio' END,
      CASE WHEN 2 * n_repeat_words > n_words THEN 'repeat_word_ratio' END,
      CASE WHEN 2 * n_dup_lines > n_lines THEN 'dup_line_ratio' END,
      CASE WHEN 10 * n_bullets > 9 * n_lines THEN 'bullet_line_ratio' END,
      CASE WHEN 10 * n_ellipses > 3 * n_lines THEN 'ellipsis_line_ratio' END
    ) AS failed_rules
  FROM counts
)
SELECT
  doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
  n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
  failed_rules = '' AS kept,
  failed_rules
FROM judged
