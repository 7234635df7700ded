-- Every table, row and cell of every page, with its range of tokens and its clean text.
-- uses: unique_captures
WITH split AS (
    SELECT capture_id, regexp_extract_all(
        html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<(?:"[^"]*"|[^>"])*>|[^<]+'
    ) AS tokens
    FROM unique_captures
), tokens AS (
    SELECT capture_id, position, token, if(token LIKE '<%', '', token) AS text
    FROM (
        SELECT capture_id, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token
        FROM split
    )
), page_texts AS (
    SELECT capture_id, string_agg(text, '' ORDER BY position) AS page_text FROM tokens GROUP BY ALL
), tags AS (
    SELECT capture_id, position, token,
           lower(regexp_extract(token, '(?i)^</?(table|tr|td|th)[\s>]', 1)) AS tag,
           if(token LIKE '</%', -1, 1) AS step,
           sum(length(text)) OVER (PARTITION BY capture_id ORDER BY position)::BIGINT AS text_before
    FROM tokens
    QUALIFY tag <> ''
), levelled AS (
    SELECT *, sum(step) OVER (PARTITION BY capture_id, tag ORDER BY position)
              - least(step, 0) AS level
    FROM tags
), paired AS (
    SELECT *, lead(position) OVER siblings AS closed, lead(text_before) OVER siblings AS text_end
    FROM levelled
    WINDOW siblings AS (PARTITION BY capture_id, tag, level ORDER BY position)
    QUALIFY step = 1
)
SELECT capture_id, tag, position AS opened, closed,
       regexp_extract(token, '\sid="([^"]*)"', 1) AS id,
       substr(page_text, text_before + 1, text_end - text_before)
           .replace('&nbsp;', chr(160)).replace('&lt;', '<').replace('&gt;', '>')
           .replace('&amp;', '&')
           .regexp_replace('^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS text
FROM paired JOIN page_texts USING (capture_id)
