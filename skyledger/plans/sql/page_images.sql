-- Knows only the common named entities, and script and style as text elements.
WITH pages AS (
    SELECT DISTINCT run_id, page_rank, regexp_extract_all(html,
        '(?is)<!--.*?-->|<script\b.*?</script|<style\b.*?</style'
        || '|<[a-z](?:=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>') AS markup
    FROM chart_pages
), images AS (
    SELECT run_id, page_rank,
           [regexp_extract_all(tag[5:], '[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?')
            FOR tag IN markup IF regexp_matches(tag, '(?i)^<img[\s/]')] AS attribute_lists,
           [[a FOR a IN attributes IF regexp_matches(a, '(?i)^src(\s*=|$)')][1]
            FOR attributes IN attribute_lists] AS first_sources,
           [regexp_replace(a, '(?is)^src\s*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3')
            FOR a IN first_sources IF a IS NOT NULL] AS sources
    FROM pages
), numbered AS (
    SELECT run_id, page_rank, generate_subscripts(sources, 1)::INT - 1 AS img_pos,
           unnest(sources) AS encoded
    FROM images
)
SELECT run_id, page_rank, img_pos,
       coalesce(array_to_string([
           CASE WHEN piece SIMILAR TO '&#\d+;' THEN chr(piece[3:-2]::INT)
                WHEN piece SIMILAR TO '&#x[0-9a-fA-F]+;' THEN chr(('0' || piece[3:-2])::INT)
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"',
                                   '&eacute;': 'é'}[piece], piece) END
           FOR piece IN regexp_extract_all(encoded, '&#?\w+;|&|[^&]+')], ''), '') AS src
FROM numbered
