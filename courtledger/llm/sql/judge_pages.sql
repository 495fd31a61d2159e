WITH parts AS (
    SELECT page_id, unnest(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['written', 'path', 'query']))
    FROM pages
), urls AS (
    SELECT *, translate(written, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host FROM parts
), sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), fits AS (
    SELECT page_id, site || prefix AS rule, verdict, NULL::VARCHAR AS pattern
    FROM urls JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    UNION ALL
    SELECT page_id, NULL, 'block', word
    FROM urls JOIN unnest(string_split('adult porn xxx casino poker bets pills viagra spam ads adserver', ' ')) t(word)
        ON regexp_matches(host, '(^|[.-])' || word || '($|[.:-])')
    UNION ALL
    SELECT page_id, NULL, 'block', '*' || part || '*'
    FROM urls JOIN unnest(['/wp-login.php', '/wp-admin/', '/xmlrpc.php', '/cgi-bin/', '?replytocom=']) t(part)
        ON contains(host || path || query, part)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM urls LEFT JOIN fits USING (page_id)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC NULLS LAST, length(pattern) DESC, pattern) = 1
