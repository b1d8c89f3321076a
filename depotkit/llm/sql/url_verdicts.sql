WITH rules(rule_host, rule_path, verdict) AS (
    VALUES
        ('org', '/', 'allow'),
        ('com', '/fr/', 'allow'),
        ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'),
        ('com', '/de/', 'block')
),
addresses AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    page_id,
    host,
    path,
    winner.rule,
    CASE
        WHEN winner.rule IS NOT NULL THEN winner.verdict
        WHEN list_has_any(
            regexp_extract_all(host, '[a-z]+'),
            ['adult', 'bets', 'betting', 'casino', 'pills', 'porn', 'spam', 'viagra', 'xxx']
        ) THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM addresses
LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS winner ON true
