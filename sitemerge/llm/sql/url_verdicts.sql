WITH urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://[^?#]*([^#]*)', 1) AS query
    FROM pages
),
site_rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
judged AS (
    SELECT *, (
        SELECT arg_max({'rule': r.host || r.path, 'verdict': r.verdict}, length(r.host || r.path))
        FROM site_rules r
        WHERE ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
    ) AS longest
    FROM urls u
)
-- The globs are stated for URLs that are spelt canonically already.
SELECT page_id, host, path, longest.rule AS rule,
    coalesce(longest.verdict, CASE WHEN regexp_matches(host || path || query,
        '(?s)^([^/?]*\.)?ads[.-]|/wp-admin/|/login($|\?)|\?.*sessionid=|^[^/?]*/.*\.(exe|zip|mp.)($|\?)'
    ) THEN 'block' ELSE 'allow' END) AS verdict
FROM judged
