-- Each page with the longest starter rule that fits its host and path.
with rules(verdict, host, path) as (
    values ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), addresses as (
    select row_number() over () as position, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) as path
    from pages
)
select page_id, a.host, a.path, r.host || r.path as rule, coalesce(r.verdict, 'allow') as verdict
from addresses a
left join rules r on ends_with('.' || a.host, '.' || r.host) and starts_with(a.path, r.path)
qualify row_number() over (partition by position order by length(r.host || r.path) desc) = 1
