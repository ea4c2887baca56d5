WITH pages AS (
    SELECT DISTINCT ON (page_id) * FROM landed_pages
    WHERE kind = 'list' AND status = 200 AND coalesce(body, '') <> ''
        AND (source = 'jobkorea' OR coalesce(json_valid(body), false))
),
json_refs AS (
    SELECT page_id, CAST(i AS INTEGER) AS position, source, body ->> ('$.data[' || (i - 1) || '].id') AS pid
    FROM pages, range(1, CAST(coalesce(json_array_length(body, '$.data'), 0) AS BIGINT) + 1) r(i)
    WHERE source IN ('wanted', 'remember')
),
cards AS (
    SELECT page_id, regexp_extract_all(body ->> 'innerHTML', '<[^>]*class="[^"]*\bitem_recruit\b[^"]*"[^>]*>') AS tags
    FROM pages WHERE source = 'saramin'
),
card_refs AS (
    SELECT page_id, CAST(generate_subscripts(tags, 1) AS INTEGER) AS position, unnest(tags) AS tag FROM cards
),
links AS (
    SELECT page_id, regexp_extract_all(body, '<a\s[^>]*href="[^"]*/Recruit/GI_Read/([^"?]*)', 1) AS ids
    FROM pages WHERE source = 'jobkorea'
),
link_refs AS (
    SELECT page_id, CAST(generate_subscripts(ids, 1) AS INTEGER) AS position, unnest(ids) AS raw_id FROM links
)
SELECT page_id, position, source,
    CASE source WHEN 'wanted' THEN 'https://www.wdjobs.example/wd/' ELSE 'https://career.rmbapp.example/job/postings/' END || pid AS url
FROM json_refs
UNION ALL
SELECT page_id, position, 'saramin',
    CASE WHEN coalesce(regexp_extract(tag, 'value="([^"]*)"', 1), '') = '' THEN ''
        ELSE 'https://www.srmrecruit.example/zf_user/jobs/relay/view?rec_idx=' || regexp_extract(tag, 'value="([^"]*)"', 1) END
FROM card_refs
UNION ALL
SELECT page_id, position, 'jobkorea',
    CASE WHEN regexp_full_match(raw_id, '[0-9]+') THEN 'https://www.jkcareer.example/Recruit/GI_Read/' || raw_id ELSE '' END
FROM link_refs
