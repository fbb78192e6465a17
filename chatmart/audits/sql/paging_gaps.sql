-- The pages whose promised follower never landed.
SELECT DISTINCT 'history' AS endpoint, fetch_seq, export_id, channel_id AS request_id,
    messages[-1].ts AS resume_from
FROM history_pages p
WHERE ok AND has_more AND NOT EXISTS (
    SELECT 1 FROM history_pages f
    WHERE f.ok AND f.export_id = p.export_id AND f.channel_id = p.channel_id
        AND f.latest = p.messages[-1].ts AND f.fetch_seq <> p.fetch_seq)
UNION ALL
SELECT DISTINCT 'stars', fetch_seq, export_id, member_id, CAST(page_no + 1 AS VARCHAR)
FROM star_pages p
WHERE ok AND page_no < paging.pages AND NOT EXISTS (
    SELECT 1 FROM star_pages f
    WHERE f.ok AND f.export_id = p.export_id AND f.member_id = p.member_id AND f.page_no = p.page_no + 1)
