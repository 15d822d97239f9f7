-- Per tracked row and snapshot: entries before the first one equal to the cursor.
WITH h AS (SELECT DISTINCT * FROM history),
e AS (
    SELECT t.id AS tracked_id, h.snapshot, h.puuid, h.position, h.platform, h.match_id, t.last_updated_match_id AS cursor
    FROM h JOIN tracked t ON t.puuid = h.puuid
),
s AS (SELECT tracked_id, snapshot, min(position) AS stop FROM e WHERE CAST(match_id AS VARCHAR) = cursor GROUP BY 1, 2)
SELECT e.tracked_id, e.snapshot, e.puuid, e.position, e.platform, e.match_id
FROM e LEFT JOIN s USING (tracked_id, snapshot)
WHERE s.stop IS NULL OR e.position < s.stop
