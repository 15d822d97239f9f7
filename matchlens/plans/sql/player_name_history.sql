-- Per player and exact display name: games and first and last start.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
)
SELECT p.puuid AS puuid, p.summonerName AS summoner_name, CAST(count(*) AS BIGINT) AS games,
       min(start) AS first_start, max(start) AS last_start
FROM parts WHERE p.puuid IS NOT NULL AND p.puuid NOT IN ('0', 'A_BOT') AND p.summonerName IS NOT NULL GROUP BY 1, 2
