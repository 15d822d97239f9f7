-- Per champion: games and best damage in one game.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
)
SELECT p.championId AS champion_id, CAST(count(*) AS BIGINT) AS games,
       max(p.stats.totalDamageDealtToChampions) AS best_damage
FROM parts GROUP BY 1
