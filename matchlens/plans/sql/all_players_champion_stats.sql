-- Global ('*') and per-player champion measures.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
),
scoped AS (
    SELECT '*' AS scope, p FROM parts
    UNION ALL
    SELECT p.puuid AS scope, p FROM parts WHERE p.puuid IS NOT NULL AND p.puuid NOT IN ('0', 'A_BOT')
),
agg AS (
    SELECT scope, p.championId AS champion_id,
           CAST(count(*) AS BIGINT) AS games,
           CAST(count(*) FILTER (WHERE p.stats.win) AS BIGINT) AS wins,
           CAST(coalesce(sum(p.stats.kills), 0) AS BIGINT) AS kills,
           CAST(coalesce(sum(p.stats.deaths), 0) AS BIGINT) AS deaths,
           CAST(coalesce(sum(p.stats.assists), 0) AS BIGINT) AS assists,
           max(p.stats.totalDamageDealtToChampions) AS best_damage
    FROM scoped GROUP BY 1, 2
)
SELECT scope, champion_id, games, wins, kills, deaths, assists,
       CAST(kills + assists AS DOUBLE) / CASE WHEN deaths <= 0 THEN 1 ELSE deaths END AS kda, best_damage
FROM agg
