-- Per champion: games, summed and per-game kills, deaths, assists and KDA as a ratio of sums.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
),
agg AS (
    SELECT p.championId AS champion_id, CAST(count(*) AS BIGINT) AS games,
           CAST(coalesce(sum(p.stats.kills), 0) AS BIGINT) AS kills,
           CAST(coalesce(sum(p.stats.deaths), 0) AS BIGINT) AS deaths,
           CAST(coalesce(sum(p.stats.assists), 0) AS BIGINT) AS assists, min(p.championName) AS stored_name
    FROM parts GROUP BY 1
)
SELECT a.champion_id, coalesce(c.name, a.stored_name) AS champion, games, kills, deaths, assists,
       CAST(kills AS DOUBLE) / games AS avg_kills, CAST(deaths AS DOUBLE) / games AS avg_deaths,
       CAST(assists AS DOUBLE) / games AS avg_assists,
       CAST(kills + assists AS DOUBLE) / CASE WHEN deaths <= 0 THEN 1 ELSE deaths END AS kda
FROM agg a LEFT JOIN champions c ON c.champion_id = a.champion_id
