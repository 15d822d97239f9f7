-- Per champion: wins, games, win rate, catalogue-or-stored name and smallest platform.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
),
agg AS (
    SELECT p.championId AS champion_id,
           CAST(count(*) FILTER (WHERE p.stats.win) AS BIGINT) AS wins,
           CAST(count(*) AS BIGINT) AS games,
           min(p.championName) AS stored_name,
           min(platform) AS platform
    FROM parts GROUP BY 1
)
SELECT a.champion_id, coalesce(c.name, a.stored_name) AS champion, a.platform, a.wins, a.games,
       CAST(a.wins AS DOUBLE) / a.games AS win_rate
FROM agg a LEFT JOIN champions c ON c.champion_id = a.champion_id
