-- Per champion: games, top-damage games, their share and the mean damage ratio.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
),
rel AS (
    SELECT seq, slot, p.championId AS champion_id, p.stats.totalDamageDealtToChampions AS damage,
           max(p.stats.totalDamageDealtToChampions) OVER (PARTITION BY seq) AS top_damage
    FROM parts
),
r AS (
    SELECT champion_id, CASE WHEN top_damage > 0 THEN CAST(damage AS DOUBLE) / top_damage END AS ratio,
           coalesce(damage = top_damage, false) AS is_top
    FROM rel
)
SELECT champion_id, CAST(count(*) AS BIGINT) AS games, CAST(count(*) FILTER (WHERE is_top) AS BIGINT) AS top_games,
       CAST(count(*) FILTER (WHERE is_top) AS DOUBLE) / count(*) AS top_share, avg(ratio) AS avg_relative
FROM r GROUP BY 1
