-- Per participant: damage relative to the match's top damage and whether it is the top.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
),
rel AS (
    SELECT seq, slot, p.championId AS champion_id, p.stats.totalDamageDealtToChampions AS damage,
           max(p.stats.totalDamageDealtToChampions) OVER (PARTITION BY seq) AS top_damage
    FROM parts
)
SELECT seq, slot, champion_id, damage, top_damage,
       CASE WHEN top_damage > 0 THEN CAST(damage AS DOUBLE) / top_damage END AS ratio,
       coalesce(damage = top_damage, false) AS is_top
FROM rel
