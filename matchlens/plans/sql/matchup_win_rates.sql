-- Per champion pair: pairs, wins of the first and its rate.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
),
pairs AS (
    SELECT a.seq, a.slot, b.slot AS opponent_slot, a.p.championId AS champion_id,
           b.p.championId AS opponent_champion_id, a.p.stats.win AS win
    FROM parts a JOIN parts b ON a.seq = b.seq
    WHERE a.p.side IS NOT NULL AND b.p.side IS NOT NULL AND a.p.side <> b.p.side
)
SELECT champion_id, opponent_champion_id, CAST(count(*) AS BIGINT) AS games,
       CAST(count(*) FILTER (WHERE win) AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE win) AS DOUBLE) / count(*) AS win_rate
FROM pairs GROUP BY 1, 2
