-- Counted participants of every aram match of every tracked player.
WITH aram AS (SELECT * FROM matches WHERE queue IN (SELECT queue_id FROM queues WHERE queue_group = 'aram')),
parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM aram m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
),
anchor AS (
    SELECT t.id AS anchor_id, x.seq, arg_min(x.p.side, x.slot) AS side
    FROM parts x JOIN tracked t ON x.p.puuid = t.puuid GROUP BY 1, 2
),
co AS (
    SELECT a.anchor_id, x.seq, x.slot, x.p.puuid AS puuid, x.p.summonerName AS summoner_name,
           x.p.side = a.side AS same_team, x.p.stats.win AS win
    FROM anchor a JOIN parts x ON x.seq = a.seq
    WHERE NOT coalesce(x.p.isBot, false) AND x.p.puuid IS NOT NULL AND x.p.puuid NOT IN ('0', 'A_BOT')
)
SELECT * FROM co
