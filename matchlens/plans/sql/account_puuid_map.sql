-- Account id -> puuid of its latest (seq, slot) non-bot occurrence.
WITH parts AS (
    SELECT m.seq, m.id, m.platform, m.queue, m.start, CAST(r.i - 1 AS INTEGER) AS slot, m.participants[r.i] AS p
    FROM matches m, range(1, coalesce(len(m.participants), 0) + 1) r(i)
),
usable AS (
    SELECT p.accountId AS account_id, p.puuid AS puuid,
           row_number() OVER (PARTITION BY p.accountId ORDER BY seq DESC, slot DESC) AS rn
    FROM parts
    WHERE NOT (coalesce(p.accountId = '0', false) OR coalesce(p.isBot, false))
      AND coalesce(length(p.accountId), 0) > 0 AND coalesce(length(p.puuid), 0) > 0
)
SELECT account_id, puuid FROM usable WHERE rn = 1
