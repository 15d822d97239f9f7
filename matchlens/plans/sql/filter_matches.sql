-- Matches on the EUW platform in queue 450 with start inside [1704067200, 1767139200].
SELECT seq, id, platform, queue FROM matches
WHERE platform = (SELECT platform FROM platforms WHERE region = 'EUW')
  AND queue = 450 AND start >= 1704067200 AND start <= 1767139200
