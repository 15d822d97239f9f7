-- id aligned to matchId where both exist and differ.
SELECT seq, CASE WHEN matchId IS NOT NULL AND id IS NOT NULL AND id <> matchId THEN matchId ELSE id END AS id, matchId
FROM matches
