-- Matches created strictly between 2024-03-01 and 2024-09-01 (UTC midnights).
SELECT seq, id, creation FROM matches
WHERE creation > epoch(TIMESTAMPTZ '2024-03-01 00:00:00+00') AND creation < epoch(TIMESTAMPTZ '2024-09-01 00:00:00+00')
