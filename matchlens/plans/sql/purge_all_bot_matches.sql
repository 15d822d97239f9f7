-- Stored rows that keep at least one participant not flagged a bot.
SELECT seq, id FROM matches
WHERE coalesce(len(list_filter(participants, lambda x: NOT coalesce(x.isBot, false))), 0) > 0
