-- Stored rows with a non-bot participant lacking a puuid.
SELECT CAST(count(*) AS BIGINT) AS matches FROM matches
WHERE coalesce(len(list_filter(participants, lambda x:
    NOT (coalesce(x.accountId = '0', false) OR coalesce(x.isBot, false)) AND x.puuid IS NULL)), 0) > 0
