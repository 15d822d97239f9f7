-- Matches whose queue belongs to the ranked or aram group.
SELECT seq, id, platform, queue FROM matches
WHERE queue IN (SELECT queue_id FROM queues WHERE queue_group IN ('ranked', 'aram'))
