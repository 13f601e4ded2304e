-- Parsed click deliveries: the user name and the first action, null when not a JSON object.
SELECT DISTINCT delivery_id, received_at,
  j->>'$.user.username' AS user_id, j->'$.actions[0]'->>'$.value' AS answer,
  j->'$.actions[0]'->>'$.action_ts' AS action_ts
FROM (SELECT delivery_id, received_at,
             CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
      FROM bot_actions)
