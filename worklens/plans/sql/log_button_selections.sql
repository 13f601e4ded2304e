SELECT delivery_id, make_timestamp(epoch_us(received_at)) AS received_at, user_id, answer FROM ({{click_rows}})
WHERE user_id IS NOT NULL AND answer IS NOT NULL
