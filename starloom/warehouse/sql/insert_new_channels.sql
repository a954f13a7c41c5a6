-- The stored and the new channels, without the new keys, whose values are free.
SELECT sales_channel_id, channel_sk AS stored_sk, channel_sk IS NULL AS inserted
FROM (SELECT DISTINCT sales_channel_id FROM raw_transactions WHERE sales_channel_id IS NOT NULL)
FULL JOIN dim_channel USING (sales_channel_id)
