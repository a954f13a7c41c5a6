-- The channels that occur in the transactions.
SELECT DISTINCT sales_channel_id FROM raw_transactions WHERE sales_channel_id IS NOT NULL
