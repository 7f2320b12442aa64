SELECT DISTINCT contact_id, transaction_id, campaign, customer_id, amount
FROM campaign_contacts
JOIN shop_transactions USING (customer_id)
WHERE NOT is_holdout AND amount > 0
  AND received_at > contacted_at AND received_at <= contacted_at + INTERVAL 168 HOURS
