SELECT customer_id, round(amount, 2)::DOUBLE AS total_order_value
FROM {customer_values}
ORDER BY round(amount, 2) DESC, customer_id
LIMIT 10
