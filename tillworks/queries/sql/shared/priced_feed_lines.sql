-- One copy of each line message, with its exact net revenue.
WITH shop_order_items AS (SELECT DISTINCT * FROM item_feed)
SELECT * FROM {priced_lines}
