SELECT * EXCLUDE (has_order) FROM {raw_lines_with_order_check} WHERE has_order
