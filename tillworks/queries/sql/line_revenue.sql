SELECT * EXCLUDE (amount), amount::DOUBLE AS revenue FROM {priced_lines}
