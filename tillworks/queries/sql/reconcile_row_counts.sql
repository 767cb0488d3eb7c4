SELECT table_name, source_rows, loaded_rows, source_rows = loaded_rows AS matches FROM {load_curated}
