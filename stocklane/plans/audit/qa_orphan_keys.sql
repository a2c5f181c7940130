SELECT subject, value AS orphan_key, n_rows FROM {{foreign_key_counts}} WHERE is_orphan
