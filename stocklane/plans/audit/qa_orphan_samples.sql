SELECT subject, orphan_key,
       row_number() OVER (PARTITION BY subject ORDER BY orphan_key)::INTEGER AS sample_rank, n_rows
FROM {{qa_orphan_keys}}
QUALIFY sample_rank <= 10
