SELECT
    * EXCLUDE (source_file)
      RENAME (usage AS cpu_usage, memory_user AS memory_used,
              free AS storage_free, total AS storage_total)
FROM samples_raw
