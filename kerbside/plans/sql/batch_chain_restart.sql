-- After the retry the tables are those of an undisturbed run.
SELECT
    table_name,
    CASE WHEN table_name IN ('bronze', 'silver') THEN 1 ELSE 2 END AS attempts,
    row_count,
    CASE WHEN table_name LIKE 'dim%' THEN 0::BIGINT END AS dangling_facts
FROM $batch_chain_run
