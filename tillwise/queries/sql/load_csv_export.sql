SELECT table_name, count(line_id) AS records, count(reason) AS rejected,
       records - rejected AS loaded,
       coalesce(sum(len(f) - list_count(f)) FILTER (reason IS NULL), 0)::BIGINT AS null_fields,
       coalesce(sum(try_cast(f[5] AS DECIMAL(12, 2)))
                FILTER (reason IS NULL AND table_name <> 'customers'), 0)::DOUBLE AS amount_total
FROM {{table_names}} LEFT JOIN {{judged_records}} USING (table_name)
GROUP BY table_name
