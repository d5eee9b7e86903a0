SELECT line_id, table_name, reason FROM {{judged_records}} WHERE reason IS NOT NULL
