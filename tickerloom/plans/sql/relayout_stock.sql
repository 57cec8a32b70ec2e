SELECT * FROM {{table_upsert}}
