WITH newest AS {{newest_snapshot_rows}}
SELECT * FROM {{merged_users:newest}}
