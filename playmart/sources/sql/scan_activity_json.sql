SELECT * FROM activity_records
