"""Jobs over the raw tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder holding the raw parquet tables (user_purchases,
app_events, purchase_feed, csv_lines, orders). Jobs build lazy plans; jobs
that publish tables write below the session's checkpoint folder and return
what they wrote, read back.
"""
