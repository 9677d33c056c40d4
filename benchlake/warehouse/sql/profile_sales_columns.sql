SELECT column_name, profile.*
FROM (SELECT {'row_count': count(*), 'null_count': count(*) - count(COLUMNS(*)), 'distinct_count': count(DISTINCT COLUMNS(*)),
              'min_value': min(COLUMNS(*))::VARCHAR, 'max_value': max(COLUMNS(*))::VARCHAR}
      FROM channel_sales)
UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
