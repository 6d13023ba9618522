-- All tables of the warehouse and the allow-listed ones of the master database.
SELECT DISTINCT schema_name, table_name, database_name,
       '[' || database_name || '].[' || schema_name || '].[' || table_name || ']' AS full_name
FROM table_files
WHERE lower(rtrim(object_type, ' ')) = 'u'
  AND (lower(rtrim(database_name, ' ')) = 'warehouse'
       OR lower(rtrim(database_name, ' ')) = 'master'
          AND lower(rtrim(table_name, ' '))
              IN ('__efmigrationshistory', 'control', 'model_import', 'model_control'))
