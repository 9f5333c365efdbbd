SELECT subject, schema_version, schema_id, schema_text, count(*) OVER (PARTITION BY subject) AS versions,
       CASE WHEN (schema_text ->> '$.type') = 'record'
            THEN array_to_string(schema_text ->> '$.fields[*].name', ',') END AS field_names
FROM schema_versions
QUALIFY schema_version = max(schema_version) OVER (PARTITION BY subject)
