SELECT *
FROM source_metadata
SEMI JOIN source_registry USING (source_name)
