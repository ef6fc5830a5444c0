-- with: images, declared_fields
-- Each declared field of each image: its text, and its value if it fits the type.
SELECT *,
       CASE WHEN field_type = 'string' THEN raw
            WHEN field_type = 'boolean' AND raw IN ('true', 'false') THEN raw
            WHEN field_type = 'bigint' AND is_integer THEN try_cast(raw AS BIGINT)::VARCHAR
            WHEN field_type = 'smallint' AND is_integer THEN try_cast(raw AS SMALLINT)::VARCHAR
            WHEN field_type = 'timestamp' AND is_integer
                 AND try_cast(raw AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN try_cast(raw AS BIGINT)::VARCHAR
            WHEN field_type = 'decimal' AND is_number THEN try_cast(raw AS DECIMAL(19, 4))::VARCHAR
            WHEN field_type = 'float' AND is_number AND isfinite(try_cast(raw AS FLOAT))
                THEN (try_cast(raw AS FLOAT) + 0::FLOAT)::VARCHAR
       END AS fit
FROM (SELECT event_id, source_table, side, field_name, field_type,
             json_extract_string(image, '$.' || field_name) AS raw,
             regexp_full_match(raw, '[+-]?[0-9]+') AS is_integer,
             regexp_full_match(raw, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AS is_number
      FROM images JOIN declared_fields USING (source_table))
