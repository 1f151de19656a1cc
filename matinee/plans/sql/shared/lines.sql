layouts (file_kind, types) AS (
    VALUES ('rating', ['id', 'id', 'number', 'time']), ('tag', ['id', 'id', 'text', 'time']),
           ('movie', ['id', 'text', 'text']), ('genome_tags', ['id', 'text']),
           ('genome_scores', ['id', 'id', 'number'])
),
lines AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS sound,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
           [CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE nullif(x, 'null') END
            FOR x IN raw] AS f
    FROM csv_lines JOIN layouts USING (file_kind) WHERE line_no > 1
),
fields AS (
    SELECT file_name, line_no, generate_subscripts(f, 1) AS field_no, unnest(f) AS content,
           unnest(types) AS type
    FROM lines WHERE sound AND len(f) = len(types)
),
faults AS (
    SELECT file_name, line_no, 0 AS field_no, if(sound, 'field_count', 'quoting') AS fault
    FROM lines WHERE NOT sound OR len(f) <> len(types)
    UNION ALL
    SELECT file_name, line_no, field_no, if(type = 'text', 'length', 'type')
    FROM fields
    WHERE content IS NOT NULL AND CASE type
        WHEN 'id' THEN regexp_full_match(content, ' *[+-]?[0-9]+ *')
            AND try_cast(content AS BIGINT) IS NOT NULL
        WHEN 'number' THEN isfinite(try_cast(content AS DOUBLE))
            AND regexp_full_match(content, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        WHEN 'time' THEN try_cast(content AS TIMESTAMP)::VARCHAR = content AND length(content) = 19
        ELSE length(content) <= 255
    END IS NOT TRUE
),
checked AS (
    SELECT delivery_no, file_kind, f, bad.line_no IS NULL AS is_valid
    FROM lines
    LEFT JOIN (SELECT DISTINCT file_name, line_no FROM faults) bad USING (file_name, line_no)
),
typed AS (
    SELECT delivery_no, file_kind, try_cast(f[1] AS BIGINT) AS id1, try_cast(f[2] AS BIGINT) AS id2,
           f[3] AS third, try_cast(f[4] AS TIMESTAMP)::DATE::TIMESTAMP AS ts
    FROM checked WHERE is_valid
)
