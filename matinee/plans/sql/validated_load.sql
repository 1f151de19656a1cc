WITH {{lines}},
line_counts AS (
    SELECT delivery_no, file_kind, count(*) AS lines, count(*) FILTER (NOT is_valid) AS invalid
    FROM checked GROUP BY ALL
),
key_counts AS (
    SELECT delivery_no, file_kind,
           count(*) - count(DISTINCT CASE file_kind
               WHEN 'rating' THEN id1 || ',' || id2
               WHEN 'tag' THEN id1 || ',' || id2 || ',' || third
               ELSE id1::VARCHAR
           END) AS repeats
    FROM typed WHERE file_kind <> 'genome_scores' GROUP BY ALL
),
orphan_counts AS (
    SELECT delivery_no, file_kind, count(*) AS orphans FROM typed child
    WHERE file_kind = 'genome_scores' AND (
        id1 IS NOT NULL AND NOT EXISTS (
            FROM typed p
            WHERE p.file_kind = 'movie' AND p.delivery_no = child.delivery_no AND p.id1 = child.id1
        )
        OR id2 IS NOT NULL AND NOT EXISTS (
            FROM typed p
            WHERE p.file_kind = 'genome_tags' AND p.delivery_no = child.delivery_no
              AND p.id1 = child.id2
        )
    )
    GROUP BY ALL
),
findings AS (
    SELECT delivery_no, file_kind, coalesce(lines, 0) AS line_count,
           coalesce(invalid, 0) AS invalid_count, coalesce(repeats, 0) AS key_faults,
           coalesce(orphans, 0) AS orphan_count,
           sum(invalid_count + key_faults + orphan_count) OVER (PARTITION BY delivery_no) = 0
               AS accepted
    FROM (
        SELECT DISTINCT delivery_no, layouts.file_kind
        FROM (FROM csv_lines SEMI JOIN layouts USING (file_kind)), layouts
    )
    LEFT JOIN line_counts USING (delivery_no, file_kind)
    LEFT JOIN key_counts USING (delivery_no, file_kind)
    LEFT JOIN orphan_counts USING (delivery_no, file_kind)
)
SELECT *, delivery_no IS NOT DISTINCT FROM max(delivery_no) FILTER (accepted) OVER () AS published
FROM findings
