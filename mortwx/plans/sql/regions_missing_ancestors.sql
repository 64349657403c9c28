WITH l AS (SELECT file_id, line_no, code FROM sheet WHERE level_3 IS NOT NULL),
f AS (SELECT l.*,
        NOT EXISTS (SELECT 1 FROM sheet c WHERE c.file_id = l.file_id AND c.country IS NOT NULL AND c.code = substr(l.code, 1, 2)) AS no_c,
        NOT EXISTS (SELECT 1 FROM sheet c WHERE c.file_id = l.file_id AND c.level_1 IS NOT NULL AND c.code = substr(l.code, 1, 3)) AS no_1,
        NOT EXISTS (SELECT 1 FROM sheet c WHERE c.file_id = l.file_id AND c.level_2 IS NOT NULL AND c.code = substr(l.code, 1, 4)) AS no_2
      FROM l)
SELECT file_id, line_no, code,
       concat_ws(',', CASE WHEN no_c THEN 'country' END, CASE WHEN no_1 THEN 'level_1' END, CASE WHEN no_2 THEN 'level_2' END) AS missing
FROM f WHERE no_c OR no_1 OR no_2
