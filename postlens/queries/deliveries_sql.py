"""DuckDB reference SQL for the queries over raw source data."""

SYSTEMATIC_SAMPLE = """
SELECT kind, file_name, row_number() OVER (PARTITION BY kind, file_name ORDER BY place) - 1 AS record_no, content
FROM (
    SELECT 'export' AS kind, file_name, row_no AS place, bericht_tekst AS content FROM export_rows
    UNION ALL
    SELECT 'archive', file_name, line_no, line FROM archive_lines
)
QUALIFY record_no % 10 = 0
"""

REGION_FILTER = """
WITH shapes AS (
    SELECT id, received_at,
        [p FOR p IN [s.coordinates.coordinates] IF len(p) = 2 AND isfinite(p[1]) AND isfinite(p[2])] AS points,
        [p FOR p IN flatten(place.bounding_box.coordinates) IF len(p) = 2 AND isfinite(p[1]) AND isfinite(p[2])]
            AS corners,
        if(len(points) = 1, points, corners) AS shape
    FROM live_statuses AS s
)
SELECT id, received_at, if(len(points) = 1, 'point', 'place') AS matched_by, points[1][1] AS lon, points[1][2] AS lat
FROM shapes
WHERE list_max([p[1] FOR p IN shape]) >= 3.31497114423 AND list_min([p[1] FOR p IN shape]) <= 7.09205325687
    AND list_max([p[2] FOR p IN shape]) >= 50.803721015 AND list_min([p[2] FOR p IN shape]) <= 53.5104033474
"""
