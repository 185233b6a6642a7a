WITH RECURSIVE known AS (
    SELECT DISTINCT associatedCMEID AS node FROM ejection_analyses WHERE associatedCMEID <> ''),
named AS (
    SELECT associatedCMEID AS node, unnest(regexp_extract_all(note, 'EJ-\d{8}-\d{8}')) AS other
    FROM ejection_analyses WHERE associatedCMEID <> ''),
links AS (
    SELECT node, other FROM named WHERE other IN (FROM known)
    UNION
    SELECT other, node FROM named WHERE other IN (FROM known)),
reach(node, reached) AS (
    SELECT node, node FROM known
    UNION
    SELECT other, reached FROM reach JOIN links USING (node) WHERE reached < other)
SELECT node AS associatedCMEID, min(reached) AS group_id,
    count(*) OVER (PARTITION BY min(reached)) AS group_size
FROM reach
GROUP BY node
