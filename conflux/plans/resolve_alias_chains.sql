-- Follow every alias to the end of its chain; a cycle resolves to its smallest name with null hops.
WITH RECURSIVE walk(alias, cur, hops, path) AS (
    SELECT alias, alias, 0, [alias] FROM team_aliases
    UNION ALL
    SELECT w.alias, a.canonical, w.hops + 1, list_append(w.path, a.canonical)
    FROM walk w JOIN team_aliases a ON a.alias = w.cur
    WHERE a.canonical <> w.cur AND NOT list_contains(w.path, a.canonical)
),
ends AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY alias ORDER BY hops DESC) = 1),
nxt AS (SELECT e.*, a.canonical AS nx FROM ends e LEFT JOIN team_aliases a ON a.alias = e.cur)
SELECT alias,
       CASE WHEN nx IS NULL OR nx = cur THEN cur ELSE list_min(path[list_position(path, nx):]) END AS final_canonical,
       CAST(CASE WHEN nx IS NULL OR nx = cur THEN hops END AS INTEGER) AS hops
FROM nxt
