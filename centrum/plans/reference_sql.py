"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant is a complete query over the raw tables registered as views under
their own names (``point_lines``, ``centroid_files``, ``run_configs``,
``saved_iterations``, ``cluster_lists``, ``vector_points``). They restate the
parsing and clustering rules independently of the Spark code and serve as its
test oracle; ``ORACLES`` maps job names to them.
"""

from __future__ import annotations

# Point lines parsed by the point-line rules: one trailing CR removed, then
# blank / fields / format / range, the first that applies.
_PARSED_POINT_LINES = r"""
parsed AS (
  SELECT file_name, line_no, dataset, line, observed_at, loaded_at,
         regexp_replace(line, '\r\z', '') AS t,
         split_part(regexp_replace(line, '\r\z', ''), ',', 1) AS f0,
         split_part(regexp_replace(line, '\r\z', ''), ',', 2) AS f1,
         ends_with(line, chr(13)) AS crlf
  FROM point_lines
),
classified AS (
  SELECT *,
    CASE
      WHEN t = '' THEN 'blank'
      WHEN NOT contains(t, ',') THEN 'fields'
      WHEN NOT (regexp_full_match(f0, '[+-]?[0-9]+') AND regexp_full_match(f1, '[+-]?[0-9]+')) THEN 'format'
      WHEN try_cast(f0 AS INTEGER) IS NULL OR try_cast(f1 AS INTEGER) IS NULL THEN 'range'
    END AS reason,
    CAST(try_cast(f0 AS INTEGER) AS BIGINT) AS x,
    CAST(try_cast(f1 AS INTEGER) AS BIGINT) AS y
  FROM parsed
),
points AS (
  SELECT file_name, line_no, any_value(dataset) AS dataset, any_value(x) AS x, any_value(y) AS y,
         any_value(t) AS line, min(loaded_at) AS loaded_at
  FROM classified WHERE reason IS NULL
  GROUP BY file_name, line_no
)
"""

# Start-centroid files split into lines; a file is valid when it has a line
# and every line is a strict x,y within 32 bits.
_CENTROID_FILE_LINES = r"""
pieces AS (
  SELECT centroid_set, dataset,
         list_transform(string_split(content, chr(10)), lambda s: regexp_replace(s, '\r\z', '')) AS p
  FROM centroid_files
),
files AS (
  SELECT centroid_set, dataset,
         CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS lines
  FROM pieces
),
file_lines AS (
  SELECT centroid_set, dataset, generate_subscripts(lines, 1) - 1 AS ord, unnest(lines) AS s
  FROM files
),
checked AS (
  SELECT centroid_set, dataset, ord,
         regexp_full_match(s, '[+-]?[0-9]+,[+-]?[0-9]+')
           AND try_cast(split_part(s, ',', 1) AS INTEGER) IS NOT NULL
           AND try_cast(split_part(s, ',', 2) AS INTEGER) IS NOT NULL AS ok,
         CAST(try_cast(split_part(s, ',', 1) AS INTEGER) AS BIGINT) AS cx,
         CAST(try_cast(split_part(s, ',', 2) AS INTEGER) AS BIGINT) AS cy
  FROM file_lines
),
valid_files AS (
  SELECT centroid_set FROM checked GROUP BY centroid_set HAVING bool_and(ok)
),
centroids AS (
  SELECT c.centroid_set, c.dataset, CAST(c.ord AS INTEGER) AS ord, c.cx, c.cy
  FROM checked c JOIN valid_files USING (centroid_set)
)
"""

READ_POINT_LINES_SQL = "WITH " + _PARSED_POINT_LINES + """
SELECT file_name, line_no, dataset, x, y, line FROM points
"""

VALIDATE_POINT_LINES_SQL = "WITH " + _PARSED_POINT_LINES + """
SELECT file_name, line_no, any_value(dataset) AS dataset, any_value(t) AS line, any_value(reason) AS reason
FROM classified WHERE reason IS NOT NULL
GROUP BY file_name, line_no
"""

REPEATED_DELIVERIES_SQL = """
SELECT file_name, line_no, any_value(dataset) AS dataset, count(*) AS copies
FROM point_lines GROUP BY file_name, line_no HAVING count(*) > 1
"""

POINT_FILE_REPORT_SQL = "WITH " + _PARSED_POINT_LINES + """,
per_line AS (
  SELECT file_name, line_no, any_value(dataset) AS dataset, count(*) AS copies,
         bool_or(reason IS NULL) AS valid, bool_or(crlf) AS crlf,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM classified GROUP BY file_name, line_no
)
SELECT file_name, any_value(dataset) AS dataset, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS lines,
       CAST(sum(CASE WHEN valid THEN 1 ELSE 0 END) AS BIGINT) AS valid_points,
       CAST(sum(CASE WHEN valid THEN 0 ELSE 1 END) AS BIGINT) AS invalid_lines,
       CAST(sum(CASE WHEN crlf THEN 1 ELSE 0 END) AS BIGINT) AS crlf_lines,
       min(first_loaded_at) AS first_loaded_at, max(last_loaded_at) AS last_loaded_at
FROM per_line GROUP BY file_name
"""

INVALID_LINE_COUNTS_SQL = "WITH " + _PARSED_POINT_LINES + """,
bad AS (
  SELECT file_name, line_no, any_value(dataset) AS dataset, any_value(reason) AS reason
  FROM classified WHERE reason IS NOT NULL GROUP BY file_name, line_no
)
SELECT dataset, reason, count(*) AS lines, count(DISTINCT file_name) AS files
FROM bad GROUP BY dataset, reason
"""

READ_CENTROID_FILES_SQL = "WITH " + _CENTROID_FILE_LINES + """
SELECT centroid_set, ord, cx, cy FROM centroids
"""

VALIDATE_CENTROID_FILES_SQL = "WITH " + _CENTROID_FILE_LINES + """,
per_file AS (
  SELECT f.centroid_set, CAST(len(f.lines) AS INTEGER) AS k,
         min(CASE WHEN NOT c.ok THEN c.ord END) AS first_bad,
         count(DISTINCT CASE WHEN c.ok THEN (c.cx, c.cy) END) AS dk
  FROM files f LEFT JOIN checked c USING (centroid_set)
  GROUP BY f.centroid_set, f.lines
)
SELECT centroid_set, k, k >= 1 AND first_bad IS NULL AS valid,
       CAST(first_bad AS INTEGER) AS first_bad_ord,
       CAST(CASE WHEN k >= 1 AND first_bad IS NULL THEN dk END AS INTEGER) AS distinct_k
FROM per_file
"""

READ_SAVED_ITERATIONS_SQL = r"""
WITH complete AS (
  SELECT run_id, iteration, string_split(content, chr(10)) AS p
  FROM saved_iterations WHERE length(content) > 0 AND ends_with(content, chr(10))
),
saved_lines AS (
  SELECT run_id, iteration, generate_subscripts(p[1:len(p) - 1], 1) - 1 AS ord,
         regexp_replace(unnest(p[1:len(p) - 1]), '\r\z', '') AS s
  FROM complete
),
checked AS (
  SELECT run_id, iteration, ord,
         regexp_full_match(s, '[+-]?[0-9]+,[+-]?[0-9]+')
           AND try_cast(split_part(s, ',', 1) AS INTEGER) IS NOT NULL
           AND try_cast(split_part(s, ',', 2) AS INTEGER) IS NOT NULL AS ok,
         CAST(try_cast(split_part(s, ',', 1) AS INTEGER) AS BIGINT) AS cx,
         CAST(try_cast(split_part(s, ',', 2) AS INTEGER) AS BIGINT) AS cy
  FROM saved_lines
),
good AS (SELECT run_id, iteration FROM checked GROUP BY run_id, iteration HAVING bool_and(ok))
SELECT c.run_id, CAST(c.iteration AS INTEGER) AS iteration, CAST(c.ord AS INTEGER) AS ord, c.cx, c.cy
FROM checked c JOIN good USING (run_id, iteration)
"""

VALIDATE_SAVED_ITERATIONS_SQL = r"""
WITH pieces AS (
  SELECT run_id, iteration, content, string_split(content, chr(10)) AS p FROM saved_iterations
),
checked AS (
  SELECT run_id, iteration, len(p) - 1 AS lines,
         CASE WHEN content = '' THEN 'empty'
              WHEN NOT ends_with(content, chr(10)) THEN 'cut_off'
              WHEN len(list_filter(p[1:len(p) - 1], lambda s: NOT (
                     regexp_full_match(regexp_replace(s, '\r\z', ''), '[+-]?[0-9]+,[+-]?[0-9]+')
                     AND try_cast(split_part(regexp_replace(s, '\r\z', ''), ',', 1) AS INTEGER) IS NOT NULL
                     AND try_cast(split_part(regexp_replace(s, '\r\z', ''), ',', 2) AS INTEGER) IS NOT NULL))) > 0 THEN 'format'
         END AS reason
  FROM pieces
)
SELECT run_id, CAST(iteration AS INTEGER) AS iteration, reason IS NULL AS valid, reason,
       CAST(CASE WHEN reason IS NULL THEN lines END AS INTEGER) AS k,
       reason IS NULL AND iteration = max(iteration) FILTER (WHERE reason IS NULL) OVER (PARTITION BY run_id) AS restart
FROM checked
"""

_CLUSTER_MEMBERS = r"""
fields AS (
  SELECT list_file, line_no, string_split(regexp_replace(line, '\|+\z', ''), '|') AS f
  FROM cluster_lists
),
members AS (
  SELECT list_file, line_no, generate_subscripts(f[2:], 1) - 1 AS pos, unnest(f[2:]) AS member
  FROM fields
),
checked AS (
  SELECT list_file, line_no, pos, member,
         regexp_full_match(member, '[+-]?[0-9]+,[+-]?[0-9]+')
           AND try_cast(split_part(member, ',', 1) AS INTEGER) IS NOT NULL
           AND try_cast(split_part(member, ',', 2) AS INTEGER) IS NOT NULL AS ok,
         CAST(try_cast(split_part(member, ',', 1) AS INTEGER) AS BIGINT) AS x,
         CAST(try_cast(split_part(member, ',', 2) AS INTEGER) AS BIGINT) AS y
  FROM members
),
valid_members AS (
  SELECT c.list_file, c.line_no AS cluster_id, CAST(c.pos AS INTEGER) AS pos, c.x, c.y
  FROM checked c
  WHERE c.list_file NOT IN (SELECT list_file FROM checked WHERE NOT ok)
)
"""

READ_CLUSTER_LISTS_SQL = "WITH " + _CLUSTER_MEMBERS + """
SELECT list_file, cluster_id, pos, x, y FROM valid_members
"""

VALIDATE_CLUSTER_LISTS_SQL = "WITH " + _CLUSTER_MEMBERS + """
SELECT list_file, line_no, CAST(pos AS INTEGER) AS pos, member FROM checked WHERE NOT ok
"""

# Mean distance from every member to every cluster of its file (own point
# included), then the inclusive silhouette: a is the own-cluster mean, b the
# least other-cluster mean that differs from a, and 1 when there is none.
_MEMBER_MEANS = _CLUSTER_MEMBERS + """,
means AS (
  SELECT p.list_file, p.cluster_id, p.pos, q.cluster_id AS d, count(*) AS members,
         avg(sqrt(CAST((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) AS DOUBLE))) AS m,
         sum(sqrt(CAST((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) AS DOUBLE))) AS s
  FROM valid_members p JOIN valid_members q USING (list_file)
  GROUP BY p.list_file, p.cluster_id, p.pos, q.cluster_id
),
ab AS (
  SELECT list_file, cluster_id, pos,
         max(CASE WHEN d = cluster_id THEN m END) AS a
  FROM means GROUP BY list_file, cluster_id, pos
),
candidates AS (
  SELECT ab.list_file, ab.cluster_id, ab.pos, m.d, m.m
  FROM ab JOIN means m
    ON m.list_file = ab.list_file AND m.cluster_id = ab.cluster_id AND m.pos = ab.pos
   AND m.d <> ab.cluster_id AND m.m <> ab.a
),
best AS (
  SELECT list_file, cluster_id, pos, min(m) AS b FROM candidates GROUP BY list_file, cluster_id, pos
),
nearest AS (
  SELECT c.list_file, c.cluster_id, c.pos, min(c.d) AS nearest_cluster_id
  FROM candidates c JOIN best USING (list_file, cluster_id, pos)
  WHERE c.m = best.b
  GROUP BY c.list_file, c.cluster_id, c.pos
),
inclusive AS (
  SELECT ab.list_file, ab.cluster_id, ab.pos, v.x, v.y, ab.a, best.b,
         CASE WHEN best.b IS NULL THEN 1.0 ELSE (best.b - ab.a) / greatest(ab.a, best.b) END AS score
  FROM ab LEFT JOIN best USING (list_file, cluster_id, pos)
  JOIN valid_members v USING (list_file, cluster_id, pos)
),
classic_parts AS (
  SELECT list_file, cluster_id, pos,
         max(CASE WHEN d = cluster_id THEN members END) AS n_own,
         max(CASE WHEN d = cluster_id THEN s END) AS s_own,
         min(CASE WHEN d <> cluster_id THEN m END) AS b
  FROM means GROUP BY list_file, cluster_id, pos
),
classic AS (
  SELECT list_file, cluster_id, pos, b,
         CASE WHEN n_own > 1 THEN s_own / (n_own - 1) END AS a, n_own
  FROM classic_parts
),
classic_scores AS (
  SELECT list_file, cluster_id, pos, a, b,
         CASE WHEN n_own = 1 THEN 0.0
              WHEN b IS NULL THEN NULL
              WHEN a = 0 AND b = 0 THEN 0.0
              ELSE (b - a) / greatest(a, b) END AS score
  FROM classic
)
"""

SILHOUETTE_LISTS_SQL = "WITH " + _MEMBER_MEANS + """
SELECT list_file, cluster_id, pos, x, y, a, b, score FROM inclusive
"""

CLUSTER_MEAN_DISTANCES_SQL = "WITH " + _MEMBER_MEANS + """
SELECT list_file, cluster_id, pos, d AS other_cluster_id, members, m AS mean_distance FROM means
"""

COHESION_SEPARATION_SQL = "WITH " + _MEMBER_MEANS + """
SELECT ab.list_file, ab.cluster_id, ab.pos, ab.a, best.b, nearest.nearest_cluster_id
FROM ab LEFT JOIN best USING (list_file, cluster_id, pos)
LEFT JOIN nearest USING (list_file, cluster_id, pos)
"""

SILHOUETTE_CLASSIC_SQL = "WITH " + _MEMBER_MEANS + """
SELECT list_file, cluster_id, pos, a, b, score FROM classic_scores
"""

SILHOUETTE_CLUSTER_SUMMARY_SQL = "WITH " + _MEMBER_MEANS + """
SELECT list_file, cluster_id, count(*) AS members, avg(score) AS mean_score, min(score) AS min_score,
       count(*) FILTER (WHERE score < 0) AS negative
FROM inclusive GROUP BY list_file, cluster_id
"""

SILHOUETTE_FILE_SUMMARY_SQL = "WITH " + _MEMBER_MEANS + """
SELECT i.list_file, count(*) AS members, count(DISTINCT i.cluster_id) AS clusters,
       avg(i.score) AS mean_inclusive, avg(c.score) AS mean_classic
FROM inclusive i JOIN classic_scores c USING (list_file, cluster_id, pos)
GROUP BY i.list_file
"""

READ_VECTOR_POINTS_SQL = """
SELECT vec_id, source, features FROM vector_points
WHERE features IS NOT NULL AND len(features) = 14
  AND list_bool_and(list_transform(features, lambda v: v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)))
"""

# Each data set's points labelled with its "<dataset>_k5" start file.
_START_LABELS = _PARSED_POINT_LINES + "," + _CENTROID_FILE_LINES + """,
start AS (
  SELECT regexp_extract(centroid_set, '^(.*)_k5$', 1) AS dataset, ord, cx, cy
  FROM centroids WHERE regexp_matches(centroid_set, '_k5$')
),
pairs AS (
  SELECT p.file_name, p.line_no, p.dataset, p.x, p.y, p.loaded_at, s.ord, s.cx, s.cy,
         CAST(p.x - s.cx AS HUGEINT) * (p.x - s.cx) + CAST(p.y - s.cy AS HUGEINT) * (p.y - s.cy) AS d2
  FROM points p JOIN start s USING (dataset)
),
labels AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY d2, ord) AS rn FROM pairs
  ) WHERE rn = 1
)
"""

ASSIGN_NEAREST_SQL = "WITH " + _START_LABELS + """
SELECT dataset, file_name, line_no, x, y, ord, cx, cy, sqrt(CAST(d2 AS DOUBLE)) AS distance FROM labels
"""

CENTROID_DISTANCES_SQL = "WITH " + _START_LABELS + """
SELECT dataset, file_name, line_no, ord, cx, cy, sqrt(CAST(d2 AS DOUBLE)) AS distance FROM pairs
"""

NEAREST_DEPOTS_SQL = "WITH " + _PARSED_POINT_LINES + """,
stops AS (SELECT file_name, line_no, x, y FROM points WHERE dataset = 'fleet_stops'),
depots AS (SELECT DISTINCT dataset, x, y FROM points WHERE dataset IN ('depots_north', 'depots_south')),
places AS (SELECT DISTINCT x, y FROM stops),
found AS (
  SELECT p.x, p.y, min(struct_pack(
           d2 := CAST(p.x - d.x AS HUGEINT) * (p.x - d.x) + CAST(p.y - d.y AS HUGEINT) * (p.y - d.y),
           dx := d.x, dy := d.y, dataset := d.dataset)) AS best
  FROM places p, depots d GROUP BY p.x, p.y
)
SELECT file_name, line_no, x, y, best.dataset AS depot_dataset, best.dx AS depot_x, best.dy AS depot_y,
       sqrt(CAST(best.d2 AS DOUBLE)) AS distance
FROM stops LEFT JOIN found USING (x, y)
"""

CLUSTER_MEANS_SQL = "WITH " + _START_LABELS + """
SELECT dataset, ord, count(*) AS n_points,
       CAST(sum(x) // count(*) AS BIGINT) AS new_cx, CAST(sum(y) // count(*) AS BIGINT) AS new_cy
FROM labels GROUP BY dataset, ord
"""

CLUSTER_STATS_SQL = "WITH " + _START_LABELS + """
SELECT dataset, file_name, ord, CAST(sum(x) AS BIGINT) AS sum_x, CAST(sum(y) AS BIGINT) AS sum_y, count(*) AS n
FROM labels GROUP BY dataset, file_name, ord
"""

MERGE_CLUSTER_STATS_SQL = "WITH " + _START_LABELS + """
SELECT dataset, ord, CAST(sum(x) AS BIGINT) AS sum_x, CAST(sum(y) AS BIGINT) AS sum_y, count(*) AS n,
       CAST(sum(x) // count(*) AS BIGINT) AS new_cx, CAST(sum(y) // count(*) AS BIGINT) AS new_cy
FROM labels GROUP BY dataset, ord
"""

DAILY_CLUSTER_STATS_SQL = "WITH " + _START_LABELS + """
SELECT dataset, CAST(timezone('UTC', loaded_at) AS DATE) AS day, ord, count(*) AS n,
       CAST(sum(x) AS BIGINT) AS sum_x, CAST(sum(y) AS BIGINT) AS sum_y
FROM labels GROUP BY ALL
"""

# One k-means iteration of every 'step' run: nearest start centroid (ties to
# the first line), truncated means, new order by the old centroid's text, and
# the test of the new centroids against the start set.
KMEANS_STEP_SQL = "WITH " + _PARSED_POINT_LINES + "," + _CENTROID_FILE_LINES + """,
runs AS (SELECT run_id, dataset, start_set, threshold FROM run_configs WHERE variant = 'step'),
start AS (
  SELECT r.run_id, r.dataset, r.threshold, c.ord, c.cx, c.cy
  FROM runs r JOIN centroids c ON c.centroid_set = r.start_set
),
pairs AS (
  SELECT s.run_id, p.file_name, p.line_no, p.x, p.y, s.ord, s.cx, s.cy,
         CAST(p.x - s.cx AS HUGEINT) * (p.x - s.cx) + CAST(p.y - s.cy AS HUGEINT) * (p.y - s.cy) AS d2
  FROM points p JOIN start s USING (dataset)
),
labels AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, file_name, line_no ORDER BY d2, ord) AS rn FROM pairs
  ) WHERE rn = 1
),
moved AS (
  SELECT run_id, ord, any_value(cx) AS old_cx, any_value(cy) AS old_cy, count(*) AS n_points,
         CAST(sum(x) // count(*) AS BIGINT) AS cx, CAST(sum(y) // count(*) AS BIGINT) AS cy
  FROM labels GROUP BY run_id, ord
),
ordered AS (
  SELECT run_id, CAST(row_number() OVER (
           PARTITION BY run_id ORDER BY CAST(old_cx AS VARCHAR) || ',' || CAST(old_cy AS VARCHAR)) - 1 AS INTEGER) AS ord,
         cx, cy, n_points
  FROM moved
),
near AS (
  SELECT o.run_id, o.ord, min(sqrt(CAST((o.cx - s.cx) * (o.cx - s.cx) + (o.cy - s.cy) * (o.cy - s.cy) AS DOUBLE))) AS drift,
         any_value(s.threshold) AS threshold
  FROM ordered o JOIN start s USING (run_id) GROUP BY o.run_id, o.ord
),
verdict AS (SELECT run_id, bool_and(drift <= threshold) AS converged FROM near GROUP BY run_id)
SELECT o.run_id, o.ord, o.cx, o.cy, o.n_points, v.converged
FROM ordered o JOIN verdict v USING (run_id)
"""

# Drift of each saved iteration's centroids from the iteration before.
_SAVED_DRIFT = READ_SAVED_ITERATIONS_SQL.replace(
    "HAVING bool_and(ok))\nSELECT c.run_id", "HAVING bool_and(ok)),\nsaved AS (SELECT c.run_id", 1
).rstrip() + """),
drift AS (
  SELECT cur.run_id, cur.iteration, cur.ord, cur.cx, cur.cy,
         min(sqrt(CAST((cur.cx - prv.cx) * (cur.cx - prv.cx) + (cur.cy - prv.cy) * (cur.cy - prv.cy) AS DOUBLE))) AS drift
  FROM saved cur JOIN saved prv ON prv.run_id = cur.run_id AND prv.iteration = cur.iteration - 1
  GROUP BY cur.run_id, cur.iteration, cur.ord, cur.cx, cur.cy
)
"""

CENTROID_DRIFT_SQL = _SAVED_DRIFT + """
SELECT run_id, iteration, ord, cx, cy, drift FROM drift
"""

HAS_CONVERGED_SQL = _SAVED_DRIFT + """
SELECT d.run_id, d.iteration, CAST(any_value(r.threshold) AS DOUBLE) AS threshold, max(d.drift) AS max_drift,
       max(d.drift) <= any_value(r.threshold) AS converged
FROM drift d JOIN run_configs r USING (run_id)
GROUP BY d.run_id, d.iteration
"""

# Vector centroid files: id,v1..v14 lines, a file valid when it has a line,
# every line has that form and no id repeats.
_VECTOR_INPUTS = r"""
vectors AS (""" + READ_VECTOR_POINTS_SQL + r"""),
vc_pieces AS (
  SELECT centroid_set,
         list_transform(string_split(content, chr(10)), lambda s: regexp_replace(s, '\r\z', '')) AS p
  FROM vector_centroid_files
),
vc_files AS (
  SELECT centroid_set, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS lines FROM vc_pieces
),
vc_lines AS (
  SELECT centroid_set, generate_subscripts(lines, 1) - 1 AS ord, unnest(lines) AS s FROM vc_files
),
vc_checked AS (
  SELECT centroid_set, ord,
         regexp_full_match(s, '[+-]?[0-9]+(,[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?){14}')
           AND try_cast(split_part(s, ',', 1) AS INTEGER) IS NOT NULL AS ok,
         try_cast(split_part(s, ',', 1) AS INTEGER) AS cluster_id,
         list_transform(string_split(s, ',')[2:], lambda v: try_cast(v AS DOUBLE)) AS centroid
  FROM vc_lines
),
vc_valid AS (
  SELECT centroid_set FROM vc_checked GROUP BY centroid_set
  HAVING bool_and(ok) AND count(*) = count(DISTINCT cluster_id)
),
vcentroids AS (
  SELECT centroid_set, cluster_id, CAST(ord AS INTEGER) AS ord, centroid
  FROM vc_checked JOIN vc_valid USING (centroid_set)
),
vdist AS (
  SELECT c.centroid_set, v.vec_id, v.source, c.cluster_id,
         sqrt(list_sum(list_transform(range(1, 15), lambda i: (v.features[i] - c.centroid[i]) * (v.features[i] - c.centroid[i])))) AS distance
  FROM vectors v, vcentroids c
),
vassigned AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY centroid_set, vec_id ORDER BY distance, cluster_id) AS rn FROM vdist
  ) WHERE rn = 1
),
vpositions AS (
  SELECT a.centroid_set, a.source, a.cluster_id, generate_subscripts(v.features, 1) AS i, unnest(v.features) AS f
  FROM vassigned a JOIN vectors v USING (vec_id)
)
"""

READ_VECTOR_CENTROIDS_SQL = "WITH " + _VECTOR_INPUTS + """
SELECT centroid_set, cluster_id, ord, centroid FROM vcentroids
"""

VECTOR_DISTANCES_SQL = "WITH " + _VECTOR_INPUTS + """
SELECT centroid_set, vec_id, cluster_id, distance FROM vdist
"""

ASSIGN_VECTORS_SQL = "WITH " + _VECTOR_INPUTS + """
SELECT centroid_set, vec_id, cluster_id, distance FROM vassigned
"""

VECTOR_CLUSTER_MEANS_SQL = "WITH " + _VECTOR_INPUTS + """,
per_position AS (
  SELECT centroid_set, cluster_id, i, count(*) AS n, avg(f) AS m FROM vpositions GROUP BY ALL
)
SELECT centroid_set, cluster_id, any_value(n) AS n, list(m ORDER BY i) AS centroid
FROM per_position GROUP BY centroid_set, cluster_id
"""

VECTOR_CLUSTER_STATS_SQL = "WITH " + _VECTOR_INPUTS + """,
per_position AS (
  SELECT centroid_set, source, cluster_id, i, count(*) AS n, sum(f) AS total FROM vpositions GROUP BY ALL
)
SELECT centroid_set, source, cluster_id, any_value(n) AS n, list(total ORDER BY i) AS sums
FROM per_position GROUP BY centroid_set, source, cluster_id
"""

# Start centroids of every run with a valid start file that no point picks as
# its nearest (ties to the first line); 'repeat' when an earlier line of the
# file has the same coordinates.
EMPTY_CLUSTERS_SQL = "WITH " + _PARSED_POINT_LINES + "," + _CENTROID_FILE_LINES + """,
start AS (
  SELECT r.run_id, r.dataset, c.ord, c.cx, c.cy
  FROM run_configs r JOIN centroids c ON c.centroid_set = r.start_set
),
pairs AS (
  SELECT s.run_id, p.file_name, p.line_no, s.ord,
         CAST(p.x - s.cx AS HUGEINT) * (p.x - s.cx) + CAST(p.y - s.cy AS HUGEINT) * (p.y - s.cy) AS d2
  FROM points p JOIN start s USING (dataset)
),
hit AS (
  SELECT DISTINCT run_id, ord FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, file_name, line_no ORDER BY d2, ord) AS rn FROM pairs
  ) WHERE rn = 1
)
SELECT s.run_id, s.ord, s.cx, s.cy,
       CASE WHEN EXISTS (
         SELECT 1 FROM start e WHERE e.run_id = s.run_id AND e.ord < s.ord AND e.cx = s.cx AND e.cy = s.cy
       ) THEN 'repeat' ELSE 'no_points' END AS reason
FROM start s
WHERE NOT EXISTS (SELECT 1 FROM hit h WHERE h.run_id = s.run_id AND h.ord = s.ord)
"""

ORACLES = {
    "assign_nearest": ASSIGN_NEAREST_SQL,
    "nearest_depots": NEAREST_DEPOTS_SQL,
    "centroid_distances": CENTROID_DISTANCES_SQL,
    "cluster_means": CLUSTER_MEANS_SQL,
    "cluster_stats": CLUSTER_STATS_SQL,
    "merge_cluster_stats": MERGE_CLUSTER_STATS_SQL,
    "daily_cluster_stats": DAILY_CLUSTER_STATS_SQL,
    "kmeans_step": KMEANS_STEP_SQL,
    "centroid_drift": CENTROID_DRIFT_SQL,
    "has_converged": HAS_CONVERGED_SQL,
    "empty_clusters": EMPTY_CLUSTERS_SQL,
}
