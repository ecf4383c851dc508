"""Shared SQL fragments (DuckDB dialect) for the SQL statements that restate the jobs.

Each job module keeps the SQL statement of what its job computes next to the
job; these fragments are the common table expressions they start from. The
tables are views named after the input tables.
"""

# Current files: one copy per (version_id, url) from the latest fetch
# (fetched_at, then request_id, then first position in the page).
CURRENT_FILES_CTE = """
elems AS (
  SELECT p.request_id, p.namespace, p.version_id, p.page_offset, p.page_limit, p.fetched_at,
         unnest(p.data.files) AS f, unnest(range(coalesce(len(p.data.files), 0))) AS pos
  FROM annotation_pages p),
files AS (
  SELECT namespace, version_id, f.url AS url, f.name AS name, f.tags AS tags,
         request_id, page_offset, page_limit, fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY version_id, f.url
                                     ORDER BY fetched_at DESC, request_id DESC, pos) AS rn
        FROM elems)
  WHERE rn = 1)"""

# One row per annotation of the current files, with its polygon's box.
ANNOTATIONS_CTE = CURRENT_FILES_CTE + """,
tagrows AS (
  SELECT namespace, version_id, url, unnest(tags) AS t,
         unnest(range(coalesce(len(tags), 0))) AS tag_pos
  FROM files),
anns AS (
  SELECT namespace, version_id, url, tag_pos, t.id AS tag_id, t.name AS tag_name,
         unnest(t.annotations) AS a, unnest(range(coalesce(len(t.annotations), 0))) AS ann_pos
  FROM tagrows),
boxes AS (
  SELECT namespace, version_id, url, tag_pos, ann_pos, tag_id, tag_name,
         coalesce(len(a.boundingPoly), 0) AS n_points,
         list_min(list_transform(a.boundingPoly, lambda p: p.x)) AS xmin,
         list_min(list_transform(a.boundingPoly, lambda p: p.y)) AS ymin,
         list_max(list_transform(a.boundingPoly, lambda p: p.x)) AS xmax,
         list_max(list_transform(a.boundingPoly, lambda p: p.y)) AS ymax
  FROM anns)"""

# Newest dictionary row per (version_id, tag_id).
CURRENT_TAGS_CTE = """
cur_tags AS (
  SELECT namespace, version_id, tag_id, label_map_id, name, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY version_id, tag_id
          ORDER BY updated_at DESC, label_map_id DESC NULLS LAST, name DESC NULLS LAST) AS rn
        FROM version_tags)
  WHERE rn = 1)"""

# Annotations with their class (label_id) and whether the dictionary knows the tag.
CLASSED_BOXES_CTE = ANNOTATIONS_CTE + "," + CURRENT_TAGS_CTE + """,
cboxes AS (
  SELECT b.*, c.label_map_id AS label_id, c.tag_id IS NOT NULL AS known_tag
  FROM boxes b LEFT JOIN cur_tags c ON b.version_id = c.version_id AND b.tag_id = c.tag_id)"""

# Exact split of each version's tagged files by md5('101:' || url).
SPLIT_CTE = """
tagged AS (SELECT * FROM files WHERE coalesce(len(tags), 0) > 0),
ranked AS (
  SELECT namespace, version_id, url,
         row_number() OVER (PARTITION BY version_id ORDER BY md5('101:' || url), url) AS rk,
         count(*) OVER (PARTITION BY version_id) AS n
  FROM tagged),
cuts AS (SELECT *, (3 * n + 9) // 10 AS hold FROM ranked),
splits AS (
  SELECT namespace, version_id, url,
         CASE WHEN rk <= n - hold THEN 'train'
              WHEN rk <= n - (hold + 1) // 2 THEN 'val' ELSE 'test' END AS split
  FROM cuts)"""
