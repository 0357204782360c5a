"""Reference SQL (DuckDB dialect) stating what the manifest queries return."""

IMAGE_FILE_LISTING_SQL = r"""
SELECT path, file_name, regexp_replace(file_name, '\.[^.]*$', '') AS stem, size_bytes
FROM (SELECT *, string_split(path, '/')[-1] AS file_name FROM image_files)
WHERE regexp_matches(file_name, '(?i)\.(png|jpe?g)$')"""

GRADE_MANIFEST_PREPARE_SQL = """
WITH cat AS (SELECT DISTINCT class_id, class_name FROM class_catalog WHERE dataset = 'eye5'),
raw AS (SELECT DISTINCT image_name, split, label FROM grade_manifest),
ok AS (SELECT r.image_name, r.split, min(r.label) AS label FROM raw r JOIN cat ON cat.class_id = r.label GROUP BY ALL),
f AS (SELECT string_split(path, '/')[-1] AS fn, max(path) AS p FROM image_files GROUP BY ALL)
SELECT ok.image_name, ok.split, ok.label, cat.class_name AS label_name, f.p AS image_path
FROM ok JOIN cat ON cat.class_id = ok.label JOIN f ON f.fn = ok.image_name"""

_ONEHOT = "[MEL, NV, BCC, AK, BKL, DF, VASC, SCC]"

LESION_MANIFEST_PREPARE_SQL = r"""
WITH raw AS (SELECT DISTINCT image, split, MEL, NV, BCC, AK, BKL, DF, VASC, SCC FROM lesion_manifest),
ok AS (SELECT * FROM raw
       WHERE MEL IS NOT NULL AND NV IS NOT NULL AND BCC IS NOT NULL AND AK IS NOT NULL AND BKL IS NOT NULL
         AND DF IS NOT NULL AND VASC IS NOT NULL AND SCC IS NOT NULL
         AND MEL + NV + BCC + AK + BKL + DF + VASC + SCC = 1),
lab AS (SELECT CASE WHEN regexp_matches(trim(image), '(?i)\.(png|jpe?g)$') THEN trim(image) ELSE trim(image) || '.jpg' END AS image,
               split, (list_position(""" + _ONEHOT + ", list_max(" + _ONEHOT + r""")) - 1)::INTEGER AS label FROM ok),
m AS (SELECT image, split, min(label) AS label FROM lab GROUP BY ALL),
files AS (SELECT path, string_split(path, '/')[-1] AS fn FROM image_files
          WHERE regexp_matches(string_split(path, '/')[-1], '(?i)\.(png|jpe?g)$')),
byname AS (SELECT fn, max(path) AS p FROM files GROUP BY fn),
bystem AS (SELECT regexp_replace(fn, '\.[^.]*$', '') AS st, max(path) AS p FROM files GROUP BY st),
cat AS (SELECT DISTINCT class_id, class_name FROM class_catalog WHERE dataset = 'skin8')
SELECT m.image, m.split, m.label, cat.class_name AS label_name, coalesce(byname.p, bystem.p) AS image_path
FROM m LEFT JOIN byname ON byname.fn = m.image
LEFT JOIN bystem ON bystem.st = regexp_replace(m.image, '\.[^.]*$', '')
LEFT JOIN cat ON cat.class_id = m.label
WHERE coalesce(byname.p, bystem.p) IS NOT NULL"""

CLASS_DICTIONARY_SQL = "WITH m AS (" + LESION_MANIFEST_PREPARE_SQL + """)
SELECT label AS class_id, arg_min(label_name, image) AS class_name, count(*) AS n FROM m GROUP BY label"""
