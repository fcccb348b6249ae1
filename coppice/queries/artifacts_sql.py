"""DuckDB reference queries for the artifact jobs."""

from coppice.queries.shared_sql import document, string

_FLATTENED_ARTIFACTS_CTE = """
parts AS (
    SELECT bundle_id, storage_prefix, unnest(artifacts) AS part, unnest(range(len(artifacts)))::INT AS artifact_no
    FROM bundles),
choices AS (
    SELECT *, unnest(part.alternatives) AS choice, unnest(range(len(part.alternatives)))::INT AS alternative_no
    FROM parts),
files AS (SELECT *, unnest(choice.files) AS file, unnest(range(len(choice.files)))::INT AS file_no FROM choices)"""

FILE_VALIDATION = f"""
WITH {_FLATTENED_ARTIFACTS_CTE}
SELECT bundle_id, artifact_no, alternative_no, file_no, file.path AS path, octet_length(content) AS actual_size,
    CASE WHEN content IS NULL THEN 'NOT_FOUND'
        WHEN file.size = actual_size AND file.hash[:7] = 'sha256:' AND lower(file.hash[8:]) = sha256(content)
            THEN 'FOUND'
        ELSE 'CORRUPTED' END AS status
FROM files LEFT JOIN stored_files ON file_path = storage_prefix || file.path"""

EXPORT_FILES = """
SELECT segments[2] AS export_id, array_to_string(segments[3:], '/') AS path, segments[3] AS format,
    octet_length(content) AS size_bytes, 'sha256:' || sha256(content) AS file_hash,
    (sum(size_bytes) OVER export)::BIGINT AS total_size_bytes, count(DISTINCT format) OVER export = 2 AS publishable
FROM (SELECT *, string_split(file_path, '/') AS segments FROM stored_files)
WHERE regexp_matches(file_path, '^staging/[^/]+/(onnx|ubj)/.', 's')
WINDOW export AS (PARTITION BY segments[2])"""

MANIFEST_VALIDATION = rf"""
WITH {_FLATTENED_ARTIFACTS_CTE},
found AS (
    SELECT bundle_id, 'empty' AS problem FROM bundles WHERE coalesce(len(artifacts), 0) = 0
    UNION SELECT bundle_id, 'empty' FROM parts WHERE coalesce(len(part.alternatives), 0) = 0
    UNION SELECT bundle_id, 'empty' FROM choices WHERE coalesce(len(choice.files), 0) = 0
    UNION SELECT bundle_id, 'name' FROM parts QUALIFY count(*) OVER (PARTITION BY bundle_id, part.name) > 1
        OR (part.name IN ('model_weights', 'preprocessor', 'pipeline')) IS NOT TRUE
    UNION SELECT bundle_id, 'required' FROM parts WHERE part.required IS NULL
    UNION SELECT bundle_id, 'format' FROM choices
        QUALIFY count(*) OVER (PARTITION BY bundle_id, artifact_no, choice.format) > 1
        OR (choice.format IN ('onnx', 'ubj', 'pickle', 'checkpoint')) IS NOT TRUE
    UNION SELECT bundle_id, 'path' FROM files QUALIFY count(*) OVER (PARTITION BY bundle_id, file.path) > 1
        OR (regexp_matches(file.path, '[:\\]')
            OR list_has_any(string_split(file.path, '/'), ['', '.', '..'])) IS NOT FALSE
    UNION SELECT bundle_id, 'size' FROM files WHERE (file.size >= 0) IS NOT TRUE
    UNION SELECT bundle_id, 'hash' FROM files
        WHERE regexp_full_match(file.hash, 'sha256:[0-9a-fA-F]{{64}}') IS NOT TRUE)
SELECT bundle_id, coalesce(listed, []) AS problems, CASE
    WHEN listed IS NOT NULL THEN 'INVALID_PAYLOAD'
    WHEN [a.name FOR a IN artifacts IF a.required OR a.name = 'model_weights'] != ['model_weights']
        THEN 'MODEL_FORMAT_UNSUPPORTED' ELSE 'OK' END AS verdict
FROM bundles LEFT JOIN (SELECT bundle_id, list(problem ORDER BY problem) AS listed FROM found GROUP BY ALL)
    USING (bundle_id)"""


def _preferred_artifact_sql(prefix: str, preferred_format: str) -> str:
    order_by = f"ORDER BY format != '{preferred_format}', alternative_no"
    return f"first(format {order_by}) AS {prefix}_format, first(path {order_by}) AS {prefix}_path"


WEIGHT_FILES = f"""
WITH {_FLATTENED_ARTIFACTS_CTE},
supported AS (
    SELECT bundle_id, alternative_no, lower(choice.format) AS format, any_value(file.path) AS path
    FROM files JOIN (
        SELECT bundle_id, min(artifact_no) AS artifact_no FROM parts WHERE part.name = 'model_weights' GROUP BY ALL
    ) USING (bundle_id, artifact_no)
    WHERE format IN ('onnx', 'ubj') AND suffix(lower(file.path), '.' || format) GROUP BY ALL HAVING count(*) = 1)
SELECT bundle_id, {_preferred_artifact_sql("predict", "onnx")}, {_preferred_artifact_sql("explain", "ubj")}
FROM bundles LEFT JOIN supported USING (bundle_id) GROUP BY bundle_id"""

PUBLISHABLE_PROPERTIES = f"""
WITH members AS (
    SELECT bundle_id, unnest(json_keys(doc)) AS property_name, unnest(json_extract(doc, '$.*')) AS member,
        unnest(range(len(json_keys(doc)))) AS position
    FROM (SELECT bundle_id, {document("storage_properties")} AS doc FROM bundles))
SELECT bundle_id, property_name, last({string("", "member")} ORDER BY position) AS property_value
FROM members
WHERE NOT regexp_matches(lower(property_name), '^runtime_storage_path$|access|credential|key|password|secret|token')
GROUP BY bundle_id, property_name HAVING property_value IS NOT NULL"""

BUNDLE_ADMISSIONS = rf"""
WITH {_FLATTENED_ARTIFACTS_CTE},
malformed AS (
    SELECT bundle_id FROM ({MANIFEST_VALIDATION}) WHERE len([name FOR name IN problems IF name != 'path']) > 0
    UNION SELECT bundle_id FROM (SELECT bundle_id, storage_prefix || file.path AS location FROM files)
        QUALIFY count(*) OVER (PARTITION BY bundle_id, location) > 1 OR location IS NULL
            OR regexp_matches(location, '[:\\]') OR list_has_any(string_split(location, '/'), ['', '.', '..'])),
chosen AS (
    SELECT bundle_id, artifact_no, alternative_no,
        [f.path FOR f IN choice.files IF ends_with(lower(f.path), '.' || choice.format)] AS mains
    FROM choices WHERE part.name = 'model_weights' AND choice.format IN ('onnx', 'ubj') AND len(mains) = 1
    QUALIFY row_number() OVER (PARTITION BY bundle_id ORDER BY choice.format) = 1),
faults AS (
    SELECT bundle_id, file.path AS faulty, if(content IS NULL, 'NOT_FOUND', 'CORRUPTED') AS fault
    FROM files JOIN chosen USING (bundle_id, artifact_no, alternative_no)
    LEFT JOIN stored_files ON file_path = storage_prefix || file.path
    WHERE (octet_length(content) = file.size AND 'sha256:' || sha256(content) = lower(file.hash)) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY bundle_id ORDER BY file_no) = 1)
SELECT bundle_id, CASE
        WHEN malformed.bundle_id IS NOT NULL THEN 'INVALID_PAYLOAD'
        WHEN mains IS NULL OR len([a FOR a IN artifacts IF a.required AND a.name != 'model_weights']) > 0
            THEN 'MODEL_FORMAT_UNSUPPORTED'
        ELSE coalesce('MODEL_ARTIFACT_' || fault, 'READY') END AS outcome,
    if(outcome IN ('INVALID_PAYLOAD', 'MODEL_FORMAT_UNSUPPORTED'), NULL, coalesce(faulty, mains[1])) AS path
FROM bundles LEFT JOIN chosen USING (bundle_id) LEFT JOIN faults USING (bundle_id)
    LEFT JOIN malformed USING (bundle_id)"""
