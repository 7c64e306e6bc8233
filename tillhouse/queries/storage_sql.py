"""DuckDB SQL equivalents of the ``storage`` queries."""

from tillhouse.queries.shared_sql import (
    SNAPSHOT_TIME,
    TABLE_NAMES,
    hours_between_sql,
    parse_timestamp_sql,
)

_TABLES = ("products", "orders", "order_items")

ROW_COUNT_CHECK = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows
    FROM stored_{name}""" for name in _TABLES
)

TABLE_FRESHNESS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, max(ingestion_timestamp) AS latest_write,
        count(*) AS latest_rows, {hours_between_sql("latest_write", SNAPSHOT_TIME)} AS age_hours,
        coalesce(age_hours > 24, false) AS is_stale
    FROM stored_{name}
    WHERE ingestion_timestamp = (SELECT max(ingestion_timestamp) FROM stored_{name})"""
    for name in _TABLES
)

TABLE_HEALTH = f"""
WITH required AS (
    SELECT bucket_name, unnest({list(_TABLES)}) AS table_name
    FROM (SELECT bucket_name FROM bucket_objects UNION SELECT bucket_name FROM catalog_entries)
)
SELECT r.bucket_name, r.table_name, count(o.object_key) > 0 AS log_present,
    count(c.table_name) > 0 AS in_catalog, max(o.last_modified) AS latest_commit_at,
    {hours_between_sql("latest_commit_at", SNAPSHOT_TIME)} AS age_hours,
    coalesce(age_hours > 24, false) AS is_stale
FROM required r
LEFT JOIN catalog_entries c ON c.bucket_name = r.bucket_name AND c.table_name = r.table_name
LEFT JOIN bucket_objects o ON o.bucket_name = r.bucket_name
    AND starts_with(o.object_key, 'dwh/' || r.table_name || '/_delta_log/')
GROUP BY r.bucket_name, r.table_name"""

QUALITY_GATE = f"""
SELECT bucket_name,
    CASE WHEN unlogged IS NOT NULL THEN 'missing_log'
        WHEN unlisted IS NOT NULL THEN 'missing_catalog_entry'
        WHEN stale IS NOT NULL THEN 'stale' ELSE 'passed' END AS verdict,
    coalesce(unlogged, unlisted, stale) AS failed_tables
FROM (
    SELECT bucket_name,
        string_agg(table_name, ',' ORDER BY place) FILTER (NOT log_present) AS unlogged,
        string_agg(table_name, ',' ORDER BY place) FILTER (NOT in_catalog) AS unlisted,
        string_agg(table_name, ',' ORDER BY place) FILTER (is_stale) AS stale
    FROM ({TABLE_HEALTH}) JOIN {TABLE_NAMES} USING (table_name) GROUP BY bucket_name
)"""

PARTITION_INVENTORY = """
WITH partitions AS (
    SELECT bucket_name, parts[2] AS table_name, parts[3] AS partition_folder,
        parts[3][strpos(parts[3], '=') + 1:] AS written, count(*) AS file_count,
        sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS last_modified
    FROM (SELECT *, string_split(object_key, '/') AS parts FROM bucket_objects)
    WHERE len(parts) = 4 AND parts[1] = 'dwh' AND parts[2] IN ('products', 'orders', 'order_items')
        AND contains(parts[3], '=') AND ends_with(parts[4], '.parquet')
    GROUP BY ALL
)
SELECT bucket_name, table_name, partition_folder,
    split_part(partition_folder, '=', 1) AS partition_column,
    CASE WHEN written <> '__HIVE_DEFAULT_PARTITION__' THEN array_to_string([
        CASE WHEN length(piece) = 3 THEN chr(('0x' || piece[2:])::INT) ELSE piece END
        FOR piece IN regexp_extract_all(written, '(?s)%[0-9A-Fa-f]{2}|.')
    ], '') END AS partition_value,
    file_count, total_bytes, last_modified
FROM partitions"""

CATALOG_SYNC_PLAN = """
WITH logs AS (
    SELECT bucket_name, parts[2] AS table_name, max(last_modified) AS latest_commit_at
    FROM (SELECT *, string_split(object_key, '/') AS parts FROM bucket_objects)
    WHERE len(parts) >= 4 AND parts[1] = 'dwh' AND parts[2] <> '' AND parts[3] = '_delta_log'
    GROUP BY ALL
)
SELECT bucket_name, table_name, latest_commit_at, updated_at AS registered_at,
    CASE WHEN updated_at IS NULL THEN 'register'
        WHEN latest_commit_at IS NULL THEN 'review'
        WHEN trim(table_path, '/') IS DISTINCT FROM 'dwh/' || table_name THEN 'repoint'
        WHEN latest_commit_at > updated_at THEN 'refresh' ELSE 'none' END AS action
FROM logs FULL JOIN catalog_entries USING (bucket_name, table_name)"""

OBJECT_EXPIRY = f"""
SELECT bucket_name, zone,
    count(*) FILTER (NOT expired) AS kept_objects,
    coalesce(sum(size_bytes) FILTER (NOT expired), 0)::BIGINT AS kept_bytes,
    count(*) FILTER (expired) AS expired_objects,
    coalesce(sum(size_bytes) FILTER (expired), 0)::BIGINT AS expired_bytes
FROM (
    SELECT *, {hours_between_sql("last_modified", SNAPSHOT_TIME)} > kept_days * 24 AS expired
    FROM bucket_objects JOIN (VALUES ('archived', 90), ('rejected', 30)) z(zone, kept_days)
        ON starts_with(object_key, zone || '/')
) GROUP BY ALL"""

ARCHIVE_MANIFEST = """
SELECT bucket_name, object_key AS source_key,
    'archived/2025/04/02/000000/' || object_key AS archive_key, size_bytes
FROM bucket_objects WHERE starts_with(object_key, 'raw/') AND NOT ends_with(object_key, '/')"""

LANDING_MANIFEST = """
SELECT file_path AS source_key, 'archived/2025/07/02/000000/' || file_path AS archive_key,
    octet_length(file_bytes) AS size_bytes
FROM landed_files WHERE starts_with(file_path, 'raw/') AND NOT ends_with(file_path, '/')"""

ARCHIVE_REPORT = f"""
WITH moves AS ({ARCHIVE_MANIFEST})
(SELECT bucket_name,
    (row_number() OVER (PARTITION BY bucket_name ORDER BY source_key))::INT AS entry_no,
    source_key, archive_key, count(*) OVER (PARTITION BY bucket_name) AS archived_count
FROM moves QUALIFY entry_no <= 20)
UNION ALL
SELECT DISTINCT bucket_name, 0, NULL, NULL, 0 FROM bucket_objects ANTI JOIN moves USING (bucket_name)"""

_STAMP = "concat(parts[2], '-', parts[3], '-', parts[4], ' ', clock[:2], ':', clock[3:4], ':', clock[5:])"

ARCHIVE_RESTORE_PLAN = f"""
WITH archived AS (
    SELECT bucket_name, array_to_string(parts[6:], '/') AS restore_key, object_key AS archive_key,
        {parse_timestamp_sql(_STAMP)} AS archived_at, size_bytes
    FROM (SELECT *, string_split(object_key, '/') AS parts, parts[5] AS clock FROM bucket_objects)
    WHERE parts[1] = 'archived' AND length(parts[2]) = 4 AND length(clock) = 6
        AND parts[6] = 'raw' AND len(parts) > 6 AND parts[-1] <> ''
)
SELECT *, EXISTS (
    FROM bucket_objects o WHERE o.bucket_name = a.bucket_name AND o.object_key = a.restore_key
) AS would_overwrite
FROM archived a QUALIFY archived_at = max(archived_at) OVER (PARTITION BY bucket_name)"""
