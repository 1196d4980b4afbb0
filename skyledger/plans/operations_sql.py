"""Reference SQL (DuckDB) for landing, ledger, version and serving queries."""

# Landing status of every listed flight file.
FLIGHT_FILE_LANDING_SQL = (
    "WITH f AS (SELECT l.file_path, l.file_year, l.file_month, l.sha256, l.size_bytes, "
    "CAST(coalesce(c.n, 0) AS BIGINT) AS row_count FROM landed_files l LEFT JOIN (SELECT source_file, count(*) AS n "
    "FROM flight_rows GROUP BY ALL) c ON l.file_path = c.source_file WHERE l.source_kind = 'flights'), "
    "m AS (SELECT DISTINCT file_path, sha256, size_bytes, row_count, manifest_state FROM file_manifests), "
    "j AS (SELECT f.file_path, bool_or(m.manifest_state IS NOT NULL AND NOT (f.sha256 IS NOT DISTINCT FROM m.sha256 "
    "AND f.size_bytes IS NOT DISTINCT FROM m.size_bytes AND f.row_count IS NOT DISTINCT FROM m.row_count)) AS x, "
    "bool_or(m.manifest_state = 'complete') AS c, bool_or(m.manifest_state = 'pending') AS p "
    "FROM f LEFT JOIN m ON f.file_path = m.file_path GROUP BY f.file_path) "
    "SELECT f.*, CASE WHEN coalesce(x, false) THEN 'conflict' WHEN coalesce(c, false) THEN 'already_ingested' "
    "WHEN coalesce(p, false) THEN 'recovered' ELSE 'ingested' END AS status FROM f JOIN j USING (file_path)")

# Landing status of the listed airport file.
AIRPORT_LIST_LANDING_SQL = (
    "WITH f AS (SELECT file_path, sha256, size_bytes, (SELECT count(*) FROM airport_rows) AS row_count "
    "FROM landed_files WHERE source_kind = 'airports'), "
    "m AS (SELECT DISTINCT file_path, sha256, size_bytes, manifest_state FROM file_manifests), "
    "j AS (SELECT f.file_path, bool_or(m.manifest_state IS NOT NULL AND NOT (f.sha256 IS NOT DISTINCT FROM m.sha256 "
    "AND f.size_bytes IS NOT DISTINCT FROM m.size_bytes)) AS x, bool_or(m.manifest_state = 'complete') AS c, "
    "bool_or(m.manifest_state = 'pending') AS p FROM f LEFT JOIN m ON f.file_path = m.file_path "
    "GROUP BY f.file_path) "
    "SELECT f.file_path, f.sha256, f.size_bytes, f.row_count, CAST(14 AS INTEGER) AS column_count, "
    "CASE WHEN coalesce(x, false) THEN 'conflict' WHEN coalesce(c, false) THEN 'already_ingested' "
    "WHEN coalesce(p, false) THEN 'recovered' ELSE 'ingested' END AS status FROM f JOIN j USING (file_path)")

# Manifest row counts against parsed rows.
MANIFEST_ROW_CHECK_SQL = (
    "WITH p AS (SELECT DISTINCT l.file_path, m.row_count AS manifest_row_count FROM landed_files l "
    "JOIN file_manifests m ON l.file_path = m.file_path AND l.sha256 = m.sha256 "
    "WHERE l.source_kind = 'flights' AND m.manifest_state = 'complete'), "
    "c AS (SELECT source_file, count(*) AS n FROM flight_rows GROUP BY ALL) "
    "SELECT file_path, manifest_row_count, CAST(coalesce(n, 0) AS BIGINT) AS parsed_rows, "
    "coalesce(manifest_row_count = coalesce(n, 0), false) AS consistent FROM p LEFT JOIN c "
    "ON p.file_path = c.source_file")

# Latest ledger record per stage and source file.
LEDGER_LATEST_RECORDS_SQL = (
    "SELECT stage, source_file, run_id, report_year, report_month, flight_source_sha256, airport_source_sha256, "
    "delay_threshold_minutes, input_rows, processed_at FROM (SELECT *, row_number() OVER (PARTITION BY stage, "
    "source_file ORDER BY processed_at DESC, run_id DESC) AS rn FROM stage_runs) WHERE rn = 1")

# The trusted stored version to read per stage and source file.
CURRENT_VERSIONS_SQL = (
    "WITH t AS (SELECT * FROM stored_versions v WHERE EXISTS (SELECT 1 FROM stage_runs r WHERE r.stage = v.stage "
    "AND r.source_file = v.source_file AND r.flight_source_sha256 = v.flight_source_sha256 "
    "AND r.airport_source_sha256 IS NOT DISTINCT FROM v.airport_source_sha256 "
    "AND r.delay_threshold_minutes IS NOT DISTINCT FROM v.delay_threshold_minutes)) "
    "SELECT stage, source_file, version_path, flight_source_sha256, airport_source_sha256, delay_threshold_minutes "
    "FROM (SELECT *, row_number() OVER (PARTITION BY stage, source_file ORDER BY written_at DESC, version_path) "
    "AS rn FROM t) WHERE rn = 1")

_MATCH = ("(x.flight_source_sha256 = f.sha256 AND (x.stage = 'silver' OR x.airport_source_sha256 = "
          "(SELECT max(sha256) FROM landed_files WHERE source_kind = 'airports')) AND "
          "(x.stage NOT IN ('carrier_gold', 'analytics_gold') OR x.delay_threshold_minutes = 15))")

# Resume status of every flight file and stage.
STAGE_RESUME_PLAN_SQL = (
    "WITH f AS (SELECT file_path AS source_file, sha256 FROM landed_files WHERE source_kind = 'flights'), "
    "g AS (SELECT source_file, sha256, unnest(['silver', 'enriched', 'carrier_gold', 'analytics_gold']) AS stage "
    "FROM f), "
    f"r AS (SELECT x.source_file, x.stage, bool_or(coalesce({_MATCH}, false)) AS m, "
    f"bool_or(NOT coalesce({_MATCH}, false)) AS o FROM stage_runs x JOIN f ON x.source_file = f.source_file "
    "GROUP BY ALL), "
    f"d AS (SELECT x.source_file, x.stage, bool_or(coalesce({_MATCH}, false)) AS m, "
    f"bool_or(NOT coalesce({_MATCH}, false)) AS o FROM stored_versions x JOIN f ON x.source_file = f.source_file "
    "GROUP BY ALL) "
    "SELECT g.source_file, g.stage, CASE WHEN coalesce(r.m, false) AND coalesce(d.m, false) THEN 'complete' "
    "WHEN coalesce(r.o, false) OR coalesce(d.o, false) THEN 'conflict' "
    "WHEN NOT coalesce(r.m, false) AND NOT coalesce(d.m, false) THEN 'pending' "
    "WHEN g.stage = 'silver' AND coalesce(d.m, false) AND NOT coalesce(r.m, false) THEN 'pending' "
    "ELSE 'incomplete' END AS status FROM g LEFT JOIN r ON g.source_file = r.source_file AND g.stage = r.stage "
    "LEFT JOIN d ON g.source_file = d.source_file AND g.stage = d.stage")

# Stable document id per served carrier row.
SERVED_DOCUMENT_IDS_SQL = (
    "SELECT report_year, report_month, reporting_airline, sha256('{\"collection\":\"carrier_summary\",\"keys\":"
    "{\"report_month\":' || coalesce(CAST(report_month AS VARCHAR), 'null') || ',\"report_year\":' || "
    "coalesce(CAST(report_year AS VARCHAR), 'null') || ',\"reporting_airline\":' || "
    "coalesce(CAST(to_json(reporting_airline) AS VARCHAR), 'null') || '}}') AS document_id "
    "FROM served_carrier_rows")
