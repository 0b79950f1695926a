"""DuckDB SQL stating what jobs return, over the tables registered as views.

These are independent statements of each job's result, written directly in
SQL without the library's code; the tests compare the Spark jobs with them.
Times are compared in UTC (run DuckDB with TimeZone = 'UTC').
"""

from __future__ import annotations

# A client time text parsed by the strict ISO rule; yields ts (UTC) and zoned.
_PARSE = r"""
    regexp_extract(regexp_replace({col}, '^\s+|\s+$', '', 'g'),
        '^(\d{{4}})-(\d{{2}})-(\d{{2}})(?:[T ](\d{{2}}):(\d{{2}})(?::(\d{{2}})(?:\.(\d{{1,6}}))?)?(Z|[+-]\d{{2}}:\d{{2}})?)?$',
        ['y','mo','d','h','mi','s','f','z']) AS {name}
"""


def _time_of(p: str) -> str:
    """UTC timestamp from a regexp_extract struct p (null when not a valid time)."""
    return f"""
    CASE WHEN {p}.y <> '' AND coalesce(nullif({p}.s,''),'0')::int < 60 AND coalesce(nullif({p}.h,''),'0')::int < 24
          AND ({p}.z IN ('', 'Z') OR substr({p}.z, 2, 2)::int <= 18)
    THEN try(make_timestamp({p}.y::int, {p}.mo::int, {p}.d::int, coalesce(nullif({p}.h,''),'0')::int,
                  coalesce(nullif({p}.mi,''),'0')::int, coalesce(nullif({p}.s,''),'0')::int)
              + to_microseconds(coalesce(nullif(rpad({p}.f, 6, '0'), '')::bigint, 0))
              - CASE WHEN {p}.z IN ('', 'Z') THEN INTERVAL 0 MINUTE
                     ELSE to_minutes((CASE WHEN substr({p}.z,1,1) = '-' THEN -1 ELSE 1 END)
                                     * (substr({p}.z,2,2)::int * 60 + substr({p}.z,5,2)::int)) END)
    END"""


_SINGLE = f"""
single AS (
    SELECT request_id, client, received_at, event_name, captured_at AS captured_text, site, app, "user", properties,
           {_PARSE.format(col='captured_at', name='p')}
    FROM (SELECT DISTINCT ON (request_id) * FROM event_payloads)
),
single_rows AS (
    SELECT request_id, client, received_at,
           CASE WHEN event_name IS NULL OR event_name = '' OR captured_text IS NULL OR captured_text = ''
                THEN 'Missing required fields: ' || concat_ws(', ',
                     CASE WHEN event_name IS NULL OR event_name = '' THEN 'event_name' END,
                     CASE WHEN captured_text IS NULL OR captured_text = '' THEN 'captured_at' END)
                WHEN ({_time_of('p')}) IS NULL THEN 'Invalid captured_at' END AS error,
           event_name, ({_time_of('p')}) AS ts, site, app, "user",
           CASE WHEN properties IS NULL OR properties = '' THEN '{{}}' ELSE properties END AS properties
    FROM single
)"""

_BULK = f"""
bulk AS (SELECT DISTINCT ON (request_id) * FROM bulk_requests),
lists AS (
    SELECT request_id, client, received_at,
           CASE WHEN json_valid(events) AND json_type(events::json) = 'ARRAY' THEN json_extract(events::json, '$[*]') END AS els
    FROM bulk
),
elements AS (
    SELECT request_id, client, received_at, NULL::int AS pos, NULL::json AS el, 'Events must be a list' AS prior
    FROM lists WHERE els IS NULL
    UNION ALL
    SELECT request_id, client, received_at, (i - 1)::int AS pos, els[i] AS el,
           CASE WHEN json_type(els[i]) <> 'OBJECT' OR els[i] IS NULL THEN 'Event must be an object' END
    FROM lists, range(1, len(els) + 1) AS r(i) WHERE els IS NOT NULL
),
fields AS (
    SELECT request_id, pos, client, received_at, prior,
           CASE WHEN prior IS NULL THEN json_extract_string(el, '$.event_name') END AS event_name,
           CASE WHEN prior IS NULL THEN json_extract_string(el, '$.captured_at') END AS captured_text,
           CASE WHEN prior IS NULL THEN json_extract_string(el, '$.site') END AS site,
           CASE WHEN prior IS NULL THEN json_extract_string(el, '$.app') END AS app,
           CASE WHEN prior IS NULL THEN json_extract_string(el, '$.user') END AS "user",
           CASE WHEN prior IS NULL THEN json_extract_string(el, '$.properties') END AS properties
    FROM elements
),
parsed AS (SELECT *, {_PARSE.format(col='captured_text', name='p')} FROM fields),
bulk_rows AS (
    SELECT request_id, pos, client, received_at,
           coalesce(prior,
             CASE WHEN event_name IS NULL OR event_name = '' OR captured_text IS NULL OR captured_text = ''
                  THEN 'Missing required fields: ' || concat_ws(', ',
                       CASE WHEN event_name IS NULL OR event_name = '' THEN 'event_name' END,
                       CASE WHEN captured_text IS NULL OR captured_text = '' THEN 'captured_at' END)
                  WHEN ({_time_of('p')}) IS NULL THEN 'Invalid captured_at' END) AS error,
           event_name, ({_time_of('p')}) AS ts, site, app, "user",
           CASE WHEN properties IS NULL OR properties = '' THEN '{{}}' ELSE properties END AS properties
    FROM parsed
),
all_rows AS (
    SELECT 'single' AS endpoint, request_id, 0 AS pos, client, received_at, error, event_name,
           CASE WHEN error IS NULL THEN ts END AS captured_at, site, app, "user", properties FROM single_rows
    UNION ALL
    SELECT 'bulk', request_id, pos, client, received_at, error, event_name,
           CASE WHEN error IS NULL THEN ts END, site, app, "user", properties FROM bulk_rows
),
accepted AS (SELECT * FROM all_rows WHERE error IS NULL)"""

_ENTRIES = r"""
entries AS (
    SELECT DISTINCT ON (tenant, stream, entry_id) tenant, stream, entry_id, data,
           split_part(entry_id, '-', 1)::bigint AS ms, split_part(entry_id, '-', 2)::bigint AS seq
    FROM stream_entries
)"""

ORACLE_SQL: dict[str, str] = {
    "validate_required": """
        SELECT request_id,
               list_filter([CASE WHEN event_name IS NULL OR event_name = '' THEN 'event_name' END,
                            CASE WHEN captured_at IS NULL OR captured_at = '' THEN 'captured_at' END], lambda x: x IS NOT NULL) AS missing,
               'Missing required fields: ' || array_to_string(list_filter(
                           [CASE WHEN event_name IS NULL OR event_name = '' THEN 'event_name' END,
                            CASE WHEN captured_at IS NULL OR captured_at = '' THEN 'captured_at' END], lambda x: x IS NOT NULL), ', ') AS error
        FROM (SELECT DISTINCT ON (request_id) * FROM event_payloads)
        WHERE event_name IS NULL OR event_name = '' OR captured_at IS NULL OR captured_at = ''
    """,
    "normalize_captured_at": f"""
        WITH t AS (SELECT request_id, captured_at AS captured_text, {_PARSE.format(col='captured_at', name='p')}
                   FROM (SELECT DISTINCT ON (request_id) * FROM event_payloads) WHERE captured_at IS NOT NULL)
        SELECT request_id, captured_text, ({_time_of('p')}) AS captured_at,
               CASE WHEN ({_time_of('p')}) IS NOT NULL THEN p.z <> '' END AS zoned
        FROM t
    """,
    "ingest_events": f"""
        WITH {_SINGLE}
        SELECT request_id, client, received_at, error IS NULL AS accepted, error, event_name,
               CASE WHEN error IS NULL THEN ts END AS captured_at, site, app, "user", properties
        FROM single_rows
    """,
    "ingest_bulk": f"""
        WITH {_SINGLE}, {_BULK}
        SELECT request_id, pos, client, received_at, error IS NULL AS accepted, error, event_name,
               CASE WHEN error IS NULL THEN ts END AS captured_at, site, app, "user", properties
        FROM bulk_rows
    """,
    "event_counts_daily": f"""
        WITH {_SINGLE}, {_BULK}
        SELECT captured_at::date AS day, event_name, app, count(*) AS events FROM accepted GROUP BY ALL
    """,
    "daily_active_sites": f"""
        WITH {_SINGLE}, {_BULK}
        SELECT captured_at::date AS day, app, count(DISTINCT site) AS sites FROM accepted
        WHERE site IS NOT NULL AND app IS NOT NULL GROUP BY ALL
    """,
    "clock_skew_events": f"""
        WITH {_SINGLE}, {_BULK}, d AS (
            SELECT *, (epoch_us(received_at) - epoch_us(captured_at)) / 1e6 AS delay_seconds FROM accepted)
        SELECT endpoint, request_id, pos, site, app, event_name, captured_at, received_at,
               CASE WHEN delay_seconds < -60 THEN 'ahead' ELSE 'late' END AS kind, delay_seconds
        FROM d WHERE delay_seconds < -60 OR delay_seconds > 86400
    """,
    "repeated_events": f"""
        WITH {_SINGLE}, {_BULK}
        SELECT event_name, captured_at, site, app, "user", properties, count(*) AS copies,
               min(received_at) AS first_received, max(received_at) AS last_received
        FROM accepted GROUP BY ALL HAVING count(*) >= 2
    """,
    "top_sites": f"""
        WITH {_SINGLE}, {_BULK}, s AS (SELECT site, count(*) AS events FROM accepted WHERE site IS NOT NULL GROUP BY site)
        SELECT row_number() OVER (ORDER BY events DESC, site::blob) AS rank, site, events,
               events / (SELECT sum(events) FROM s) AS share
        FROM s ORDER BY events DESC, site::blob LIMIT 20
    """,
    "reject_reasons_daily": f"""
        WITH {_SINGLE}, {_BULK}
        SELECT received_at::date AS day, endpoint, error, count(*) AS rejected, count(DISTINCT request_id) AS requests
        FROM all_rows WHERE error IS NOT NULL GROUP BY ALL
    """,
    "rate_limit": """
        WITH r AS (
            SELECT 'single' AS endpoint, request_id, client, received_at, 600 AS w FROM (SELECT DISTINCT ON (request_id) * FROM event_payloads)
            UNION ALL
            SELECT 'bulk', request_id, client, received_at, 3600 FROM (SELECT DISTINCT ON (request_id) * FROM bulk_requests)
        ), s AS (
            SELECT *, make_timestamp((floor(epoch_us(received_at) / (w::bigint * 1000000)) * w::bigint * 1000000)::bigint) AS window_start FROM r
        )
        SELECT endpoint, request_id, client, received_at, window_start,
               row_number() OVER (PARTITION BY client, endpoint, window_start ORDER BY received_at, request_id) AS rank,
               row_number() OVER (PARTITION BY client, endpoint, window_start ORDER BY received_at, request_id) > 10 AS over_quota
        FROM s
    """,
    "stream_length": f"WITH {_ENTRIES} SELECT tenant, stream, count(*) AS length FROM entries GROUP BY ALL",
    "stream_rate": f"""
        WITH {_ENTRIES}
        SELECT tenant, stream, count(*) FILTER (WHERE ms >= (SELECT max(ms) FROM entries) - 60000) AS entries
        FROM entries GROUP BY ALL
    """,
    "stream_rate_series": f"""
        WITH {_ENTRIES}
        SELECT tenant, stream, make_timestamp((ms // 60000) * 60000 * 1000) AS minute, count(*) AS entries
        FROM entries GROUP BY ALL
    """,
    "stream_size": f"""
        WITH {_ENTRIES}, sized AS (
            SELECT tenant, stream, sum(list_sum(list_transform(map_entries(data),
                       lambda e: octet_length(encode(e.key)) + coalesce(octet_length(encode(e.value)), 0))))::bigint AS size_bytes
            FROM entries GROUP BY ALL
        )
        SELECT tenant, stream, size_bytes,
               CASE WHEN size_bytes < 1024 THEN size_bytes::varchar || ' B'
                    WHEN size_bytes < 1024 * 1024 THEN printf('%.2f', round_even(size_bytes / 1024.0, 2)) || ' KB'
                    WHEN size_bytes < 1024 * 1024 * 1024 THEN printf('%.2f', round_even(size_bytes / 1048576.0, 2)) || ' MB'
                    ELSE printf('%.2f', round_even(size_bytes / 1073741824.0, 2)) || ' GB' END AS size_label
        FROM sized
    """,
    "stream_lag": f"""
        WITH {_ENTRIES}, g AS (SELECT DISTINCT tenant, stream, consumer_group FROM deliveries),
        pairs AS (
            SELECT g.tenant, g.stream, g.consumer_group, e.entry_id FROM g JOIN entries e USING (tenant, stream)
        )
        SELECT p.tenant, p.stream, p.consumer_group,
               count(*) FILTER (WHERE d.entry_id IS NOT NULL AND d.acked_at IS NULL) AS pending,
               count(*) FILTER (WHERE d.entry_id IS NULL) AS undelivered,
               count(*) FILTER (WHERE d.entry_id IS NULL OR d.acked_at IS NULL) AS lag
        FROM pairs p LEFT JOIN deliveries d USING (tenant, stream, consumer_group, entry_id)
        GROUP BY ALL
        UNION ALL
        SELECT g.tenant, g.stream, g.consumer_group, 0, 0, 0 FROM g
        WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.tenant = g.tenant AND e.stream = g.stream)
    """,
    "consumer_stats": """
        WITH per AS (
            SELECT tenant, stream, consumer_group, consumer, count(*) FILTER (WHERE acked_at IS NULL) AS pending,
                   greatest(max(delivered_at), max(acked_at)) AS last_active
            FROM deliveries GROUP BY ALL
        )
        SELECT tenant, stream, consumer_group, consumer, pending,
               ((epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(last_active)) // 1000) / 1000.0 AS idle_seconds,
               count(*) OVER (PARTITION BY tenant, stream, consumer_group) AS group_consumers,
               sum(pending) OVER (PARTITION BY tenant, stream, consumer_group)::bigint AS group_pending
        FROM per
    """,
    "list_streams": f"""
        WITH {_ENTRIES}
        SELECT tenant, stream, count(*) AS entries FROM entries WHERE tenant = 'collector-a.example' GROUP BY ALL
    """,
    "unsynced_backlog": f"""
        WITH {_ENTRIES}, c AS (SELECT checkpoint, split_part(checkpoint, '-', 1)::bigint AS cm, split_part(checkpoint, '-', 2)::bigint AS cs
                                FROM sync_configs WHERE config_name = 'Collector Event'),
        b AS (SELECT e.* FROM entries e, c WHERE tenant = 'collector-a.example' AND stream = 'events:main'
              AND (c.checkpoint IS NULL OR ms > cm OR (ms = cm AND seq > cs)))
        SELECT 'Collector Event' AS config_name, (SELECT checkpoint FROM c) AS checkpoint, count(*) AS backlog,
               arg_min(entry_id, (ms, seq)) AS oldest_id, arg_max(entry_id, (ms, seq)) AS newest_id
        FROM b
    """,
    "warehouse_duplicate_keys": """
        SELECT tenant, stream, name, count(*) AS copies, count(DISTINCT w) = 1 AS identical
        FROM (SELECT *, row(name, event_name, captured_at, properties, site, "user", app, received_at, creation, modified, tenant, stream)::varchar AS w
              FROM warehouse_events)
        GROUP BY tenant, stream, name HAVING count(*) > 1
    """,
    "scan_id_range": f"""
        WITH {_ENTRIES}
        SELECT row_number() OVER (ORDER BY ms DESC, seq DESC) AS rank, entry_id, data
        FROM entries WHERE tenant = 'collector-a.example' AND stream = 'events:main'
        ORDER BY ms DESC, seq DESC LIMIT 10
    """,
    "unacked_entries": f"""
        WITH {_ENTRIES}, d AS (SELECT * FROM deliveries WHERE tenant = 'collector-a.example' AND stream = 'events:main'
                               AND consumer_group = 'default'),
        c AS (
            SELECT e.entry_id, e.data, e.ms, e.seq,
                   CASE WHEN d.entry_id IS NULL THEN 3
                        WHEN d.acked_at IS NOT NULL THEN NULL
                        WHEN d.consumer = 'worker-2' THEN 1
                        WHEN epoch_ms(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_ms(d.delivered_at) >= 5000 THEN 2 END AS class
            FROM entries e LEFT JOIN d USING (entry_id)
            WHERE e.tenant = 'collector-a.example' AND e.stream = 'events:main'
        )
        SELECT row_number() OVER (ORDER BY class, ms, seq) AS rank, class, entry_id, data
        FROM c WHERE class IS NOT NULL ORDER BY class, ms, seq LIMIT 100
    """,
    "sync_run_report": """
        SELECT run_id, first(config) AS config, first(status) AS status, count(*) AS batches,
               sum(batch_count)::bigint AS read, sum(inserted)::bigint AS inserted, sum(skipped)::bigint AS skipped,
               arg_max(checkpoint, batch_id) FILTER (WHERE checkpoint IS NOT NULL) AS checkpoint,
               min(started_at) AS started_at,
               CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) = 0 THEN max(ended_at) END AS ended_at,
               epoch_us(CASE WHEN count(*) FILTER (WHERE ended_at IS NULL) = 0 THEN max(ended_at) END) / 1e6
                 - epoch_us(min(started_at)) / 1e6 AS duration_seconds
        FROM sync_runs GROUP BY run_id
    """,
    "failed_sync_runs": """
        SELECT run_id, first(config) AS config, first(status) AS status, count(*) AS batches,
               arg_max(error, batch_id) FILTER (WHERE error IS NOT NULL) AS error,
               arg_max(checkpoint, batch_id) FILTER (WHERE checkpoint IS NOT NULL) AS last_checkpoint,
               min(started_at) AS started_at
        FROM sync_runs GROUP BY run_id
        HAVING first(status) = 'Failed' OR (first(status) = 'Running' AND count(*) FILTER (WHERE ended_at IS NULL) > 0)
    """,
    "sync_running_total": """
        SELECT run_id, batch_id, inserted,
               sum(coalesce(inserted, 0)) OVER (PARTITION BY run_id ORDER BY batch_id ROWS UNBOUNDED PRECEDING)::bigint AS total_inserted
        FROM sync_runs
    """,
}
