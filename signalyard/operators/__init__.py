"""DataFrame -> DataFrame operators, grouped by the collector's jobs.

ingest     validation, time normalisation, bulk splitting, quota, reject report, id stamping
eventlog   the ordered log: distinct entries, scans, lookups, packing, append, delete, trim
monitor    log volume, rate, size, consumer backlog and per-stream summaries
sync       incremental warehouse loads: cursor scans, anti-join, checkpoints, run records
applog     rotated text logs as numbered, multi-line entries
analytics  reports over accepted events
runs       reports over the sync run history
"""
