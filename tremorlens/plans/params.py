"""Default parameters of the jobs (all times UTC)."""

# Start of the replayed sensor period and its end (31 days and one minute).
REPLAY_START = "2020-01-05 04:39:00"
REPLAY_END = "2020-02-05 04:40:00"
# Registry snapshot used to pick the devices to replay.
REGISTRY_AS_OF = "2020-01-05 00:00:01"
COUNTRY = "mx"
SLICE_SECONDS = 30
# Inspection queries over the stored tables.
REPORT_AFTER = "2020-01-05 04:48:00"
REPORT_SINCE = "2020-01-05 04:40:00"
REPORT_AT = "2020-01-05 04:43:00"
REPORT_DEVICE = "005"
REPORT_SINCE_DEVICE = "016"
PEAKS_LIMIT = 400
SECONDS_LIMIT = 500
# Lateness the per-second peak stage waits for, in seconds.
LATENESS_SECONDS = 1.0
# Stagger window range, in seconds.
STAGGER_RANGE_SECONDS = 1.0
# Start position for consuming the result streams.
CONSUME_FROM = "2020-01-20 00:00:00"
MAX_RECORDS_PER_BATCH = 10_000
