"""Schemas of the network's tables. All timestamps are UTC, stored without a time zone."""

from skyledger.sensors import READING_COLUMNS

MESSAGES_SCHEMA = (
    "payload_id bigint, station_id bigint, received_at timestamp_ntz, body binary"
)

ARCHIVE_SCHEMA = (
    "payload_id bigint, station_id bigint, timestamp_utc timestamp_ntz, "
    + ", ".join(f"{column} double" for column in READING_COLUMNS)
)

RESPONSES_SCHEMA = "response_id bigint, station_id bigint, polled_at timestamp_ntz, http_status int, body string"

PAGES_SCHEMA = (
    "run_id bigint, page_rank int, site_id bigint, fetched_at timestamp_ntz, "
    "url string, status int, html string"
)

SITES_SCHEMA = "site_id bigint, page_rank int, url string"

REPLIES_SCHEMA = (
    "reply_id bigint, run_id bigint, fetched_at timestamp_ntz, "
    "url string, status int, content binary"
)

STORED_IMAGES_SCHEMA = "file_name string, saved_at timestamp_ntz, content binary"

STATIONS_SCHEMA = (
    "station_id bigint, station_name string, site_id bigint, latitude double, longitude double, "
    "elevation_m double, utc_offset_min int, interval_s int"
)

SENSOR_FIELDS_SCHEMA = "sensor_key string, column_name string, unit string, min_valid double, max_valid double"

CATALOG_SCHEMA = "table_name string, column_name string"
