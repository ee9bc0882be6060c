SELECT "partition", "offset", "timestamp", octet_length(value)::INT AS value_bytes FROM log
