SELECT "timestamp", md5(value) AS value_md5 FROM log
