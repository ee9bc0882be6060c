SELECT * FROM records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, record_id DESC) = 1
