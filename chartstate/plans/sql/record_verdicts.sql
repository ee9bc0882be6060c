SELECT record_id, violations = '' AS valid, violations FROM checked WHERE record_id IS NOT NULL
