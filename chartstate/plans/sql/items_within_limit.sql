SELECT page_id, position, region, text ->> '$.id' AS id FROM items WHERE position <= 10
