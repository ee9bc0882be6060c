SELECT id, etag, "partition", "offset", title, viewCount FROM valid_messages
