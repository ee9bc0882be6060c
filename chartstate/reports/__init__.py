"""Reports over the log, the saved pages, the exported records and the video table."""
