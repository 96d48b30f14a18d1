SELECT path, feed, size_bytes, modified_at FROM landing_files
WHERE path NOT IN (SELECT path FROM expected_files)
