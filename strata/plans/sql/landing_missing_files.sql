SELECT path, feed FROM expected_files WHERE path NOT IN (SELECT path FROM landing_files)
