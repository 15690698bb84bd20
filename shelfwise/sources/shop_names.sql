-- The names under which shops appear in documents.
SELECT raw_store, canon, wholesale FROM store_names WHERE in_keep
