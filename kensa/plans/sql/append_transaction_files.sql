-- The history after appending every file once: the typed feed without file_modified_at.
SELECT * EXCLUDE (file_modified_at) FROM typed
