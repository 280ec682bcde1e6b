SELECT * EXCLUDE (kinds) FROM routed_uploads
