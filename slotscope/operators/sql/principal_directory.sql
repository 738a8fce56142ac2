WITH {principal_directory}
SELECT email, principal_type, accountable_owner_email, director_email, director_name, attribution_source
FROM directory
