WITH {costed_jobs}
SELECT * FROM cfg
