-- with: incremental_checks
SELECT check_name, observed, passed FROM incremental_checks
