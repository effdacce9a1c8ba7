SELECT layer, kind, count(*) AS checks, count(*) FILTER (status = 'pass') AS passed,
    count(*) FILTER (status = 'warn') AS warned, count(*) FILTER (status = 'error') AS errored,
    sum(failures)::BIGINT AS failures
FROM check_results GROUP BY layer, kind
