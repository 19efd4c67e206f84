-- uses: runs
SELECT
    run_id,
    format('run={}-{}', left(regexp_replace(run_id, '\W', '-', 'g'), 100),
        left(sha256(run_id), 16)) AS folder,
    format('run_date={}/{}', run_date, folder) AS by_date,
    format('year={}/month={}/day={}/{}', year(run_date), month(run_date), day(run_date), folder)
        AS by_day
FROM runs
