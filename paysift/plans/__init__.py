"""Jobs: functions of (spark, root, ...) that read the feeds under ``root``,
run the operators and return (and where the job says so, write) a table."""
