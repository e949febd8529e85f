"""DataFrame-to-DataFrame operators: workload, admission, access, validation, reports,
ordering, scoring, integrity and batch maintenance."""
