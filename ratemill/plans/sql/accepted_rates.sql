FROM (${loadable_rates}) WHERE load_seq NOT IN (
    SELECT load_seq FROM (${checked_rows}) WHERE NOT loadable
)
