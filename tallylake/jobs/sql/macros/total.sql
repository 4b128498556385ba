coalesce(fsum({column}), 0)
