SELECT * EXCLUDE (n_periods, last_period_end, worst_drawdown) FROM parameter_sets
