SELECT quantile_cont(amount, 0.95) FROM $1 WHERE NOT isnan(amount)
