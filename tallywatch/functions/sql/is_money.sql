NOT isnan($1) AND abs($1) < 1e13
