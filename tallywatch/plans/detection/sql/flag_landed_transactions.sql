WITH joined AS ${denormalize_transactions}
SELECT * FROM ${flagged_rows:joined}
