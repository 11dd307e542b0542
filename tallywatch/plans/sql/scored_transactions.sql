WITH valid AS ${valid_transactions},
limited AS (SELECT *, ${amount_threshold:valid} AS threshold FROM valid)
SELECT * FROM ${standard_rules:limited}
