WITH merchants AS (
    SELECT
        ${match_name:merchant} AS merchant_name, count(*) AS transactions,
        count(*) FILTER (is_flagged) AS flagged,
        count(DISTINCT account_id) FILTER (is_flagged) AS flagged_accounts,
        flagged / (transactions + 20) AS risk
    FROM ${scored_transactions}
    WHERE merchant_name IS NOT NULL
    GROUP BY merchant_name
)
SELECT row_number() OVER (ORDER BY risk DESC, merchant_name)::INTEGER AS rank_no, *
FROM merchants
QUALIFY rank_no <= 100
