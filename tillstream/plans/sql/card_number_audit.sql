WITH cards AS (
    SELECT coalesce(merchant, '') AS merchant, nullif(replace(replace(credit_card_num, ' ', ''), '-', ''), '') AS card
    FROM processed_transactions
),
judged AS (
    SELECT *,
           CASE WHEN card IS NULL THEN 'absent'
                WHEN NOT regexp_full_match(card, '[0-9]+') THEN 'not_digits'
                WHEN length(card) NOT BETWEEN 12 AND 19 THEN 'bad_length'
                WHEN list_sum([
                    CASE WHEN i % 2 = 1 THEN card[-i]::INT ELSE [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][card[-i]::INT + 1] END
                    FOR i IN range(1, length(card) + 1)
                ]) % 10 <> 0 THEN 'bad_checksum'
                ELSE 'valid' END AS verdict
    FROM cards
)
SELECT merchant, verdict, count(*) AS payments, count(DISTINCT card) AS cards,
       count(*) / sum(count(*)) OVER (PARTITION BY merchant) AS share
FROM judged GROUP BY merchant, verdict
