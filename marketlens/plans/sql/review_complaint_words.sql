WITH read AS (
    SELECT CASE WHEN review_score IN (1, 2) THEN 1 ELSE 0 END AS low,
           list_distinct(regexp_extract_all(lower(concat_ws(' ', review_comment_title, review_comment_message)), '\p{L}+')) AS words
    FROM order_reviews_dataset WHERE review_score IS NOT NULL
)
SELECT word, count(*) AS review_count, CAST(sum(low) AS BIGINT) AS low_count, avg(low) AS low_share,
       avg(low) / nullif((SELECT avg(low) FROM read WHERE len(words) > 0), 0) AS lift
FROM (SELECT low, unnest(words) AS word FROM read) GROUP BY word
