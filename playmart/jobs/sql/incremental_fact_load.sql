SELECT strftime(file_date, '%Y-%m') AS delivery, year, month,
       count(*) AS row_count, count(DISTINCT user_id) AS user_count
FROM artist_pairs
GROUP BY 1, 2, 3
