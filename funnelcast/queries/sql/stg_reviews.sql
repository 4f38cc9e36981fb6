SELECT review_id, order_id, review_score, parsed AS review_creation_date
FROM (SELECT *, try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS parsed FROM shop_reviews) r
WHERE strftime(parsed, '%Y-%m-%d %H:%M:%S') = r.review_creation_date AND year(parsed) > 0
