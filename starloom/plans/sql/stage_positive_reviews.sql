-- Reviews that hold the keyword, flagged positive.
SELECT user_id, 1 AS positive_review, review_id
FROM movie_review
WHERE regexp_matches(lower(review_str), '(^|[ \t\n\v\f\r])good([ \t\n\v\f\r]|$)')
