-- Every review with its 0/1 keyword flag.
SELECT user_id,
       CAST(coalesce(regexp_matches(lower(review_str), '(^|[ \t\n\v\f\r])good([ \t\n\v\f\r]|$)'), false) AS INTEGER) AS positive_review,
       review_id
FROM movie_review
