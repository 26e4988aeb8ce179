-- Reviews with both required ids, flagged 1 when the lower-cased text has
-- a token (cut at single ASCII white-space characters) equal to 'good'.
SELECT user_id,
       CAST(coalesce(regexp_matches(lower(review_str), '(^|[ \t\n\v\f\r])good([ \t\n\v\f\r]|$)'), false) AS INTEGER) AS positive_review,
       review_id
FROM movie_review
WHERE user_id IS NOT NULL AND review_id IS NOT NULL
