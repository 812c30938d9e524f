-- Per accord: products listing it, posts mentioning it as a whole phrase, their mean sentiment.
WITH listed AS (
    SELECT accord, count(*) AS product_count
    FROM (SELECT unnest(list_distinct(list_transform(string_split(main_accords, ','),
                                                     lambda a: lower(regexp_replace(a, '^\s+|\s+$', '', 'g'))))) AS accord
          FROM perfumes)
    WHERE accord <> '' GROUP BY accord),
posts AS (
    SELECT log_id, any_value(lower(post_text)) AS text,
           any_value(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS score
    FROM sentiment_logs GROUP BY log_id)
SELECT accord, any_value(product_count) AS product_count, count(log_id) AS post_count, avg(score) AS avg_sentiment
FROM listed LEFT JOIN posts
  ON contains(text, accord)
 AND regexp_matches(text, '(^|[^\p{L}\p{M}\p{Nd}])' || regexp_escape(accord) || '($|[^\p{L}\p{M}\p{Nd}])')
GROUP BY accord
