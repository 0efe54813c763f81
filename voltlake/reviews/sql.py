"""DuckDB reference queries over the raw tables, used by the tests to verify the review analysis."""

from voltlake.models.sql import CUSTOMER_SEGMENTATION, SILVER_PRODUCT_REVIEWS

_REVIEWS_WITH_TEXT = (
    f"SELECT * FROM ({SILVER_PRODUCT_REVIEWS}) WHERE review_text IS NOT NULL"
)
_WORD_PATTERN = r"'\pL+(?:''\pL+)*'"
_NUMERIC_CUSTOMER_ID = r"""
try_cast(if(regexp_full_match(r.customer_id, ' *[+-]?\d+ *'), r.customer_id, NULL) AS BIGINT)
"""

REVIEW_RATING_STATISTICS = f"""
SELECT count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT rating::DOUBLE AS x FROM ({_REVIEWS_WITH_TEXT}))
"""

REVIEWS_BY_MODEL = f"""
SELECT vehicle_model, count(*) AS review_count FROM ({_REVIEWS_WITH_TEXT})
WHERE vehicle_model IS NOT NULL
GROUP BY ALL
"""

CLEAN_REVIEW_TEXT = f"""
WITH reviews AS ({_REVIEWS_WITH_TEXT}),
names AS (SELECT DISTINCT lower(vehicle_model) AS name FROM reviews WHERE vehicle_model <> ''),
pattern AS (SELECT string_agg(regexp_escape(name), '|' ORDER BY length(name) DESC) FROM names)
SELECT review_id, vehicle_model,
       regexp_replace(lower(review_text), coalesce((FROM pattern), ''), '', 'g') AS clean_text
FROM reviews
"""

CORPUS_SIZES = f"""
SELECT vehicle_model, count(*) AS review_count, length(string_agg(clean_text, ' ')) AS corpus_length
FROM ({CLEAN_REVIEW_TEXT})
WHERE vehicle_model IS NOT NULL
GROUP BY ALL
"""

TERM_FREQUENCIES = f"""
SELECT vehicle_model, term, count(*) AS occurrences,
       row_number() OVER (PARTITION BY vehicle_model ORDER BY count(*) DESC, term)::INT AS position,
       count(*) / max(count(*)) OVER (PARTITION BY vehicle_model) AS weight
FROM (SELECT vehicle_model, unnest(regexp_extract_all(clean_text, {_WORD_PATTERN})) AS term
      FROM ({CLEAN_REVIEW_TEXT}))
WHERE vehicle_model IS NOT NULL AND term NOT IN (SELECT word FROM review_lexicon WHERE is_stop)
GROUP BY vehicle_model, term
QUALIFY position <= 200
"""

_SCORED_REVIEWS = f"""
WITH reviews AS ({_REVIEWS_WITH_TEXT}),
texts AS (SELECT DISTINCT review_text, regexp_extract_all(lower(review_text), {_WORD_PATTERN}) AS words
          FROM reviews),
tokens AS (SELECT review_text, unnest(words) AS word, unnest([NULL] || words) AS previous
           FROM texts),
scores AS (
    SELECT review_text, avg(hit.polarity * if(before.is_negator, -1, 1)) / 100 AS score
    FROM tokens
    JOIN review_lexicon hit USING (word)
    LEFT JOIN review_lexicon before ON before.word = previous
    GROUP BY ALL
)
SELECT reviews.*, coalesce(score, 0) AS polarity,
       ['negative', 'neutral', 'positive'][sign(polarity) + 2] AS sentiment
FROM reviews LEFT JOIN scores USING (review_text)
"""

REVIEW_SENTIMENT = (
    f"SELECT review_id, vehicle_model, polarity, sentiment FROM ({_SCORED_REVIEWS})"
)

REVIEWS_WITH_CUSTOMERS = f"""
SELECT r.* EXCLUDE (customer_id), c.* EXCLUDE (email)
FROM ({_REVIEWS_WITH_TEXT}) r JOIN ({CUSTOMER_SEGMENTATION}) c ON c.customer_id = {_NUMERIC_CUSTOMER_ID}
"""

SENTIMENT_BREAKDOWNS = f"""
WITH scored AS ({_SCORED_REVIEWS}),
known AS (FROM scored r JOIN ({CUSTOMER_SEGMENTATION}) c ON c.customer_id = {_NUMERIC_CUSTOMER_ID})
SELECT breakdown, bucket, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative, count(*) AS reviews
FROM (
    SELECT 'all', 'all', sentiment FROM scored
    UNION ALL SELECT 'model', vehicle_model, sentiment FROM scored
    UNION ALL SELECT 'month', strftime(review_date, '%Y-%m'), sentiment FROM scored
    UNION ALL SELECT 'state', state, sentiment FROM known
    UNION ALL
    SELECT 'vip', if(total_purchases > 3, 'VIP Customer', 'Regular Customer'), sentiment FROM known
) buckets(breakdown, bucket, sentiment)
WHERE bucket IS NOT NULL
GROUP BY ALL
"""
