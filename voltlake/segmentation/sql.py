"""DuckDB reference queries over the raw tables, used to test the segmentation reports."""

from voltlake.models.sql import CUSTOMER_LIFETIME_VALUE, ENRICHED_SALES, SILVER_SALES

_FEATURES = ("recency", "frequency", "monetary")


def _render_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(template.replace("@", feature) for feature in _FEATURES)


_NAMED_PURCHASES = f"""
SELECT customer_name, sale_date FROM ({ENRICHED_SALES})
WHERE customer_name IS NOT NULL AND sale_price > 0 AND sale_date IS NOT NULL
"""

RFM_FEATURES = f"""
SELECT customer_id, first_name, recency, total_transactions AS frequency, total_spent AS monetary
FROM ({CUSTOMER_LIFETIME_VALUE})
JOIN (
    SELECT customer_name, (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency
    FROM ({_NAMED_PURCHASES})
    GROUP BY customer_name
) ON customer_name = first_name
WHERE total_transactions > 0 AND total_spent > 0
"""

RFM_FEATURES_BY_ID = f"""
SELECT customer_id, (DATE '2025-01-01' - max(sale_date) FILTER (sale_price > 0))::INT AS recency,
       count(id) AS frequency, sum(sale_price) AS monetary
FROM ({SILVER_SALES})
WHERE customer_id IN (SELECT id FROM ev_customers)
GROUP BY customer_id
HAVING recency >= 0 AND frequency > 0 AND monetary > 0
"""

_SCALED = (
    "coalesce((@ - avg(@) OVER ()) / nullif(stddev_pop(@) OVER (), 0), 0) AS @_scaled"
)

RFM_STANDARDIZED = f"SELECT *, {_render_per_feature(_SCALED)} FROM ({RFM_FEATURES})"

_SCALING = """
SELECT '@' AS feature, avg(@) AS original_mean, stddev_samp(@) AS original_stddev,
       avg(@_scaled) AS scaled_mean, stddev_samp(@_scaled) AS scaled_stddev
FROM scaled
"""

RFM_SCALING_REPORT = (
    f"WITH scaled AS ({RFM_STANDARDIZED}) {_render_per_feature(_SCALING, 'UNION ALL')}"
)

_SUMMARY = """
SELECT '@' AS feature, count(*) AS value_count, avg(@) AS mean, stddev_samp(@) AS stddev,
       min(@)::DOUBLE AS min, quantile_cont(@::DOUBLE, 0.25) AS p25,
       quantile_cont(@::DOUBLE, 0.5) AS p50, quantile_cont(@::DOUBLE, 0.75) AS p75,
       max(@)::DOUBLE AS max
FROM features
"""

RFM_DESCRIBE = (
    f"WITH features AS ({RFM_FEATURES}) {_render_per_feature(_SUMMARY, 'UNION ALL')}"
)

_STACKED = f"unnest({list(_FEATURES)}) AS feature, unnest([{_render_per_feature('@::DOUBLE')}]) AS value"

RFM_HISTOGRAMS = f"""
WITH stacked AS (SELECT {_STACKED} FROM ({RFM_FEATURES})),
ranges AS (SELECT feature, min(value) AS low, max(value) - low AS width FROM stacked GROUP BY 1),
bins AS (SELECT *, unnest(generate_series(1, if(width > 0, 50, 1))) AS bin FROM ranges),
placed AS (
    SELECT feature, value, if(width > 0, least(50, 1 + floor(50 * (value - low) / width)), 1) AS bin
    FROM stacked JOIN ranges USING (feature)
)
SELECT feature, bin::INT AS bin, low + width * (bin - 1) / 50 AS lower_edge,
       low + width * bin / 50 AS upper_edge, count(value) AS customer_count
FROM bins LEFT JOIN placed USING (feature, bin)
GROUP BY ALL
"""

RFM_CORRELATIONS = f"WITH features AS ({RFM_FEATURES})" + " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, nullif(corr({a}, {b}), 'NaN') AS correlation
    FROM features
    """ for a in _FEATURES for b in _FEATURES)

_CLUSTERED = f"""
SELECT *, (list_position(distances, list_min(distances)) - 1)::INT AS cluster,
       list_min(distances) AS distance
FROM (
    SELECT *, [{_render_per_feature("@_scaled")}] AS point,
           [list_distance(point, centroid) FOR centroid IN
            [[0.8, -0.4, -0.4], [-0.5, 3, 3], [2.5, -0.6, -0.6], [-0.5, -0.4, -0.4],
             [-0.5, 0.8, 0.8]]::DOUBLE[][]] AS distances
    FROM ({RFM_STANDARDIZED})
)
"""

CLUSTER_ASSIGNMENTS = f"""
SELECT customer_id, recency, frequency, monetary, cluster, distance FROM ({_CLUSTERED})
"""

_MEANS_AND_MEDIANS = _render_per_feature(
    "round(avg(@), 2) AS @_mean, round(median(@::DOUBLE), 2) AS @_median"
)

CLUSTER_PROFILE = f"""
WITH clusters AS (
    SELECT cluster, count(*) AS customer_count,
           round(100 * count(*) / sum(count(*)) OVER (), 1) AS percentage, {_MEANS_AND_MEDIANS}
    FROM ({_CLUSTERED})
    GROUP BY cluster
), ranked AS (
    SELECT *, (SELECT 1.5 + sum(3 + sign(this.recency_mean - other.recency_mean)
                                  + sign(other.frequency_mean - this.frequency_mean)
                                  + sign(other.monetary_mean - this.monetary_mean)) / 2
               FROM clusters other) AS rank_sum
    FROM clusters this
)
SELECT *, coalesce(['Champions', 'Loyal Customers', 'Potential Loyalists', 'At Risk']
                   [row_number() OVER (ORDER BY rank_sum, cluster)],
                   'Lost Customers') AS cluster_name
FROM ranked
"""

_SEGMENTED = f"""
SELECT cluster_name, recency, frequency, monetary
FROM ({_CLUSTERED}) JOIN ({CLUSTER_PROFILE}) USING (cluster)
"""

_REVENUE_PCT = "round(100 * sum(monetary) / sum(sum(monetary)) OVER (), 2)"

SEGMENT_SUMMARY = f"""
SELECT cluster_name, count(*) AS customer_count, {_MEANS_AND_MEDIANS},
       round(sum(monetary), 2) AS monetary_sum, {_REVENUE_PCT} AS revenue_contribution_pct,
       monetary_mean AS avg_customer_value
FROM ({_SEGMENTED})
GROUP BY cluster_name
"""

SEGMENT_COMPARISON = f"""
SELECT cluster_name, count(*) AS customer_count, {_render_per_feature("avg(@) AS avg_@")},
       100 - 100 * avg(recency) / nullif(max(max(recency)) OVER (), 0) AS recency_norm,
       100 * avg(frequency) / max(max(frequency)) OVER () AS frequency_norm,
       100 * avg(monetary) / max(max(monetary)) OVER () AS monetary_norm
FROM ({_SEGMENTED})
GROUP BY cluster_name
"""

SEGMENT_PARETO = f"""
SELECT row_number() OVER falling::INT AS position, *,
       round(sum(revenue_pct) OVER falling, 2) AS cumulative_revenue_pct,
       sum(customer_pct) OVER falling AS cumulative_customer_pct,
       round(cumulative_revenue_pct - revenue_pct, 2) <= 80 AS in_top_80
FROM (
    SELECT cluster_name, {_REVENUE_PCT} AS revenue_pct,
           100 * count(*) / sum(count(*)) OVER () AS customer_pct
    FROM ({_SEGMENTED})
    GROUP BY cluster_name
)
WINDOW falling AS (ORDER BY revenue_pct DESC, cluster_name)
"""

SEGMENT_BOX_STATS = f"""
SELECT cluster_name, feature, q1, median, q3, min(value) FILTER (inside) AS lower_whisker,
       max(value) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outlier_count
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER box AS q1, median(value) OVER box AS median,
           quantile_cont(value, 0.75) OVER box AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM (SELECT cluster_name, {_STACKED} FROM ({_SEGMENTED}))
    WINDOW box AS (PARTITION BY cluster_name, feature)
)
GROUP BY ALL
"""
