-- Product-limit estimate of the share of offers still online after so many days.
WITH ages AS (
    SELECT city, district, ended, CAST(floor((epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0) AS INTEGER) AS age
    FROM posting_spans WHERE appeared
), ends AS (
    SELECT city, district, age AS days, count(*) AS n_ended FROM ages WHERE ended GROUP BY city, district, age
), risk AS (
    SELECT e.*, (SELECT count(*) FROM ages a WHERE a.city IS NOT DISTINCT FROM e.city
                 AND a.district IS NOT DISTINCT FROM e.district AND a.age >= e.days) AS n_at_risk
    FROM ends e
)
SELECT city, district, days, n_at_risk, n_ended,
       product(1 - n_ended / n_at_risk) OVER (PARTITION BY city, district ORDER BY days) AS share_online
FROM risk
