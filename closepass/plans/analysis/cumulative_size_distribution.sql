WITH sized AS (
    SELECT name, floor(10 * log10(arg_max(size, day)))::INTEGER AS size_bin
    FROM approaches
    WHERE size IS NOT NULL
    GROUP BY name
)
SELECT size_bin, pow(10, size_bin / 10) AS from_km, count(name) AS objects,
       (sum(count(name)) OVER (ORDER BY size_bin DESC))::BIGINT AS at_least
FROM (SELECT unnest(generate_series(min(size_bin), max(size_bin)))::INTEGER AS size_bin FROM sized)
LEFT JOIN sized USING (size_bin)
GROUP BY size_bin
