SELECT *, rank() OVER (ORDER BY energy_megatons DESC) AS energy_rank, energy_rank / count(*) OVER () AS top_share
FROM (
    SELECT name, date,
           0.5 * (2600 * 4 / 3 * pi() * pow((least_size + size) * 250, 3)) * pow(speed * 1000, 2) / 4.184e15
               AS energy_megatons
    FROM approaches
)
WHERE energy_megatons IS NOT NULL
