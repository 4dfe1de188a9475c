SELECT lower(trim(company, ' ')) AS company_key, year, hash, processed_at, carbon_emissions,
       quantile_disc(carbon_emissions, 0.5) OVER peers AS median_value
FROM (SELECT DISTINCT * FROM environmental)
WHERE company IS NOT NULL AND year IS NOT NULL AND isfinite(carbon_emissions) AND carbon_emissions > 0
WINDOW peers AS (PARTITION BY lower(trim(company, ' ')), year)
QUALIFY count(*) OVER peers >= 3 AND (carbon_emissions > 100 * median_value OR carbon_emissions * 100 < median_value)
