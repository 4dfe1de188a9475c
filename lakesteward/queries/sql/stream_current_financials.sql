SELECT * FROM financials
WHERE hash IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hash, year
    ORDER BY processed_at DESC, revenue DESC, net_income DESC, total_assets DESC, currency DESC, company DESC) = 1
